"""Expression builders that take and return Spark SQL strings.

Most jobs apply the same expression to a dozen columns. A SQL string needs a single JVM call, whereas every
``Column`` method makes a separate call, and Catalyst produces the same plan for both. Pass the result to
``selectExpr``, ``where`` or ``expr``.
"""
