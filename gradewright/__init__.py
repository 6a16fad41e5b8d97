"""Profile, clean, explore and model student records with Spark.

``functions``  SQL expression builders.
``operators``  transformations and statistics that work on any table.
``sources``    reading and writing tables, CSV files and models.
``plans``      batch jobs on the school network's tables.
``streaming``  streaming jobs on the same tables.
"""

__version__ = "0.1.0"
