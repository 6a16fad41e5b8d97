"""Batch jobs on the school network's tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains the tables as ``<name>.parquet``, and returns a
DataFrame. Queries that write output also take ``output_dir``, which defaults to scratch space.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
