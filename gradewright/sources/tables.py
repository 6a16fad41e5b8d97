"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.functions.sql import to_ddl_schema
from gradewright.schema import TABLE_TYPES
from gradewright.sources.filesystem import check_replaceable


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def records_path(data_dir: str) -> str:
    return table_path(data_dir, "student_records")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a Parquet file or folder. Known tables use an explicit schema to skip the inference job."""
    reader = (
        spark.read.schema(to_ddl_schema(TABLE_TYPES[table]))
        if table in TABLE_TYPES
        else spark.read
    )
    return reader.parquet(table_path(data_dir, table))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_records")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and read it back so that downstream steps do not recompute it."""
    check_replaceable(df.sparkSession, path)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
