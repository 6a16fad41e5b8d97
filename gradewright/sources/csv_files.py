"""Read and write spreadsheet-compatible CSV files, and read uploaded files as numbered lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradewright.frames import aggregate, select_columns
from gradewright.functions.sql import quote, to_ddl_schema
from gradewright.functions.text import BYTE_ORDER_MARK
from gradewright.operators.columns import snake_case_columns
from gradewright.operators.skew import lookup_join
from gradewright.sources.filesystem import check_replaceable
from gradewright.sources.scratch import stage

# Values may contain line breaks, so the files are not splittable. Cap each file at a size one task can read.
ROWS_PER_FILE = 500_000

MALFORMED_LINE = "malformed_line"

# RFC 4180 quoting, preserving leading and trailing whitespace. Without charToEscapeQuoteEscaping, the parser
# treats NUL as a second escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = True) -> None:
    """Overwrite the CSV export at ``path``. Each file has a header and, by default, a UTF-8 byte-order mark.

    All values round-trip through ``read_csv`` except empty strings, which CSV cannot distinguish from null.
    """
    check_replaceable(df.sparkSession, path)
    header = df.columns
    if byte_order_mark:
        if set(header[0]) & set(',"\r\n'):
            raise ValueError(
                f"the byte-order mark would land inside the quotes of the first column, {header[0]!r}"
            )
        header = [BYTE_ORDER_MARK + header[0], *header[1:]]
    # Cast timestamps to strings because the CSV writer's default format truncates to milliseconds.
    exprs = (
        f"string({quote(name)})" if dtype.startswith("timestamp") else quote(name)
        for name, dtype in df.dtypes
    )
    writer = df.selectExpr(*exprs).toDF(*header).write
    writer.options(**_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share the same header, with or without a byte-order mark.

    With a ``schema``, a value that does not match it raises an error. Without one, types are inferred, or all
    columns are read as strings if ``infer_types`` is false. Disabling ``multi_line`` lets Spark split a large file
    across tasks, but is safe only if no value contains a line break.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    df = (
        reader.csv(path, inferSchema=infer_types)
        if schema is None
        else reader.csv(path, schema, mode="FAILFAST")
    )
    return df.toDF(*(column.removeprefix(BYTE_ORDER_MARK) for column in df.columns))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read all columns as strings, capturing records with the wrong field count in ``malformed_line``."""
    header = read_csv(spark, path, infer_types=False, multi_line=multi_line).columns
    # Disable column pruning: the parser validates the field count only when it parses every field.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, columnPruning=False
    )
    schema = to_ddl_schema(dict.fromkeys([*header, MALFORMED_LINE], "string"))
    return reader.csv(path, schema, columnNameOfCorruptRecord=MALFORMED_LINE)


def read_csv_columns(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read the named columns as the given types, regardless of position, without a schema inference pass.

    Headers are normalised to snake case, so ``ExamScore`` matches ``exam_score``.
    """
    header = snake_case_columns(read_csv(spark, path, infer_types=False)).columns
    if missing_columns := [column for column in types if column not in header]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    schema = to_ddl_schema({column: types.get(column, "string") for column in header})
    return select_columns(read_csv(spark, path, schema), types)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as ``(file_id, line_no, raw_line)`` rows, where ``file_id`` is the file path.

    Large files are split into blocks that are read in parallel. Row IDs are consecutive within a block, so a line
    number is derived from the offset from the block's first ID plus the line count of all preceding blocks.
    """
    lines_df = stage(
        spark.read.text(folder, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS row_id",
            "value AS raw_line",
        )
    )
    offsets_df = aggregate(
        lines_df, ["file_id", "block"], first_id="min(row_id)", n="count(*)"
    ).selectExpr(
        "file_id",
        "block",
        "sum(n) OVER (PARTITION BY file_id ORDER BY block) - n - first_id + 1 AS shift",
    )
    joined_df = lookup_join(lines_df, stage(offsets_df), ["file_id", "block"])
    return joined_df.selectExpr("file_id", "row_id + shift AS line_no", "raw_line")
