"""Ingest and process teacher-uploaded CSV files, which may have different headers and malformed lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import aggregate, select_columns
from gradewright.functions.rows import is_complete
from gradewright.functions.sql import any_of
from gradewright.operators.columns import preview
from gradewright.operators.uploads import IS_PARSED_OK, infer_schemas, parse_uploads
from gradewright.plans.charts import HEATMAP_COLUMNS, write_charts
from gradewright.plans.inputs import clean_grades
from gradewright.plans.preprocessing import export_clean
from gradewright.plans.training import train_and_save
from gradewright.schema import FEATURES, UPLOAD_TYPES, VALID_RANGES
from gradewright.session import run_concurrently
from gradewright.sources.csv_files import read_lines
from gradewright.sources.quarantine import IS_ACCEPTED, OUTCOME, write_with_quarantine
from gradewright.sources.reports import write_report
from gradewright.sources.scratch import resolve_output_folder, scratch_scope
from gradewright.sources.tables import read_table


def _load_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    return write_with_quarantine(
        parse_uploads(lines, UPLOAD_TYPES), f"{output_dir}/uploads", IS_PARSED_OK
    )


def ingest_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load parseable lines into a typed table, quarantine the rest, and return each line's status and values.

    Both tables are overwritten together, so reruns are idempotent.
    """
    lines = read_table(spark, data_dir, "upload_lines")
    return _load_lines(lines, resolve_output_folder(spark, output_dir)).drop(
        "raw_line", OUTCOME
    )


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema to identify numeric columns that would be read as strings.

    Returns one row per file and header field, with the narrowest matching type of int, bigint, double and string.
    """
    return infer_schemas(read_table(spark, data_dir, "upload_lines"))


def _preprocess_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    loaded = _load_lines(lines, output_dir)
    cleaning_result = clean_grades(loaded.filter(IS_ACCEPTED).select(*UPLOAD_TYPES))
    zscored, *_ = run_concurrently(
        lines.sparkSession,
        lambda: export_clean(cleaning_result.rows, output_dir),
        lambda: write_report(
            aggregate(loaded, ["status"], n_lines="count(*)"),
            output_dir,
            "line_statuses",
        ),
        lambda: write_report(cleaning_result.funnel(), output_dir, "funnel"),
    )
    return zscored


def preprocess_upload_folder(
    spark: SparkSession, upload_dir: str, output_dir: str
) -> DataFrame:
    """Write cleaned and z-scored exports from a folder of CSV files, parsing each with its own header.

    Unparseable lines are quarantined. Reports contain line counts by status and row counts after each stage.
    """
    return _preprocess_lines(read_lines(spark, upload_dir), output_dir)


def preprocess_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned and z-scored exports from the uploaded lines, and return the z-scored rows.

    Parseable lines from all files are combined and cleaned like student records, which deduplicates them across files.
    """
    return _preprocess_lines(
        read_table(spark, data_dir, "upload_lines"),
        resolve_output_folder(spark, output_dir),
    )


def _load_valid_lines(
    lines: DataFrame, columns: Iterable[str], output_dir: str, allow_gaps: bool
) -> DataFrame:
    """Store parseable lines that pass range validation, and quarantine the rest with their raw text.

    Only ``columns`` are required, and any features among them are parsed as doubles.
    """
    column_types = {
        column: "double" if column in FEATURES else UPLOAD_TYPES[column]
        for column in columns
    }
    ranges = {
        column: bounds
        for column, bounds in VALID_RANGES.items()
        if column in column_types
    }
    is_out_of_range = any_of(
        f"{column} NOT BETWEEN {low} AND {high}"
        for column, (low, high) in ranges.items()
    )
    is_incomplete = (
        "false" if allow_gaps else f"NOT {is_complete(list(column_types.items()))}"
    )
    parsed = parse_uploads(
        lines, column_types, out_of_range=is_out_of_range, incomplete=is_incomplete
    )
    return write_with_quarantine(parsed, f"{output_dir}/uploads", IS_PARSED_OK).filter(
        IS_ACCEPTED
    )


def _explore_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    valid_rows = _load_valid_lines(lines, HEATMAP_COLUMNS, output_dir, allow_gaps=True)
    preview_rows = select_columns(
        preview(valid_rows, order_by=["file_id", "line_no"]),
        ["position", *HEATMAP_COLUMNS],
    )
    unpivoted = write_report(preview_rows, output_dir, "preview").unpivot(
        "position", None, "series", "amount"
    )
    preview_chart = unpivoted.selectExpr(
        "'preview'", "series", "double(position)", "NULL", "amount"
    )
    return write_charts(select_columns(valid_rows, HEATMAP_COLUMNS), output_dir).union(
        preview_chart
    )


def explore_upload_folder(
    spark: SparkSession, upload_dir: str, output_dir: str
) -> DataFrame:
    """Build a preview and all charts from a CSV file or folder, parsing each file with its own header.

    Unparseable and out-of-range lines are quarantined. No other cleaning is applied; each chart skips missing values.
    """
    with scratch_scope():
        return _explore_lines(read_lines(spark, upload_dir), output_dir)


def explore_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a preview and all charts from the uploaded lines, as ``explore_upload_folder`` does for files.

    Returns the same chart data as ``explore``, plus one ``preview`` row per cell of the first five valid lines.
    """
    with scratch_scope():
        return _explore_lines(
            read_table(spark, data_dir, "upload_lines"),
            resolve_output_folder(spark, output_dir),
        )


def _train_on_lines(lines: DataFrame, model_dir: str) -> DataFrame:
    valid_rows = _load_valid_lines(lines, UPLOAD_TYPES, model_dir, allow_gaps=False)
    return train_and_save(valid_rows, model_dir, key="student_id")


def train_from_upload_folder(
    spark: SparkSession, upload_dir: str, model_dir: str
) -> DataFrame:
    """Train ten models on a CSV file or folder, parsing each file with its own header, and overwrite the stored models.

    Unparseable, incomplete and out-of-range lines are quarantined. Grades are not recoded, and train/test splits
    are grouped by student.
    """
    with scratch_scope():
        return _train_on_lines(read_lines(spark, upload_dir), model_dir)


def train_from_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and store ten models on the uploaded lines, as ``train_from_upload_folder`` does for files.

    Returns one row per run with the train and test sizes, the z-score coefficients, and the test RMSE and R-squared.
    """
    model_dir = f"{resolve_output_folder(spark, output_dir)}/models"
    with scratch_scope():
        return _train_on_lines(read_table(spark, data_dir, "upload_lines"), model_dir)
