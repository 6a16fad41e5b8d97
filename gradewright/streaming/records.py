"""Streaming record cleaning and monitoring. Results are independent of arrival order and batch boundaries."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import aggregate
from gradewright.functions import statistics
from gradewright.functions.rows import is_complete, missing_conditions, row_digest
from gradewright.functions.sql import first_name_where, quote
from gradewright.operators.duplicates import deduplicate_stream
from gradewright.operators.labels import check_coding_by_group
from gradewright.operators.scaling import apply_scaler, z_name
from gradewright.plans.inputs import saved_scaler
from gradewright.schema import ANCHOR, FEATURES, LABEL
from gradewright.sources.quarantine import IS_ACCEPTED
from gradewright.sources.scratch import resolve_output_folder
from gradewright.streaming.runtime import read_table_stream, run_appends, run_upserts

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def stream_clean_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate records, quarantine incomplete rows, and standardise the rest with the saved scaler.

    Duplicates are dropped however late they arrive. The deduplication key is a SHA-256 hash of all columns, so it
    takes 32 bytes of state per row regardless of the length of the remark.
    """
    records_df = read_table_stream(spark, data_dir, "student_records")
    hashed_df = records_df.selectExpr(
        "*", f"{row_digest(records_df.dtypes)} AS _digest"
    )
    deduped_df = deduplicate_stream(hashed_df, ["_digest"]).drop("_digest")
    first_missing = first_name_where(
        missing_conditions(records_df.dtypes, infinite_too=True)
    )
    flagged_df = apply_scaler(deduped_df, saved_scaler(spark, data_dir)).selectExpr(
        "*", f"{first_missing} AS bad_column"
    )
    stored_df = run_appends(
        flagged_df,
        "bad_column IS NULL",
        resolve_output_folder(spark, output_dir),
        "records",
        interval,
    )
    return stored_df.filter(IS_ACCEPTED).select(
        "record_id", "student_id", *map(z_name, FEATURES), LABEL
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count incomplete rows, null values and late arrivals by the date each grade was recorded.

    Returns the ``daily_quality`` table. A row is late if it was received more than 24 hours after it was recorded.
    """
    records_df = read_table_stream(spark, data_dir, "student_records")
    null_count_expr = " + ".join(
        f"int({quote(column)} IS NULL)" for column in records_df.columns
    )
    daily_df = aggregate(
        records_df.selectExpr("*", "date(recorded_at) AS recorded_on"),
        ["recorded_on"],
        n_rows="count(*)",
        n_incomplete=f"count_if(NOT {is_complete(records_df.dtypes)})",
        n_null_cells=f"sum({null_count_expr})",
        n_late=f"count_if(received_at > recorded_at + {LATENESS_THRESHOLD})",
    )
    return run_upserts(
        daily_df,
        ["recorded_on"],
        resolve_output_folder(spark, output_dir),
        "daily_quality",
        interval,
    )


def stream_course_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running exam statistics per course and flag courses whose grades appear reverse-coded.

    Returns the ``course_statistics`` table, computed over all records with a course, an exam score and a grade.
    """
    records_df = (
        read_table_stream(spark, data_dir, "student_records")
        .select("course_id", ANCHOR, LABEL)
        .dropna()
    )
    exam_aggs = {
        "exam_mean": statistics.mean(ANCHOR),
        "exam_std": statistics.sample_std(ANCHOR),
    }
    stats_df = check_coding_by_group(
        records_df, ["course_id"], LABEL, ANCHOR, **exam_aggs
    )
    renamed_df = stats_df.withColumnRenamed("reversed", "looks_reversed")
    return run_upserts(
        renamed_df,
        ["course_id"],
        resolve_output_folder(spark, output_dir),
        "course_statistics",
        interval,
    )
