"""Individual cleaning steps and reports on the rows they remove."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import aggregate, create_local_dataframe
from gradewright.operators.duplicates import distinct_rows, drop_missing
from gradewright.operators.labels import check_coding, repair_coding
from gradewright.operators.outliers import remove_outliers, remove_outliers_iteratively
from gradewright.plans.inputs import clean_grades, clean_records
from gradewright.schema import ANCHOR, HIGHEST_GRADE, LABEL, MEASURES
from gradewright.sources.scratch import resolve_output_folder, scratch_scope, stage
from gradewright.sources.tables import (
    read_records,
    read_table,
    records_path,
    write_table,
)


def distinct_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records containing a null or NaN and deduplicate the rest.

    This is the first cleaning step. Infinities, empty strings and distinct rows that share an id are all kept.
    """
    return distinct_rows(drop_missing(read_records(spark, data_dir)))


def label_coding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the grade is reverse-coded relative to the exam score in the distinct, complete records.

    Returns one row with the correlation, whether it is below -0.5, and the correlation after any repair.
    """
    return check_coding(
        distinct_rows(drop_missing(read_records(spark, data_dir)), [ANCHOR, LABEL]),
        LABEL,
        ANCHOR,
    )


def repair_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a reverse-coded grade, keeping the original in a separate column.

    Returns every record. The coding is detected from all rows that have both a grade and an exam score. If the grade
    is not reverse-coded, it is unchanged and the original column is null.
    """
    return repair_coding(
        read_records(spark, data_dir).select("record_id", ANCHOR, LABEL),
        LABEL,
        ANCHOR,
        HIGHEST_GRADE,
    )


def filter_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the events whose value is within the exact IQR fences, applying outlier removal to a non-student table.

    Events without a finite value are dropped; duplicate events are kept.
    """
    events = read_table(spark, data_dir, "events").select(
        "event_id", "user_id", "event_type", "value"
    )
    return remove_outliers(events, "value")


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quartiles, IQR fences and dropped row count at each step of sequential outlier removal.

    Starts from the distinct, complete records. Returns one row per measure, showing which drops the most rows.
    """
    with scratch_scope():
        return clean_grades(
            drop_missing(read_records(spark, data_dir)),
            keep=(),
            source=records_path(data_dir),
        ).steps()


def clean_records_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table. Exact quartiles make the result deterministic across reruns and clusters.

    Returns the rows written to ``clean``: distinct, complete, with the grade repaired, and within all IQR fences.
    """
    with scratch_scope():
        return write_table(
            clean_records(spark, data_dir),
            f"{resolve_output_folder(spark, output_dir)}/clean",
        )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, incomplete and outlier rows dropped during cleaning.

    Returns one row per stage with its input and output row counts and the percentage of input rows removed.
    """
    with scratch_scope():
        return clean_grades(
            read_records(spark, data_dir), keep=(), source=records_path(data_dir)
        ).funnel()


def rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every row dropped during cleaning and count the rejections by record and reason.

    Returns one row per ``record_id``, reason and failing column. The full rows are written to ``rejected``.
    """
    with scratch_scope():
        rejected = clean_grades(
            read_records(spark, data_dir), source=records_path(data_dir)
        ).rejected()
        quarantined = write_table(
            rejected, f"{resolve_output_folder(spark, output_dir)}/rejected"
        )
    return aggregate(
        quarantined, ["record_id", "reason", "column_name"], n_rows="sum(n_rows)"
    )


def trim_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers until the recomputed IQR fences exclude no rows, write the result, and report each iteration.

    Unlike in cleaning, all measures are filtered at once. Returns one row per iteration; the last removes either no
    rows or all of them. The remaining rows are written to ``trimmed``.
    """
    with scratch_scope():
        valid_df = stage(
            distinct_rows(
                drop_missing(read_records(spark, data_dir), infinite_too=True)
            )
        )
        trimmed_df, iteration_counts = remove_outliers_iteratively(valid_df, MEASURES)
        write_table(trimmed_df, f"{resolve_output_folder(spark, output_dir)}/trimmed")
    rows = [
        (iteration, *counts)
        for iteration, counts in enumerate(iteration_counts, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "round_no int, n_before bigint, n_removed bigint"
    )
