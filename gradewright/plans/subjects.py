"""Aggregate exam results and model errors by subject, looked up from the course catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from gradewright.functions import statistics
from gradewright.operators.duplicates import distinct_rows, drop_missing
from gradewright.operators.scoring import predict_labelled, regression_metrics
from gradewright.operators.skew import null_safe_join, lookup_join
from gradewright.plans.inputs import load_saved_model
from gradewright.schema import ANCHOR, LABEL
from gradewright.sources.tables import read_records, read_table

UNKNOWN_SUBJECT = "unknown"


def with_subject(
    records: DataFrame, courses: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add the course's trimmed, lowercased ``subject``, or ``unknown`` if the course or subject is missing."""
    subjects = courses.selectExpr(
        "course_id", "nullif(lower(trim(subject)), '') AS subject"
    )
    return lookup_join(records, subjects, ["course_id"], census=census).fillna(
        {"subject": UNKNOWN_SUBJECT}
    )


def subject_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up student counts and exam statistics by subject and term over deduplicated, complete records.

    Subtotals have a null term, and the grand total also has a null subject. Student counts are exact at every level.
    """
    records = read_records(spark, data_dir)
    complete_records = distinct_rows(
        drop_missing(records), ["course_id", "term", "student_id", ANCHOR, LABEL]
    )
    grouped = with_subject(
        complete_records, read_table(spark, data_dir, "courses"), census=records
    ).rollup("subject", "term")
    exam_stats = grouped.agg(
        expr("count(*) AS n_records"),
        expr(f"{statistics.mean(ANCHOR)} AS exam_mean"),
        expr(f"{statistics.sample_std(ANCHOR)} AS exam_std"),
        expr(f"{statistics.pearson(ANCHOR, LABEL)} AS r"),
    )
    # Compute the distinct count separately to avoid shuffling all other aggregation buffers for every student.
    student_counts = grouped.agg(count_distinct("student_id").alias("n_students"))
    summary = null_safe_join(exam_stats, student_counts, ["subject", "term"])
    return summary.select(
        "subject", "term", "n_records", "n_students", "exam_mean", "exam_std", "r"
    )


def subject_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's bias, RMSE and R-squared for each subject.

    A positive ``bias`` means that the model overpredicts the stored grade.
    """
    predictions = predict_labelled(
        read_records(spark, data_dir), load_saved_model(spark, data_dir), LABEL
    )
    return regression_metrics(
        with_subject(predictions, read_table(spark, data_dir, "courses")),
        LABEL,
        ["subject"],
    )
