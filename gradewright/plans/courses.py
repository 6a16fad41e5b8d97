"""Per-course data quality, cleaning and models. Course sizes are skewed, from one record to much of the table."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import aggregate
from gradewright.functions.rows import is_complete
from gradewright.operators.correlation import top_features_within
from gradewright.operators.duplicates import (
    COPIES,
    count_copies,
    distinct_rows,
    drop_missing,
)
from gradewright.operators.labels import (
    class_counts,
    check_coding_by_group,
    measure_imbalance,
    reverse_code,
)
from gradewright.operators.outliers import remove_group_outliers
from gradewright.operators.profile import five_number_summaries
from gradewright.operators.regression import fit_ridge_per_key
from gradewright.operators.scaling import standardise_by_group
from gradewright.operators.skew import lookup_join
from gradewright.schema import ANCHOR, FEATURES, HIGHEST_GRADE, LABEL, MEASURES
from gradewright.sources.scratch import resolve_output_folder
from gradewright.sources.tables import read_records, read_table, write_table

COURSE_KEY = ["course_id"]

# Student performance columns compared across courses.
RESULT_COLUMNS = ("study_hours", "attendance", "exam_score", "assignment_completion")

FEATURES_PER_COURSE = 3


def course_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, incomplete and usable rows for every course in the records or the catalogue.

    Records with a null course form their own group, and listed courses without records have zero counts.
    """
    records = read_records(spark, data_dir)
    deduped_df = count_copies(
        records.selectExpr("*", f"{is_complete(records.dtypes)} AS usable"),
        [*COURSE_KEY, "usable"],
    )
    listed_courses = read_table(spark, data_dir, "courses").selectExpr(
        "course_id", "true AS is_listed"
    )
    return aggregate(
        deduped_df.unionByName(listed_courses, allowMissingColumns=True),
        COURSE_KEY,
        is_listed="count(is_listed) > 0",
        n_rows=f"coalesce(sum({COPIES}), 0)",
        n_duplicates=f"coalesce(sum({COPIES} - 1), 0)",
        n_incomplete="count_if(NOT usable)",
        n_usable="count_if(usable)",
    )


def course_label_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair reverse-coded grades per course, and write the coding decisions and the repaired records.

    Coding varies between courses, so a single table-wide decision would leave some of them reversed.
    Returns every record with its course's correlation and ``reversed`` flag.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = read_records(spark, data_dir)
    codings = check_coding_by_group(
        records, COURSE_KEY, LABEL, ANCHOR
    ).withColumnRenamed("r", "course_r")
    decisions = write_table(codings, f"{folder}/course_decisions")
    repaired_df = reverse_code(
        lookup_join(records, decisions.drop("n"), COURSE_KEY),
        LABEL,
        HIGHEST_GRADE,
        when="reversed",
    )
    written_df = write_table(repaired_df, f"{folder}/repaired_records")
    return written_df.select("record_id", "course_id", LABEL, "reversed", "course_r")


def course_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers from the distinct, complete records one feature at a time, using per-course IQR fences.

    A typical value in a hard course may be an outlier in the full table. Returns the remaining records.
    """
    records = read_records(spark, data_dir)
    valid_df = distinct_rows(
        drop_missing(records, infinite_too=True),
        ["record_id", *COURSE_KEY, *FEATURES, LABEL],
    )
    return remove_group_outliers(valid_df, COURSE_KEY, FEATURES, census=records)


def course_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise results to z-scores within each course and term, so that easy and hard courses are comparable.

    Returns every record. A z-score is null if its value is not finite or is the only one in its group.
    """
    keys = [*COURSE_KEY, "term"]
    results = read_records(spark, data_dir).select("record_id", *keys, *RESULT_COLUMNS)
    return standardise_by_group(results, keys, RESULT_COLUMNS).drop(*RESULT_COLUMNS)


def course_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three measures per course that correlate most strongly with the grade.

    Only absolute correlations above 0.1 qualify, so a course may have fewer rows or none.
    """
    return top_features_within(
        _read_course_records(spark, data_dir),
        COURSE_KEY,
        MEASURES,
        LABEL,
        FEATURES_PER_COURSE,
    )


def course_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the courses whose most frequent grade is more than three times as frequent as their rarest.

    Returns one row per course with at least one grade. Grades that never occur in a course are ignored.
    """
    return measure_imbalance(
        class_counts(read_records(spark, data_dir), LABEL, COURSE_KEY), COURSE_KEY
    )


def course_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-number summaries of the continuous measures per course, using approximate quartiles.

    Returns one row per course and measure that has a finite value. Quartiles have a rank error of up to 0.5%.
    """
    return five_number_summaries(
        _read_course_records(spark, data_dir),
        [*RESULT_COLUMNS, "platform_minutes"],
        COURSE_KEY,
    )


def course_ridge_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge regression of the grade for every course and write all models to one table.

    Returns ``course_models``: one row per course with its unstandardised coefficients and training RMSE.
    """
    models = fit_ridge_per_key(
        _read_course_records(spark, data_dir), "course_id", FEATURES, LABEL
    )
    return write_table(
        models, f"{resolve_output_folder(spark, output_dir)}/course_models"
    )


def _read_course_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir).filter("course_id IS NOT NULL")
