"""Profile the raw records before any filtering or deduplication."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import (
    materialize_summary,
    select_columns,
    create_local_dataframe,
)
from gradewright.operators import profile
from gradewright.operators.columns import numeric_columns, preview
from gradewright.operators.duplicates import (
    find_key_conflicts,
    count_copies,
    duplicate_counts,
)
from gradewright.operators.labels import class_report
from gradewright.operators.outliers import fence_table
from gradewright.operators.quantiles import QUARTILES, column_quantiles
from gradewright.schema import LABEL, MEASURES, VALID_RANGES
from gradewright.session import run_concurrently
from gradewright.sources.scratch import resolve_output_folder
from gradewright.sources.tables import read_records, write_table

# Relative rank error allowed for approximate fences. This tolerance almost always avoids a second pass.
APPROX_RANK_ERROR = 0.01


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type and null count.

    Returns one row per column, even for an empty table. NaN and empty strings are not counted as missing.
    """
    return profile.missing_counts(read_records(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by combination of null or NaN columns, to show the impact of dropping incomplete rows.

    Returns one row per observed pattern, with its fraction of all rows. Complete rows have the empty pattern.
    """
    return profile.count_missing_patterns(read_records(spark, data_dir))


def missingness_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incomplete rows with complete ones to check whether dropping them would bias the results.

    Returns one row per numeric column with both means and their difference in standard deviations of the complete rows.
    """
    records = read_records(spark, data_dir)
    return profile.incomplete_row_mean_shifts(records, numeric_columns(records))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and duplicate rows.

    Returns one row. Rows that share a ``record_id`` but differ in another column, even by case, are not duplicates.
    """
    return duplicate_counts(count_copies(read_records(spark, data_dir), keep=()))


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with conflicting versions, which deduplication does not remove.

    Returns one row per conflicting ``record_id``, with its version count and the names of the columns that differ.
    """
    return find_key_conflicts(read_records(spark, data_dir), "record_id")


def domain_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count out-of-range hours, percentages, codes and grades, and quarantine the affected rows.

    Returns one row per validated column. Invalid rows are written to ``out_of_range``, with the names of the columns
    that failed validation.
    """
    records = read_records(spark, data_dir)
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/out_of_range"
    counts, _ = run_concurrently(
        spark,
        lambda: materialize_summary(profile.range_counts(records, VALID_RANGES)),
        lambda: write_table(
            profile.out_of_range(records, VALID_RANGES), quarantine_path
        ),
    )
    return counts


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, dispersion and quartiles of every numeric column, rounded to two decimal places.

    Only finite values are included. Variance and standard deviation are sample statistics, and quartiles are
    approximate, with a relative rank error of up to 0.0001.
    """
    records = read_records(spark, data_dir)
    return profile.describe(records, numeric_columns(records))


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of every numeric column, both discrete (observed) and interpolated.

    Returns one row per column and percentile, using only finite values. The result is deterministic across clusters.
    """
    records = read_records(spark, data_dir)
    rows = [
        (column, round(100 * p), quantiles.n, observed, interpolated)
        for column, quantiles in column_quantiles(
            records, numeric_columns(records)
        ).items()
        for p, observed, interpolated in zip(
            QUARTILES, quantiles.observed, quantiles.interpolated
        )
    ]
    return create_local_dataframe(
        spark,
        rows,
        "column_name string, percent int, n bigint, observed double, interpolated double",
    )


def quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate IQR outlier fences for each measure independently over the whole table.

    Previews what cleaning would filter out, without removing rows. Quartiles have a relative rank error of up to 1%.
    """
    return fence_table(
        read_records(spark, data_dir), MEASURES, rank_error=APPROX_RANK_ERROR
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per grade and flag imbalance if the largest class is more than three times the size of the smallest.

    Returns one row per raw grade, including out-of-range grades. To handle imbalance, see
    ``class_weighted_ridge`` and ``balanced_resample``.
    """
    return class_report(read_records(spark, data_dir), LABEL)


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct value and row counts with sketches, to detect constants, codes and heavy duplication.

    Returns one row per column and one named ``*`` for whole rows. The estimates are typically within 1%.
    """
    return profile.distinct_estimates(read_records(spark, data_dir))


def preview_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records by id, with the columns that cleaning treats as numeric.

    Ties are broken by the remaining columns in order, so the preview is deterministic.
    """
    records = read_records(spark, data_dir)
    columns = ["record_id", *numeric_columns(records)]
    return preview(select_columns(records, columns), order_by=columns)
