"""Fit and apply scalers, and monitor feature drift."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import aggregate, filter_finite
from gradewright.functions.numbers import is_finite
from gradewright.functions.sql import all_of
from gradewright.operators.columns import numeric_columns
from gradewright.operators.scaling import (
    apply_scaler,
    assemble_features,
    compute_scaler_drift,
    fit_scales,
    standardise,
    z_name,
)
from gradewright.plans.inputs import saved_scaler
from gradewright.schema import FEATURES, LABEL
from gradewright.session import run_concurrently
from gradewright.sources.reports import write_report
from gradewright.sources.scratch import resolve_output_folder
from gradewright.sources.tables import read_records, read_table, write_table


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store the mean and sample standard deviation of each numeric column's finite values.

    Returns the ``scaler`` table, with one row per column. Constant columns get a standard deviation of 1.
    """
    records = read_records(spark, data_dir)
    return write_table(
        fit_scales(records, numeric_columns(records)),
        f"{resolve_output_folder(spark, output_dir)}/scaler",
    )


def standardise_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append z-scores for the numeric columns of ``lineitem``, selected by data type.

    All rows are preserved. A z-score is null if the value is not finite or its column has fewer than two values.
    """
    line_items = read_table(spark, data_dir, "lineitem")
    return standardise(line_items, numeric_columns(line_items))


def feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the records with the saved scaler and store their features as MLlib vectors.

    Records are dropped unless all seven features are finite. The ``left_out`` report counts the dropped rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = read_records(spark, data_dir)
    zscore_columns = [z_name(feature) for feature in FEATURES]
    scaled = apply_scaler(
        filter_finite(records, FEATURES), saved_scaler(spark, data_dir)
    )
    vectors = assemble_features(
        scaled.select("record_id", *zscore_columns, LABEL), zscore_columns
    )
    counts = aggregate(
        records,
        n_rows="count(*)",
        n_left_out=f"count(*) - count_if{all_of(map(is_finite, FEATURES))}",
    )
    stored_vectors, _ = run_concurrently(
        spark,
        lambda: write_table(vectors, f"{folder}/vectors"),
        lambda: write_report(counts, folder, "left_out"),
    )
    return stored_vectors.drop("features")


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each term's feature drift relative to the saved scaler used for forecasts.

    Returns one row per term and feature. Refit the scaler if ``mean_shift`` is far from 0 or ``std_ratio`` far from 1.
    """
    return compute_scaler_drift(
        read_records(spark, data_dir).filter("term IS NOT NULL"),
        saved_scaler(spark, data_dir),
        ["term"],
    )
