"""Persist models trained on an earlier cohort and evaluate them on the current records."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.operators.duplicates import distinct_rows
from gradewright.operators.ranking import top_per_key
from gradewright.operators.scoring import (
    compare_models,
    compute_confusion_matrix,
    predict,
    predict_labelled,
)
from gradewright.plans.inputs import load_saved_model, saved_models
from gradewright.schema import FEATURES, HIGHEST_GRADE, LABEL, LOWEST_GRADE
from gradewright.sources.models import (
    ModelStore,
    summarise_coefficients,
    explode_models,
)
from gradewright.sources.reports import write_report
from gradewright.sources.scratch import resolve_output_folder
from gradewright.sources.tables import read_records, read_table

TOP_RESIDUALS_PER_COURSE = 3


def store_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the saved models to a model store, one folder per run, and load them back.

    Returns one row per run and feature, preserving each run's feature order.
    """
    store = ModelStore(spark, f"{resolve_output_folder(spark, output_dir)}/models")
    store.save(read_table(spark, data_dir, "saved_models"))
    return explode_models(store.load())


def coefficient_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the stability of each coefficient and the intercept across the saved runs.

    Returns their means and population standard deviations, and writes them to the ``coefficients`` report.
    """
    summary = summarise_coefficients(read_table(spark, data_dir, "saved_models"))
    return write_report(
        summary, resolve_output_folder(spark, output_dir), "coefficients"
    )


def predict_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record with the production model. The prediction is null if any feature is not finite.

    Predictions are neither clamped nor rounded. Unlabelled records are also scored.
    """
    predictions = predict(
        read_records(spark, data_dir), load_saved_model(spark, data_dir)
    )
    return predictions.select("record_id", LABEL, "prediction")


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute RMSE and R-squared for every saved run on the current records.

    Returns one row per run and writes the ``metrics`` report. Errors are measured against the grade as stored.
    """
    metrics = compare_models(
        read_records(spark, data_dir), saved_models(spark, data_dir), LABEL
    )
    return write_report(
        metrics.drop("bias"), resolve_output_folder(spark, output_dir), "metrics"
    )


def grade_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's confusion matrix, rounding predictions to the nearest valid grade.

    Returns one row per observed pair of actual and predicted grades. Shares sum to 1 for each actual grade.
    """
    predictions = predict_labelled(
        read_records(spark, data_dir), load_saved_model(spark, data_dir), LABEL
    )
    return compute_confusion_matrix(
        predictions, LABEL, LOWEST_GRADE, HIGHEST_GRADE, "predicted_grade"
    )


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: the three distinct records per course with the largest absolute residuals.

    ``residual`` is the grade minus the production model's raw prediction. Ties are broken by ascending ``record_id``.
    """
    records = read_records(spark, data_dir).filter("course_id IS NOT NULL")
    deduplicated = distinct_rows(records, ["course_id", "record_id", *FEATURES, LABEL])
    predictions = predict_labelled(
        deduplicated, load_saved_model(spark, data_dir), LABEL
    )
    residuals = predictions.selectExpr(
        "course_id",
        "record_id",
        LABEL,
        "prediction",
        f"{LABEL} - prediction AS residual",
    )
    order_by = f"abs(residual) DESC, record_id, {LABEL}, prediction"
    top_residuals = top_per_key(
        residuals, ["course_id"], order_by, TOP_RESIDUALS_PER_COURSE
    )
    return top_residuals.select(
        "course_id", "place", "record_id", LABEL, "prediction", "residual"
    )
