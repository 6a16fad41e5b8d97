"""Streaming forecasts for incoming form requests."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.operators import forms
from gradewright.operators.duplicates import deduplicate_stream
from gradewright.operators.ranking import latest_per_key
from gradewright.plans.forecasts import forecast_grades, read_forecast_results
from gradewright.plans.inputs import load_saved_model
from gradewright.schema import FEATURES, HIGHEST_GRADE, LOWEST_GRADE
from gradewright.sources.scratch import resolve_output_folder
from gradewright.streaming.runtime import read_table_stream, run_appends, run_upserts


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each request exactly once, however late its duplicates arrive, and quarantine invalid requests.

    Returns all results written to ``forecasts`` so far, which match the output of ``score_request_batch``.
    """
    folder = resolve_output_folder(spark, output_dir)
    forecasts_df = forecast_grades(
        read_table_stream(spark, data_dir, "score_requests"),
        load_saved_model(spark, data_dir),
    )
    run_appends(
        deduplicate_stream(forecasts_df, ["request_id"]),
        forms.IS_VALID,
        folder,
        "forecasts",
        interval,
    )
    return read_forecast_results(spark, folder)


def stream_latest_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the forecast from the latest valid request for each student and course.

    Late-arriving requests never overwrite newer ones. Ties on ``submitted_at`` are broken by the highest
    ``request_id``. Returns the ``latest_forecasts`` table.
    """
    keys = ["student_id", "course_id"]
    requests_df = forms.filter_valid_requests(
        read_table_stream(spark, data_dir, "score_requests").dropna(subset=keys),
        FEATURES,
    )
    prediction = forms.format_forecast(
        load_saved_model(spark, data_dir).prediction, LOWEST_GRADE, HIGHEST_GRADE
    )
    forecasts_df = requests_df.selectExpr(
        *keys, "submitted_at", "request_id", f"{prediction} AS prediction"
    )
    latest_df = latest_per_key(forecasts_df, keys, ["submitted_at", "request_id"])
    stored_df = run_upserts(
        latest_df,
        keys,
        resolve_output_folder(spark, output_dir),
        "latest_forecasts",
        interval,
    )
    return stored_df.drop("submitted_at")
