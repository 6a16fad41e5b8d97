"""Grade forecasts for requests that students submit through the form. Duplicate requests are counted once."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import aggregate, with_expressions
from gradewright.functions import statistics
from gradewright.functions.numbers import clamp
from gradewright.operators import forms
from gradewright.operators.asof import asof_join
from gradewright.operators.outliers import compute_independent_fences
from gradewright.operators.scoring import LinearModel, predict_ensemble
from gradewright.plans.inputs import (
    LIVE_RUN,
    read_input,
    load_saved_model,
    saved_models,
)
from gradewright.schema import FEATURES, HIGHEST_GRADE, LABEL, LOWEST_GRADE
from gradewright.sources import filesystem
from gradewright.sources.csv_files import MALFORMED_LINE
from gradewright.sources.models import ModelStore
from gradewright.sources.quarantine import OUTCOME, write_with_quarantine
from gradewright.sources.scratch import resolve_output_folder
from gradewright.sources.tables import read_records, read_table, table_path

_CLAMPED_PREDICTION = clamp("prediction", LOWEST_GRADE, HIGHEST_GRADE)


def forecast_grades(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Apply ``score_requests`` with the seven features and the valid grade range."""
    return forms.score_requests(requests, FEATURES, model, LOWEST_GRADE, HIGHEST_GRADE)


def forecast(
    spark: SparkSession,
    requests_path: str,
    model_dir: str,
    output_dir: str,
    run: int = LIVE_RUN,
    input_format: str = "parquet",
) -> DataFrame:
    """Score a table of request ids and user-entered features, overwriting ``forecasts`` and its quarantine.

    ``model_dir`` is a model store, or a directory with the tables ``saved_models`` and ``saved_scaler``. Nothing is
    written if the model or the scaler is missing a feature. A CSV line with too many or too few fields is quarantined
    in full, with ``bad_field`` set to ``malformed_line``.
    """
    if filesystem.exists(spark, table_path(model_dir, "saved_models")):
        model = load_saved_model(spark, model_dir, run)
    else:
        model = ModelStore(spark, model_dir).load_model(run)
    forecasts = forecast_grades(
        read_input(spark, requests_path, input_format, as_text=True), model
    )
    is_malformed = (
        f"{MALFORMED_LINE} IS NOT NULL"
        if MALFORMED_LINE in forecasts.columns
        else "false"
    )
    output_exprs = {
        "request_id": f"IF({is_malformed}, try_cast(request_id AS bigint), bigint(request_id))",
        "prediction": f"IF({is_malformed}, NULL, prediction)",
        "bad_field": f"IF({is_malformed}, '{MALFORMED_LINE}', bad_field)",
    }
    write_with_quarantine(
        with_expressions(forecasts, output_exprs).distinct(),
        f"{output_dir}/forecasts",
        forms.IS_VALID,
    )
    return read_forecast_results(spark, output_dir)


def read_forecast_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored forecast or first invalid field for each request."""
    reader = spark.read.schema("request_id bigint, prediction double, bad_field string")
    return reader.parquet(f"{output_dir}/forecasts").drop(OUTCOME)


def score_request_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the forecast job: validate each request, then score it with the live model or report its first invalid field.

    Returns one row per request. Forecasts are clamped to [0, 3] and rounded to two decimal places.
    """
    return forecast(
        spark,
        table_path(data_dir, "score_requests"),
        data_dir,
        resolve_output_folder(spark, output_dir),
    )


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, blank and malformed values for each form field.

    Fields are validated independently, which shows where the form needs a better hint or stricter input validation.
    """
    return forms.count_field_errors(
        read_table(spark, data_dir, "score_requests"), FEATURES, "request_id"
    )


def ensemble_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the predictions of all saved runs for each valid request, and report their spread.

    Only the mean is clamped to the grade range; the minimum, maximum and spread use the raw predictions.
    """
    requests = (
        _read_valid_requests(spark, data_dir).select("request_id", *FEATURES).distinct()
    )
    predictions = predict_ensemble(
        requests, list(saved_models(spark, data_dir).values())
    )
    return with_expressions(predictions, {"prediction": _CLAMPED_PREDICTION}).drop(
        *FEATURES
    )


def requests_outside_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in valid requests that are outliers relative to the records, where the model has to extrapolate.

    Returns one row per request and outlier field, with that feature's IQR fences computed over all raw records.
    """
    fences = compute_independent_fences(read_records(spark, data_dir), FEATURES)
    return forms.find_outlier_fields(
        _read_valid_requests(spark, data_dir), fences, "request_id"
    ).distinct()


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each grade with the latest forecast for the same student and course as of the time it was recorded.

    Returns one row per term with the record count, the number matched to a valid request, and forecast bias and RMSE.
    """
    join_keys = ["student_id", "course_id"]
    records = (
        read_records(spark, data_dir)
        .select("record_id", *join_keys, "term", "recorded_at", LABEL)
        .dropna()
    )
    requests = read_table(spark, data_dir, "score_requests").dropna(subset=join_keys)
    prediction_expr = f"{load_saved_model(spark, data_dir).prediction} AS prediction"
    forecasts = forms.filter_valid_requests(requests, FEATURES).selectExpr(
        *join_keys, "submitted_at", "request_id", prediction_expr
    )
    key_rows = records.select(*join_keys).union(requests.select(*join_keys))
    joined = asof_join(
        records.distinct(),
        forecasts,
        join_keys,
        "recorded_at",
        "submitted_at",
        "request_id",
        key_rows,
    )
    return aggregate(
        with_expressions(joined, {"prediction": _CLAMPED_PREDICTION}),
        ["term"],
        n_records="count(*)",
        n_matched="count(request_id)",
        bias=statistics.bias("prediction", LABEL),
        rmse=statistics.rmse("prediction", LABEL),
    )


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.filter_valid_requests(
        read_table(spark, data_dir, "score_requests"), FEATURES
    )
