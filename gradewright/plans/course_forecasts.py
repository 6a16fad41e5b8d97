"""Forecasts from per-course models. Grades are not repaired, so each model predicts in its course's own coding."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import create_local_dataframe
from gradewright.functions.sql import literal, to_ddl_schema
from gradewright.operators import forms
from gradewright.operators.moments import table_moments
from gradewright.operators.regression import fit_ridge, fit_ridge_per_key
from gradewright.operators.skew import lookup_join
from gradewright.schema import FEATURES, HIGHEST_GRADE, LABEL, LOWEST_GRADE
from gradewright.sources.quarantine import write_with_quarantine
from gradewright.sources.scratch import resolve_output_folder, scratch_scope
from gradewright.sources.tables import table_path, write_table

_MODEL_TYPES = {
    "n": "bigint",
    **{f"b_{feature}": "double" for feature in FEATURES},
    "intercept": "double",
}


def forecast_by_course(
    spark: SparkSession,
    records_path: str,
    requests_path: str,
    model_dir: str,
    output_dir: str,
    min_records: int = 100,
) -> DataFrame:
    """Fit per-course models and a pooled model, overwrite the stored models, and score every request with them.

    A course's model is used if it has at least ``min_records`` usable records; the pooled model is the fallback.
    Overwrites ``forecasts`` and its quarantine. Returns one row per request with the ``model`` and its ``n_train``.
    """
    with scratch_scope():
        models = write_table(
            _fit_models(spark.read.parquet(records_path)), f"{model_dir}/course_models"
        )
        predictions = _score_requests(
            spark.read.parquet(requests_path), models, min_records
        )
        written_df = write_with_quarantine(
            predictions, f"{output_dir}/forecasts", forms.IS_VALID
        )
    return written_df.select(
        "request_id", "model", "n_train", "prediction", "bad_field"
    )


def course_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the per-course forecast job: score each request with its course's model, falling back to the pooled model.

    See ``forecast_by_course``. Forecasts are null if there are no usable records.
    """
    folder = resolve_output_folder(spark, output_dir)
    input_paths = (
        table_path(data_dir, table) for table in ("student_records", "score_requests")
    )
    return forecast_by_course(spark, *input_paths, f"{folder}/models", folder)


def _fit_models(records: DataFrame) -> DataFrame:
    """Return one model row per course plus a pooled row with a null ``course_id``, so one commit writes them all."""
    pooled_rows = []
    if moments := table_moments(records, [*FEATURES, LABEL]):
        fit = fit_ridge(moments)
        pooled_rows.append((None, int(moments.n), *fit.coefficients, fit.intercept))
    schema = {"course_id": "bigint", **_MODEL_TYPES}
    course_models = fit_ridge_per_key(
        records.filter("course_id IS NOT NULL"), "course_id", FEATURES, LABEL
    )
    return course_models.select(*schema).union(
        create_local_dataframe(records.sparkSession, pooled_rows, to_ddl_schema(schema))
    )


def _score_requests(
    requests: DataFrame, models: DataFrame, min_records: int
) -> DataFrame:
    pooled_model = models.filter("course_id IS NULL").first()

    def coalesce_pooled(column: str) -> str:
        return f"coalesce({column}, {literal(pooled_model and pooled_model[column])})"

    validated_df = forms.validate_requests(
        requests.select("request_id", "course_id", *FEATURES), FEATURES
    ).distinct()
    course_models = models.filter(f"course_id IS NOT NULL AND n >= {min_records}")
    prediction_expr = " + ".join(
        [
            coalesce_pooled("intercept"),
            *(f"{coalesce_pooled(f'b_{feature}')} * {feature}" for feature in FEATURES),
        ]
    )
    scored_df = lookup_join(
        validated_df, course_models, ["course_id"], census=requests
    ).selectExpr("*", f"{prediction_expr} AS raw")
    return scored_df.selectExpr(
        "request_id",
        "IF(n IS NULL, 'pooled', 'course') AS model",
        f"coalesce({coalesce_pooled('n')}, 0) AS n_train",
        f"{forms.format_forecast('raw', LOWEST_GRADE, HIGHEST_GRADE)} AS prediction",
        "bad_field",
        "raw_fields",
    )
