"""Train ridge models on ten random holdout splits to measure prediction error and model stability."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import create_local_dataframe
from gradewright.functions.sql import to_ddl_schema
from gradewright.operators.holdouts import RUNS, repeated_holdouts
from gradewright.operators.scaling import (
    Scaler,
    scaler_from_moments,
    standardise,
    z_name,
)
from gradewright.operators.scoring import LinearModel
from gradewright.plans.inputs import clean_records
from gradewright.schema import FEATURES, LABEL
from gradewright.sources.csv_files import read_csv_columns, write_csv
from gradewright.sources.models import (
    ModelStore,
    build_model_table,
    summarise_coefficients,
)
from gradewright.sources.reports import write_report
from gradewright.sources.scratch import resolve_output_folder, scratch_scope

Z_FEATURES = tuple(map(z_name, FEATURES))
_INPUT_COLUMNS = (*FEATURES, *Z_FEATURES, LABEL)

RUN_SCHEMA = to_ddl_schema(
    {
        "run": "int",
        "n_train": "bigint",
        "n_test": "bigint",
        **dict.fromkeys(
            [*(f"b_{feature}" for feature in FEATURES), "intercept", "rmse", "r2"],
            "double",
        ),
    }
)


class TrainedRuns(NamedTuple):
    """Training output: ``results`` with one row per run, the model table and the fitted scaler."""

    results: DataFrame
    models: DataFrame
    scaler: Scaler


def fit_runs(
    df: DataFrame, runs: Iterable[int] = RUNS, key: str | None = None
) -> TrainedRuns:
    """Fit and evaluate one model per run on z-scored features. Rows with the same ``key`` stay in the same split.

    The fit is scale-invariant, so a single pass over the raw values produces the scaler and all models.
    """
    spark = df.sparkSession
    holdouts = repeated_holdouts(df, FEATURES, LABEL, runs, key)
    total_moments = holdouts[min(holdouts)].all_rows
    scaler = scaler_from_moments(total_moments, FEATURES) if total_moments else {}
    results, models = [], {}
    for run, holdout in holdouts.items():
        model_params = [None] * (len(FEATURES) + 1)
        if holdout.fit:
            models[run] = model = LinearModel.from_fit(
                holdout.fit, FEATURES
            ).on_zscores(scaler)
            model_params = [*model.coefficients.values(), model.intercept]
        results.append(
            (run, holdout.n_train, holdout.n_test, *model_params, *holdout.metrics)
        )
    return TrainedRuns(
        create_local_dataframe(spark, results, RUN_SCHEMA),
        build_model_table(spark, models, scaler),
        scaler,
    )


def write_run_reports(store: ModelStore, results: DataFrame) -> None:
    """Write reports for the row count, per-run error metrics and coefficient statistics of the stored models."""
    write_report(
        results.limit(1).selectExpr("n_train + n_test AS n_rows"),
        store.path,
        "training_rows",
    )
    write_report(
        results.select("run", "rmse", "r2").orderBy("run"), store.path, "metrics"
    )
    write_report(summarise_coefficients(store.load()), store.path, "coefficients")


def train_and_save(df: DataFrame, model_dir: str, key: str | None = None) -> DataFrame:
    """Run ``fit_runs``, overwrite the models and reports in ``model_dir``, and return the results."""
    results, models, _ = fit_runs(df, key=key)
    store = ModelStore(df.sparkSession, model_dir)
    store.save(models, replace_all=True)
    write_run_reports(store, results)
    return results


def train(spark: SparkSession, zscored_export: str, model_dir: str) -> DataFrame:
    """Train on the z-scored CSV export in a single scan, and overwrite the models and reports in ``model_dir``.

    Accepts any CSV containing the seven features and the grade, with headers such as ``study_hours`` or ``StudyHours``.
    """
    column_types = dict.fromkeys([*FEATURES, LABEL], "double")
    return train_and_save(
        read_csv_columns(spark, zscored_export, column_types), model_dir
    )


def train_grade_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full training pipeline: clean and standardise the records, export the model inputs and train on them.

    Returns one row per run with the train and test sizes, the z-score coefficients, and the test RMSE and R-squared.
    """
    folder = resolve_output_folder(spark, output_dir)
    with scratch_scope():
        zscored = standardise(clean_records(spark, data_dir, keep=()), FEATURES)
        write_csv(zscored.select(*_INPUT_COLUMNS), f"{folder}/training_input")
    return train(spark, f"{folder}/training_input", f"{folder}/models")
