"""A resumable pipeline for preprocessing, training and forecasting.

Each stage writes to its own folder and marks it complete as its last step. Stages read only completed folders, and
a restart with the same ``output_dir`` skips completed stages. Use a new ``output_dir`` to process new data.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import materialize_summary
from gradewright.operators.columns import numeric_columns
from gradewright.operators.holdouts import RUNS
from gradewright.operators.ranking import latest_per_key
from gradewright.operators.scaling import standardise
from gradewright.plans.forecasts import forecast, read_forecast_results
from gradewright.plans.inputs import clean_records
from gradewright.plans.training import RUN_SCHEMA, fit_runs, write_run_reports
from gradewright.session import run_concurrently
from gradewright.sources import filesystem
from gradewright.sources.models import ModelStore
from gradewright.sources.scratch import resolve_output_folder, scratch_scope
from gradewright.sources.tables import table_path, write_table
from gradewright.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def records_to_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the records, train ten models and score all requests with the first, skipping completed stages.

    Returns one row per request with either its forecast on the repaired grade scale or its first invalid field.
    """
    folder = resolve_output_folder(spark, output_dir)
    prepared_dir, model_dir, forecast_dir = (
        f"{folder}/{name}" for name in ("prepared", "models", "answered")
    )
    _run_if_incomplete(
        spark, prepared_dir, lambda: _prepare(spark, data_dir, prepared_dir)
    )
    _run_if_incomplete(
        spark,
        model_dir,
        lambda: _train(spark, prepared_dir, ModelStore(spark, model_dir)),
    )
    _run_if_incomplete(
        spark,
        forecast_dir,
        lambda: forecast(
            spark, table_path(data_dir, "score_requests"), model_dir, forecast_dir
        ),
    )
    return read_forecast_results(spark, forecast_dir)


def _run_if_incomplete(
    spark: SparkSession, folder: str, run_stage: Callable[[], object]
) -> None:
    if filesystem.is_complete(spark, folder):
        log.info("%s is complete and is kept", folder)
        return
    with scratch_scope():
        run_stage()
    filesystem.mark_complete(spark, folder)


def _prepare(spark: SparkSession, data_dir: str, folder: str) -> None:
    clean_df = clean_records(spark, data_dir)
    run_concurrently(
        spark,
        lambda: write_table(
            standardise(clean_df, numeric_columns(clean_df)), f"{folder}/zscored"
        ),
        lambda: write_table(clean_df, f"{folder}/clean"),
    )


def _train(spark: SparkSession, prepared_dir: str, store: ModelStore) -> None:
    """Fit only the runs missing from the store. Results are written before models, so every saved run has a result."""
    results = VersionedTable(spark, f"{store.path}/results", RUN_SCHEMA)
    if missing_runs := sorted(set(RUNS) - set(store.runs())):
        trained = fit_runs(spark.read.parquet(f"{prepared_dir}/zscored"), missing_runs)
        if not trained.scaler:
            raise ValueError(
                "no record is left after cleaning, so there is nothing to train on"
            )
        results.write(trained.results.coalesce(1), version=len(results.versions()))
        store.save(trained.models)
    write_run_reports(
        store, materialize_summary(latest_per_key(results.read(), ["run"], ["version"]))
    )
