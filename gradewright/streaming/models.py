"""Streaming jobs for monitoring prediction error and incrementally refitting a model."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import aggregate
from gradewright.operators.moments import (
    MOMENTS_SCHEMA,
    moments_from_table,
    moments_to_table,
    pool,
    table_moments,
)
from gradewright.operators.scoring import predict_labelled
from gradewright.plans.fitting import RIDGE_SCHEMA, ridge_coefficients
from gradewright.plans.inputs import load_saved_model
from gradewright.schema import FEATURES, LABEL
from gradewright.sources.scratch import resolve_output_folder
from gradewright.sources.versions import VersionedTable
from gradewright.streaming.runtime import drain, read_table_stream, run_batches

WINDOW_DAYS = 7


def stream_model_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute the live model's bias and RMSE over a seven-day sliding window with a one-day slide.

    The state holds daily sums, so each record is aggregated once rather than into all seven of its windows. The
    windows are recomputed from this small state after every batch.
    """
    folder = resolve_output_folder(spark, output_dir)
    records_df = read_table_stream(spark, data_dir, "student_records").filter(
        "recorded_at IS NOT NULL"
    )
    errors_df = predict_labelled(
        records_df, load_saved_model(spark, data_dir), LABEL
    ).selectExpr("date(recorded_at) AS day", f"prediction - {LABEL} AS error")
    daily_df = aggregate(
        errors_df,
        ["day"],
        n="count(*)",
        total="sum(error)",
        squares="sum(error * error)",
    )
    table = VersionedTable(
        spark,
        f"{folder}/model_errors",
        "window_start date, n bigint, bias double, rmse double",
    )

    def write_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            drain(batch_df)
        else:
            table.write(_aggregate_sliding_windows(batch_df), batch_id)

    run_batches(daily_df, write_metrics, folder, interval, mode="complete")
    return table.latest()


def _aggregate_sliding_windows(daily_df: DataFrame) -> DataFrame:
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS age"
    )
    return aggregate(
        exploded_df.selectExpr("*", "day - age AS window_start"),
        ["window_start"],
        n="sum(n)",
        bias="sum(total) / sum(n)",
        rmse="sqrt(sum(squares) / sum(n))",
    )


def stream_ridge_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Refit and publish the ridge model after every batch, using cumulative moments instead of rereading records.

    Returns the latest version of the ``model`` table, which matches ``ridge_fit`` on the same records.
    """
    folder = resolve_output_folder(spark, output_dir)
    moments_table = VersionedTable(spark, f"{folder}/moments", MOMENTS_SCHEMA)
    model_table = VersionedTable(spark, f"{folder}/model", RIDGE_SCHEMA)

    def refit(batch_df: DataFrame, batch_id: int) -> None:
        moments = pool(
            [
                moments_from_table(moments_table.before(batch_id)),
                table_moments(batch_df, batch_df.columns),
            ]
        )
        moments_table.advance(moments_to_table(spark, moments), batch_id)
        model_table.write(ridge_coefficients(spark, moments).coalesce(1), batch_id)

    run_batches(
        read_table_stream(spark, data_dir, "student_records").select(*FEATURES, LABEL),
        refit,
        folder,
        interval,
    )
    return model_table.latest()
