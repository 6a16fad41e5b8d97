"""Streaming table sources, query runners and idempotent sinks."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gradewright.functions.sql import to_ddl_schema
from gradewright.schema import TABLE_TYPES
from gradewright.session import bytes_per_batch
from gradewright.sources.quarantine import OUTCOME, with_outcome
from gradewright.sources.scratch import scratch_scope
from gradewright.sources.tables import table_path
from gradewright.sources.versions import KeyedTable

# State grows with key cardinality, so keep it on disk rather than on the heap. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's files as a stream, oldest first, in micro-batches of bounded size."""
    reader = spark.readStream.schema(to_ddl_schema(TABLE_TYPES[table_name])).option(
        "maxBytesPerTrigger", bytes_per_batch(spark)
    )
    # A glob matches either a single file or a directory, whereas a plain path must be a directory.
    return reader.parquet(table_path(data_dir, "{" + table_name + "}"))


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> None:
    """Run a query until all available input is processed or, given a trigger ``interval``, until it is stopped."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _query_start_lock, _apply_state_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch is replayed after a failure."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_with_cleanup)
    run_stream(stream_df.sparkSession, writer, folder, interval)


def drain(batch_df: DataFrame) -> None:
    """Send an already stored batch to the no-op sink. Spark commits a batch's state only when its rows are read."""
    batch_df.write.format("noop").mode("append").save()


def run_upserts(
    updates_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    table_name: str,
    interval: str | None,
) -> DataFrame:
    """Materialize a streaming aggregate by upserting each batch's changed rows, and return the resulting table."""
    table = KeyedTable(
        updates_df.sparkSession, f"{folder}/{table_name}", updates_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            drain(batch_df)
        else:
            table.upsert(batch_df, batch_id)

    run_batches(updates_df, upsert_batch, folder, interval, mode="update")
    return table.read()


def run_appends(
    stream_df: DataFrame,
    accept_when: str,
    folder: str,
    table_name: str,
    interval: str | None,
) -> DataFrame:
    """Append each row exactly once to the table's accepted or quarantined partition, and return both partitions."""
    classified_df = with_outcome(stream_df, accept_when)
    writer = (
        classified_df.writeStream.format("parquet")
        .partitionBy(OUTCOME)
        .option("path", f"{folder}/{table_name}")
    )
    run_stream(stream_df.sparkSession, writer, folder, interval)
    return stream_df.sparkSession.read.schema(classified_df.schema).parquet(
        f"{folder}/{table_name}"
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. They are only needed at query start, when the config is copied."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
