"""Spark session setup, library configuration and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.gradewright.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.gradewright.broadcastBytes"
BYTES_PER_BATCH_KEY = "spark.gradewright.bytesPerBatch"


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session for the CLI. The library itself works with any session."""
    defaults = {
        "spark.app.name": "gradewright",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.maxConcurrentOutputFileWriters": "4",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.config(map=defaults | (overrides or {})).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Skewed keys above this limit are split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the input size limit per streaming micro-batch, in bytes. Defaults to 1 GiB per core."""
    return int(
        spark.conf.get(BYTES_PER_BATCH_KEY, None)
        or spark.sparkContext.defaultParallelism * 1024**3
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one action use cores that another leaves idle. All actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
