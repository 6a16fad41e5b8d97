"""Stage intermediate tables in the cluster's shared storage.

Results that are read more than once are written to Parquet rather than cached. Losing an executor then reruns a
single task instead of the upstream shuffle, and each read benefits from column pruning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gradewright.sources.filesystem import TemporaryFolder
from gradewright.sources.tables import write_table

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Fall back to the system temp folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new temporary folder that is deleted on application exit."""
    return (
        output_dir
        or TemporaryFolder(spark, get_shared_folder(spark), "gradewright-output").path
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet and read it back, truncating its lineage.

    The result stays readable until the enclosing ``scratch_scope`` or the application exits.
    """
    return _stage_in_scope(_staged_in_scope.get(), df)


def _stage_in_scope(scope: list[TemporaryFolder] | None, df: DataFrame) -> DataFrame:
    folder = TemporaryFolder(
        df.sparkSession, get_shared_folder(df.sparkSession), "gradewright-stage"
    )
    if scope is not None:
        scope.append(folder)
    return write_table(df, f"{folder.path}/rows")


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged inside the ``with`` block on exit.

    Write or collect results before exiting, or pass them to the yielded function, which stages them in the parent
    scope so that they outlive the block.
    """
    stage_in_parent = partial(_stage_in_scope, _staged_in_scope.get())
    staged_folders: list[TemporaryFolder] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield stage_in_parent
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.remove()
