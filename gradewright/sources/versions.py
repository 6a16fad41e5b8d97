"""Versioned Parquet tables that stay readable during writes.

Each write goes to a new version folder that becomes visible only once it is marked complete. An interrupted write
leaves the previous state intact, and repeating a completed write is a no-op, so batch replays are idempotent.
A table instance deletes only the superseded folders it created. The few left over from each previous run are
ignored and left to the storage retention policy.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradewright.frames import create_local_dataframe
from gradewright.operators.ranking import latest_per_key
from gradewright.operators.skew import lookup_join
from gradewright.sources import filesystem
from gradewright.sources.filesystem import ManagedFolder
from gradewright.sources.scratch import scratch_scope, stage
from gradewright.sources.tables import write_table


class VersionedTable:
    """A table stored as numbered versions that share a schema, such as one version per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own: dict[int, ManagedFolder] = {}

    def folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def has(self, version: int) -> bool:
        return filesystem.is_complete(self.spark, self.folder(version))

    def versions(self) -> list[int]:
        names = filesystem.list_complete_subfolders(self.spark, self.path)
        return sorted(int(name.removeprefix("version=")) for name in names)

    def write(
        self, df: DataFrame, version: int, partition_by: str | None = None
    ) -> None:
        if not self.has(version) and (
            new_folder := _write_and_mark_complete(
                df, self.folder(version), partition_by
            )
        ):
            self._own[version] = new_folder

    def advance(self, snapshot_df: DataFrame, version: int) -> None:
        """Write a snapshot that supersedes all earlier versions, retaining the previous one for batch replay."""
        self.write(snapshot_df, version)
        for expired_version in [
            owned_version for owned_version in self._own if owned_version < version - 1
        ]:
            self._own.pop(expired_version).remove()

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all by default), including the ``version`` column."""
        folders = [
            self.folder(version)
            for version in (self.versions() if versions is None else versions)
        ]
        schema = StructType(list(self.schema)).add("version", "long")
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def latest(self) -> DataFrame:
        return self.read(self.versions()[-1:]).drop("version")

    def before(self, version: int) -> DataFrame:
        """Return the snapshot preceding batch ``version``, assuming every batch from 0 onwards writes a version."""
        return self.read([version - 1] if version else []).drop("version")


class _Layer(NamedTuple):
    """A layer containing the upserts from version ``first`` to ``last``, inclusive."""

    first: int
    last: int


class KeyedTable:
    """A merge-on-read table that stores upserts as layers, where newer layers override older ones by key.

    Each upsert writes a new layer. An existing layer is compacted into it only once the combined size of the
    layers after it reaches its own. Sizes therefore halve from layer to layer, which keeps the layer count low, and
    a large layer is rewritten only after an equal volume of data has been upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self._own: dict[_Layer, ManagedFolder] = {}

    def next_version(self) -> int:
        """Return the next version number, or 0 if the table has not been written yet."""
        return layers[-1].last + 1 if (layers := self._layers()) else 0

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert rows, replacing all stored rows with the same key. Only the first write may contain duplicate keys.

        A ``version`` that is already stored is skipped. Streaming jobs pass their batch ID as the version.
        """
        layers = self._layers()
        next_version = layers[-1].last + 1 if layers else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        to_compact = self._outweighed(layers)
        layer = _Layer(to_compact[0].first if to_compact else next_version, version)
        with scratch_scope():
            merged_df = (
                self._replace(self._read(to_compact), stage(updates_df))
                if to_compact
                else updates_df
            )
            if new_folder := _write_and_mark_complete(
                merged_df.sortWithinPartitions(*self.keys), self._folder(layer)
            ):
                self._own[layer] = new_folder
        for expired_layer in self._own.keys() - {*layers, layer}:
            self._own.pop(expired_layer).remove()

    def read(self, key_predicate: str = "true") -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the key columns.

        Files are sorted by key, so range predicates benefit from data skipping. The result stays readable during
        the next upsert, but the one after that may delete its files.
        """
        return self._read(self._layers(), key_predicate)

    def _layers(self) -> list[_Layer]:
        """Return the active layers, oldest first."""
        names = filesystem.list_complete_subfolders(self.spark, self.path)
        stored_layers = (
            _Layer(*map(int, name.removeprefix("versions=").split("-")))
            for name in names
        )
        active_layers: list[_Layer] = []
        for layer in sorted(stored_layers, key=lambda layer: -layer.last):
            if not active_layers or layer.last < active_layers[0].first:
                active_layers.insert(0, layer)
        return active_layers

    def _outweighed(self, layers: list[_Layer]) -> list[_Layer]:
        """Return the layers to compact, starting at the oldest one no larger than all newer layers combined."""
        sizes = [
            filesystem.size_in_bytes(self.spark, self._folder(layer))
            for layer in layers
        ]
        return next(
            (
                layers[index:]
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            [],
        )

    def _read(self, layers: Sequence[_Layer], key_predicate: str = "true") -> DataFrame:
        if not layers:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        base_df, *delta_dfs = (
            reader.parquet(self._folder(layer)).filter(key_predicate)
            for layer in layers
        )
        if len(delta_dfs) > 1:
            tagged_dfs = (
                df.selectExpr("*", f"{index} AS _layer")
                for index, df in enumerate(delta_dfs)
            )
            delta_dfs = [
                stage(
                    latest_per_key(
                        reduce(DataFrame.union, tagged_dfs), self.keys, ["_layer"]
                    ).drop("_layer")
                )
            ]
        return reduce(self._replace, delta_dfs, base_df)

    def _replace(self, target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return lookup_join(
            target_df, updates_df.select(*self.keys), self.keys, "anti"
        ).unionByName(updates_df)

    def _folder(self, layer: _Layer) -> str:
        return f"{self.path}/versions={layer.first}-{layer.last}"


def _write_and_mark_complete(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> ManagedFolder | None:
    """Write a table and mark it complete. Return the new folder, or ``None`` if it already existed."""
    spark = df.sparkSession
    new_folder = (
        None if filesystem.exists(spark, folder) else ManagedFolder(spark, folder)
    )
    write_table(df, folder, partition_by)
    filesystem.mark_complete(spark, folder)
    return new_folder
