"""Connected components over an edge list."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradewright.frames import aggregate
from gradewright.operators.skew import with_group_aggregates
from gradewright.session import rows_per_task
from gradewright.sources.scratch import scratch_scope, stage

EDGE_SCHEMA = "vertex long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with the smallest vertex in its ``component``. That root vertex gets no row of its own.

    Each partition first contracts its edges into stars. While stars from different partitions overlap, they are
    merged with large-star and small-star steps (Kiveris et al., 2014).
    """
    with scratch_scope() as retain:
        while True:
            edges = stage(edges)
            n_partitions = max(
                math.ceil(edges.count() / rows_per_task(edges.sparkSession)), 1
            )
            contracted = edges.repartition(n_partitions).mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
            stars = contracted if n_partitions == 1 else stage(contracted.distinct())
            degrees = aggregate(
                _symmetrize_edges(stars),
                ["vertex"],
                n="count(*)",
                is_leaf="any(other < vertex)",
            )
            if n_partitions == 1 or not degrees.filter("is_leaf AND n > 1").count():
                return retain(stars.withColumnRenamed("other", "component"))
            edges = _small_star(stage(_large_star(stars)))


def local_connected_components(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable vertex for each of the vertices 0 to ``n_vertices - 1`` of an in-memory graph."""
    roots = np.arange(n_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        vertices, (src, dst) = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = vertices[local_connected_components(len(vertices), src, dst)]
        yield pa.record_batch({"vertex": vertices, "other": roots}).filter(
            vertices != roots
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("other AS vertex", "vertex AS other"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["vertex"], smallest="min(other)"
    )
    return (
        with_min.filter("other > vertex")
        .selectExpr("other AS vertex", "least(vertex, smallest) AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to their minimum. All edges must satisfy ``other < vertex``."""
    with_min = with_group_aggregates(edges, ["vertex"], smallest="min(other)")
    return with_min.selectExpr(
        "IF(other = smallest, vertex, other) AS vertex", "smallest AS other"
    ).distinct()
