"""Counts, means and cross products of columns: the sufficient statistics for a linear model.

Spark sums the values and their products in a standard aggregation. Moments of disjoint sets of rows can then be
pooled, so one pass over a table supports any number of fits and evaluations on any union of its groups.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, combinations_with_replacement
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

import gradewright
from gradewright.frames import (
    aggregate,
    collect_summary,
    create_local_dataframe,
    filter_finite,
)
from gradewright.functions.sql import array_of, quote, to_ddl_schema
from gradewright.operators.skew import null_safe_join, with_group_aggregates

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(gradewright)

MOMENTS_SCHEMA = "n bigint, mean array<double>, low array<double>, high array<double>, scatter array<double>"

# Spark disables whole-stage codegen for an aggregate with more than 100 fields, making it several times slower.
_MAX_AGGREGATES = 70


@dataclass(frozen=True)
class Moments:
    """Summary statistics for k columns, or a batch of such summaries stacked along the first axis.

    ``scatter`` is the k by k matrix of summed products of deviations from the ``mean``.
    """

    n: np.ndarray
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix."""
        return self.scatter / np.asarray(self.n)[..., None, None]

    @property
    def std(self) -> np.ndarray:
        """Population standard deviation of each column; exactly 0 for a constant column."""
        return np.sqrt(np.einsum("...ii->...i", self.covariance).clip(min=0))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with 0 for entries that involve a constant column."""
        std_products = self.std[..., :, None] * self.std[..., None, :]
        return self.covariance / np.where(std_products > 0, std_products, 1.0)

    @property
    def needs_centring(self) -> bool:
        """Whether any mean is so large relative to its spread that uncentred sums lose too much precision.

        The threshold is six significant digits in the variance.
        """
        min_variance = 1e-10 * min(self.n, 1e6) * self.mean**2
        return bool(
            np.any((self.low < self.high) & (np.diag(self.covariance) < min_variance))
        )

    def of_columns(self, indices: Sequence[int]) -> "Moments":
        vectors = (field[..., indices] for field in (self.mean, self.low, self.high))
        return Moments(self.n, *vectors, self.scatter[..., indices, :][..., indices])

    def with_unit_weight(self) -> "Moments":
        """Return these moments rescaled to a total row weight of 1."""
        return replace(self, n=np.ones_like(self.n), scatter=self.covariance)


def pool(parts: Iterable[Moments | None]) -> Moments | None:
    """Merge the moments of disjoint sets of rows (Chan, Golub and LeVeque, 1979). None represents no rows."""
    if not (fields := [vars(part).values() for part in parts if part is not None]):
        return None
    counts, means, lows, highs, scatters = map(np.stack, zip(*fields))
    low, high = lows.min(axis=0), highs.max(axis=0)
    # Clipping keeps the mean of a constant column exact, so its deviations stay 0.
    mean = np.clip(counts @ means / counts.sum(), low, high)
    between_scatter = (means - mean).T * counts @ (means - mean)
    return Moments(
        counts.sum(), mean, low, high, scatters.sum(axis=0) + between_scatter
    )


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over the rows in which all ``columns`` are finite."""
    return pool(moments_by_group(df, columns, "0").values())


def moments_by_group(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[Any, Moments]:
    """Compute ``table_moments`` per value of ``group_expr``, which must have low cardinality (terms, classes, folds).

    If a large offset in a column caused a loss of precision, a second pass centres the values on each group's means.
    """
    values_df = _select_group_values(df, columns, group_expr)
    k = len(columns)
    centre_columns = [f"_centre_{i}" for i in range(k)]
    group_moments = _collect_moments(
        values_df.selectExpr("*", *(f"0D AS {name}" for name in centre_columns)), k, {}
    )
    if not any(moments.needs_centring for moments in group_moments.values()):
        return group_moments
    means = {key: moments.mean for key, moments in group_moments.items()}
    schema = to_ddl_schema(
        {
            "_group": dict(values_df.dtypes)["_group"],
            **dict.fromkeys(centre_columns, "double"),
        }
    )
    means_df = create_local_dataframe(
        df.sparkSession, [(key, *mean) for key, mean in means.items()], schema
    )
    return _collect_moments(
        null_safe_join(values_df, broadcast(means_df), ["_group"]), k, means
    )


def map_group_moments(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    func: Callable[[Moments], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Return one row per ``key``, at any cardinality. ``func`` maps a batch of moments to the ``schema`` columns.

    Values are centred on each key's minimum. Only the aggregated sums reach Python, one batch of keys at a time.
    """
    k = len(columns)
    minima = {f"_centre_{i}": f"min(_value_{i})" for i in range(k)}
    sums_df = _sum_products(
        with_group_aggregates(
            _select_group_values(df, columns, quote(key)), ["_group"], **minima
        ),
        k,
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _, n, *array_columns = batch.columns
            totals, low, high = (
                field.flatten().to_numpy().reshape(len(keys), -1)
                for field in array_columns
            )
            yield pa.record_batch(
                {
                    key: keys,
                    **func(
                        _moments_from_sums(n.to_numpy(), totals, low, high, centre=low)
                    ),
                }
            )

    return sums_df.mapInArrow(
        map_batches, f"{quote(key)} {dict(df.dtypes)[key]}, {schema}"
    )


def moments_to_table(spark: SparkSession, moments: Moments | None) -> DataFrame:
    rows = (
        [
            (
                int(moments.n),
                moments.mean,
                moments.low,
                moments.high,
                moments.scatter.ravel(),
            )
        ]
        if moments
        else []
    )
    return create_local_dataframe(spark, rows, MOMENTS_SCHEMA)


def moments_from_table(df: DataFrame) -> Moments | None:
    return pool(
        Moments(
            *map(np.array, (n, mean, low, high)), np.reshape(scatter, (len(mean), -1))
        )
        for n, mean, low, high, scatter in collect_summary(df)
    )


def _select_group_values(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> DataFrame:
    value_exprs = (
        f"double({quote(column)}) AS _value_{i}" for i, column in enumerate(columns)
    )
    return filter_finite(df, columns).selectExpr(
        f"{group_expr} AS _group", *value_exprs
    )


def _sum_products(df: DataFrame, k: int, n_shards: int = 1) -> DataFrame:
    """Aggregate each group's ``totals`` (sums of the centred values, then of their products), minima and maxima.

    Each group yields ``n_shards`` rows, and the terms of each array are distributed round-robin across them.
    """
    values = [f"_value_{i}" for i in range(k)]
    centred = [f"_centred_{i}" for i in range(k)]
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(centred, 2)]
    df = df.selectExpr(
        "*", *(f"_value_{i} - _centre_{i} AS _centred_{i}" for i in range(k))
    )
    df = df.selectExpr(
        "*",
        (
            f"explode(sequence(0, {n_shards - 1})) AS _share"
            if n_shards > 1
            else "0 AS _share"
        ),
    )

    def select_shard_term(terms: Sequence[str]) -> str:
        when_clauses = " ".join(
            f"WHEN {shard} THEN {term}" for shard, term in enumerate(terms[:-1])
        )
        return (
            f"CASE _share {when_clauses} ELSE {terms[-1]} END"
            if when_clauses
            else terms[-1]
        )

    def agg_terms(agg_func: str, terms: Sequence[str]) -> str:
        return array_of(
            f"{agg_func}({select_shard_term(batch)})"
            for batch in batched(terms, n_shards)
        )

    totals = agg_terms("sum", [*centred, *products])
    low = agg_terms("min", values)
    high = agg_terms("max", values)
    return aggregate(
        df, ["_group", "_share"], n="count(*)", totals=totals, low=low, high=high
    )


def _collect_moments(
    df: DataFrame, k: int, centres: Mapping[Any, np.ndarray]
) -> dict[Any, Moments]:
    array_sizes = {"totals": k + math.comb(k + 1, 2), "low": k, "high": k}
    shards_by_group: dict[Any, list] = {}
    for row in collect_summary(
        _sum_products(df, k, math.ceil(sum(array_sizes.values()) / _MAX_AGGREGATES))
    ):
        shards_by_group.setdefault(row["_group"], []).append(row)
    group_moments = {}
    for key, shards in shards_by_group.items():
        shards.sort(key=lambda row: row["_share"])
        arrays = (
            np.column_stack([row[name] for row in shards]).ravel()[:size]
            for name, size in array_sizes.items()
        )
        group_moments[key] = _moments_from_sums(
            np.int64(shards[0].n), *arrays, centre=centres.get(key, 0.0)
        )
    return group_moments


def _moments_from_sums(
    n: np.ndarray,
    totals: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    centre: np.ndarray | float,
) -> Moments:
    k = low.shape[-1]
    sums, i, j = totals[..., :k], *np.triu_indices(k)
    offset = sums / n[..., None]
    non_constant = low < high
    scatter = np.empty((*low.shape, k))
    comoments = totals[..., k:] - sums[..., i] * offset[..., j]
    scatter[..., i, j] = scatter[..., j, i] = np.where(
        non_constant[..., i] & non_constant[..., j], comoments, 0.0
    )
    return Moments(n, np.clip(centre + offset, low, high), low, high, scatter)
