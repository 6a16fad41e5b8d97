"""Quantiles of whole columns, exact or within a rank error, without sorting or shuffling the rows.

Each pass builds a histogram per column, with buckets that widen geometrically with the distance from a *pivot*,
and records each bucket's minimum and maximum. The cumulative count identifies the bucket containing a target rank.
If that bucket has one distinct value, that value is the quantile. Otherwise the next pass places a pivot inside it,
which makes the buckets there at least 256 times narrower. Discrete columns such as codes and scores take one pass;
continuous columns take two to four.

The number of buckets is bounded by the range of a double rather than by the row count; a few thousand per column
is typical. The result does not depend on row order or partitioning.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradewright.frames import TOTAL_WEIGHT, WEIGHT, aggregate, unpivot_weighted_values
from gradewright.functions.numbers import round_to_significant_bits
from gradewright.functions.sql import lookup_by_index

QUARTILES = (0.25, 0.5, 0.75)

COUNTS_SCHEMA = (
    "position int, pivot int, bucket double, n bigint, low double, high double"
)

# Values share a bucket if their distances from the pivot agree in this many significant bits.
_BUCKET_BITS = 9


@dataclass(frozen=True)
class Distribution:
    """A histogram of one column, with buckets in ascending order. Ranks are 1-based."""

    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray

    @property
    def n(self) -> int:
        return int(self.sizes.sum())

    def rank_of(self, p: float) -> int:
        return max(1, math.ceil(p * self.n))

    def ranks_around(self, p: float) -> tuple[int, int]:
        """Return the two ranks between which quantile ``p`` is interpolated."""
        position = p * (self.n - 1)
        return math.floor(position) + 1, math.ceil(position) + 1

    def value_at(self, rank: int, rank_error: float = 0.0) -> float | None:
        """Return an observed value within ``rank_error * n`` of ``rank``, or None if the buckets are too coarse."""
        low, high, first_rank, last_rank = self._bucket_of(rank)
        if (
            low != high
            and min(rank - first_rank, last_rank - rank) > rank_error * self.n
        ):
            return None
        return low if rank - first_rank <= last_rank - rank else high

    def estimate_at(self, rank: int) -> float:
        """Estimate the value at ``rank`` by interpolation. The estimate always lies in the correct bucket."""
        low, high, first_rank, last_rank = self._bucket_of(rank)
        if low == high:
            return low
        low = max(low, -sys.float_info.max)
        high = min(high, sys.float_info.max)
        fraction = (rank - first_rank) / (last_rank - first_rank)
        return min(max(low * (1 - fraction) + high * fraction, low), high)

    def span(self, first_rank: int, last_rank: int) -> tuple[float, float]:
        """Return bounds that contain all values from ``first_rank`` to ``last_rank``."""
        low = self._bucket_of(first_rank)[0] if first_rank >= 1 else -math.inf
        high = self._bucket_of(last_rank)[1] if last_rank <= self.n else math.inf
        return low, high

    def most_between(self, low: float, high: float) -> int:
        """Return an upper bound on the number of values in ``[low, high]``."""
        return int(self.sizes[(self.highs >= low) & (self.lows <= high)].sum())

    def _bucket_of(self, rank: int) -> tuple[float, float, int, int]:
        last_ranks = np.cumsum(self.sizes)
        index = int(np.searchsorted(last_ranks, rank))
        last_rank = int(last_ranks[index])
        return (
            float(self.lows[index]),
            float(self.highs[index]),
            last_rank - int(self.sizes[index]) + 1,
            last_rank,
        )


@dataclass(frozen=True)
class Quantiles:
    """A column's count, range and quantiles in the requested order. If it has no values, all but ``n`` are None."""

    n: int
    minimum: float | None
    maximum: float | None
    observed: tuple[float | None, ...]
    interpolated: tuple[float | None, ...]


def bucket_counts(
    values_df: DataFrame, pivots: Sequence[Sequence[float]], by: Sequence[str] = ()
) -> DataFrame:
    """Count values in buckets around the pivots for their column position.

    Takes the output of ``unpivot_finite_values`` or ``unpivot_weighted_values``.
    Returns the ``by`` columns and those of ``COUNTS_SCHEMA``.
    """
    valid_pivots = [
        sorted({pivot for pivot in col_pivots if math.isfinite(pivot)}) or [0.0]
        for col_pivots in pivots
    ]
    width = max(map(len, [*pivots, *valid_pivots]))
    padded_pivots = [
        col_pivots + [math.inf] * (width - len(col_pivots))
        for col_pivots in valid_pivots
    ]
    splits = [
        [_pivot_boundary(left, right) for left, right in pairwise(col_pivots)]
        for col_pivots in padded_pivots
    ]
    pivot_index = " + ".join(
        [
            f"position * {width}",
            *(f"int(value > {lookup_by_index(split)})" for split in zip(*splits)),
        ]
    )
    offset = f"value - {lookup_by_index((pivot for col_pivots in padded_pivots for pivot in col_pivots), 'pivot')}"
    bucketed_df = (
        values_df.selectExpr("*", f"{pivot_index} AS pivot")
        .selectExpr("*", f"{offset} AS offset")
        .selectExpr(
            "*", f"{round_to_significant_bits('offset', _BUCKET_BITS)} AS bucket"
        )
    )
    keys = [*by, "position", "pivot", "bucket"]
    count_expr = TOTAL_WEIGHT if WEIGHT in values_df.columns else "count(*)"
    return aggregate(
        bucketed_df, keys, n=count_expr, low="min(value)", high="max(value)"
    )


def _pivot_boundary(left: float, right: float) -> float:
    """Return the split point between adjacent pivots, ensuring that they fall on opposite sides of it."""
    midpoint = left / 2 + right / 2
    return midpoint if left <= midpoint < right or math.isinf(right) else left


def merge_bucket_counts(first: pa.Table, second: pa.Table) -> pa.Table:
    """Merge collected ``bucket_counts`` that were computed over disjoint rows with the same pivots."""
    buckets = pa.concat_tables([first, second], promote_options="default").group_by(
        ["position", "pivot", "bucket"]
    )
    merged = buckets.aggregate([("n", "sum"), ("low", "min"), ("high", "max")])
    return merged.rename_columns(
        {"n_sum": "n", "low_min": "low", "high_max": "high"}
    ).select(first.column_names)


def collect_distributions(
    values_df: DataFrame, pivots: Sequence[Sequence[float]]
) -> list[Distribution]:
    """Run one pass of ``bucket_counts`` and collect the distribution for each column position."""
    counts_df = bucket_counts(values_df, pivots).drop("pivot", "bucket")
    return read_distributions(counts_df.toArrow(), len(pivots))


def read_distributions(counts: pa.Table, n_columns: int) -> list[Distribution]:
    """Build one distribution per column position from collected ``bucket_counts``."""
    table = counts.sort_by("low")
    positions, lows, highs, sizes = (
        table[name].to_numpy() for name in ("position", "low", "high", "n")
    )
    masks = (positions == position for position in range(n_columns))
    return [Distribution(lows[mask], highs[mask], sizes[mask]) for mask in masks]


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    rank_error: float = 0.0,
    hints: Mapping[str, Sequence[float]] | None = None,
) -> dict[str, Quantiles]:
    """Compute quantiles of each column's finite values, processing all columns in shared passes.

    An observed quantile p is the ceil(p * n)-th smallest value; an interpolated one lies at 0-based position
    p * (n - 1). ``hints`` are values near the expected quantiles. They can save a pass and never change an exact result.
    """
    pivots = {column: (hints or {}).get(column, ()) for column in columns}
    resolved: dict[str, Quantiles] = {}
    while pending := [column for column in columns if column not in resolved]:
        distributions = collect_distributions(
            unpivot_weighted_values(df, pending), [pivots[column] for column in pending]
        )
        for column, distribution in zip(pending, distributions):
            if quantiles := _read_quantiles(distribution, probabilities, rank_error):
                resolved[column] = quantiles
            else:
                ranks = (
                    rank for p in probabilities for rank in distribution.ranks_around(p)
                )
                pivots[column] = [distribution.estimate_at(rank) for rank in ranks]
    return {column: resolved[column] for column in columns}


def _read_quantiles(
    distribution: Distribution, probabilities: Sequence[float], rank_error: float
) -> Quantiles | None:
    """Extract quantiles from the distribution, or return None if another pass is needed."""
    if not distribution.n:
        return Quantiles(
            0, None, None, (None,) * len(probabilities), (None,) * len(probabilities)
        )
    observed, interpolated = [], []
    for p in probabilities:
        lower, upper = (
            distribution.value_at(rank, rank_error)
            for rank in distribution.ranks_around(p)
        )
        if lower is None or upper is None:
            return None
        fraction = p * (distribution.n - 1) % 1
        observed.append(distribution.value_at(distribution.rank_of(p), rank_error))
        interpolated.append(lower + (upper * fraction - lower * fraction))
    return Quantiles(
        distribution.n,
        *distribution.span(1, distribution.n),
        tuple(observed),
        tuple(interpolated),
    )
