"""Outlier removal using Tukey's fences: keep values within ``k`` interquartile ranges (IQRs) of the quartiles.

Quartiles are observed values and fences are inclusive. Fences apply even when the IQR is 0, so a nearly constant
column keeps only its dominant value.
"""

import math
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradewright.frames import select_columns, create_local_dataframe, filter_finite
from gradewright.functions.sql import (
    all_of,
    array_of,
    first_name_where,
    literal,
    quote,
    quote_all,
)
from gradewright.operators.quantiles import (
    Distribution,
    collect_distributions,
    column_quantiles,
)
from gradewright.operators.ranking import group_quantiles, value_counts
from gradewright.operators.skew import lookup_join, split_hot_keys
from gradewright.session import run_concurrently
from gradewright.sources.scratch import scratch_scope, stage

# How many interquartile ranges a value may lie beyond the quartiles.
FENCE_FACTOR = 1.5

_OUTER_QUARTILES = (0.25, 0.75)
_NO_BOUNDS = (-math.inf, math.inf)

# On very wide tables, stops a ``sequential_fences`` pass from aggregating far more columns than it can resolve.
_COLUMNS_PER_PASS = 16

# Up to this many hot groups have their fences computed individually, in about three passes each.
_FEW_GROUPS_THRESHOLD = 8

_FENCE_SCHEMA = "q1 double, q3 double, iqr double, lo double, hi double"


@dataclass(frozen=True)
class Fence:
    """A column's quartiles and the outlier bounds ``lo`` and ``hi`` derived from them."""

    column: str
    q1: float
    q3: float
    k: float = FENCE_FACTOR

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1

    @property
    def lo(self) -> float:
        return self.q1 - self.k * self.iqr

    @property
    def hi(self) -> float:
        return self.q3 + self.k * self.iqr

    @property
    def inside(self) -> str:
        """SQL predicate that is true for rows within the fence."""
        return f"({quote(self.column)} >= {literal(self.lo)} AND {quote(self.column)} <= {literal(self.hi)})"

    @property
    def figures(self) -> tuple[float, ...]:
        return self.q1, self.q3, self.iqr, self.lo, self.hi


def apply_fences(df: DataFrame, fences: Iterable[Fence]) -> DataFrame:
    return df.filter(all_of(fence.inside for fence in fences))


def first_outlier_column(fences: Iterable[Fence]) -> str:
    """Build a SQL expression for the name of the first column whose fence excludes the row, or null if none does."""
    return first_name_where({fence.column: f"NOT {fence.inside}" for fence in fences})


def compute_independent_fences(
    df: DataFrame,
    columns: Sequence[str],
    k: float = FENCE_FACTOR,
    rank_error: float = 0.0,
) -> list[Fence]:
    """Compute each column's fence from all its finite values, skipping columns that have none."""
    quartiles = column_quantiles(df, columns, _OUTER_QUARTILES, rank_error)
    return [
        Fence(column, *stats.observed, k)
        for column, stats in quartiles.items()
        if stats.n
    ]


def fence_table(
    df: DataFrame,
    columns: Sequence[str],
    k: float = FENCE_FACTOR,
    rank_error: float = 0.0,
) -> DataFrame:
    """Return one row per column with its finite value count and its fence, as in ``compute_independent_fences``."""
    rows = [
        (
            column,
            stats.n,
            *(Fence(column, *stats.observed, k).figures if stats.n else [None] * 5),
        )
        for column, stats in column_quantiles(
            df, columns, _OUTER_QUARTILES, rank_error
        ).items()
    ]
    return create_local_dataframe(
        df.sparkSession, rows, f"feature string, n bigint, {_FENCE_SCHEMA}"
    )


def remove_outliers(
    df: DataFrame, column: str, k: float = FENCE_FACTOR, rank_error: float = 0.0
) -> DataFrame:
    """Keep the rows whose value in ``column`` is finite and within that column's fence."""
    return apply_fences(
        filter_finite(df, [column]),
        compute_independent_fences(df, [column], k, rank_error),
    )


def sequential_fences(
    df: DataFrame, columns: Sequence[str], k: float = FENCE_FACTOR
) -> list[Fence]:
    """Compute exact fences, each from the rows within all earlier fences. Rows must not contain null or NaN.

    Although each step depends on the previous one, a pass builds histograms for all unresolved columns at once,
    each over the rows within the current estimates of the earlier fences. The histograms also bound how many rows
    those estimates may have misclassified. Each such row shifts a quartile by at most one rank, so a fence is
    resolved once its quartiles are constant over that many ranks in both directions. Discrete columns such as codes
    and scores resolve early, and a dozen columns take about three passes.

    The result is truncated if no rows remain.
    """
    estimates: dict[str, Fence] = {}
    unresolved = list(columns)
    while batch := unresolved[:_COLUMNS_PER_PASS]:
        max_misclassified = 0
        for column, distribution in zip(
            batch, _count_within_estimated_fences(df, columns, batch, estimates)
        ):
            if not distribution.n:
                if max_misclassified:
                    break
                return [
                    estimates[prior_column]
                    for prior_column in columns[: columns.index(column)]
                ]
            narrowest, widest = _compute_fence_bounds(
                column, distribution, max_misclassified, k
            )
            if narrowest == widest:
                unresolved.remove(column)
            max_misclassified += _max_misclassified_rows(
                distribution, estimates.get(column), narrowest, widest
            )
            estimates[column] = estimate_fence(column, distribution, k)
    return [estimates[column] for column in columns]


def _count_within_estimated_fences(
    df: DataFrame,
    columns: Sequence[str],
    batch_columns: Sequence[str],
    estimates: Mapping[str, Fence],
) -> list[Distribution]:
    steps = [columns.index(column) for column in batch_columns]
    ranges = [
        (
            (estimates[column].lo, estimates[column].hi)
            if column in estimates
            else _NO_BOUNDS
        )
        for column in columns
    ]
    pivots = [
        (
            (estimates[column].q1, estimates[column].q3)
            if column in estimates
            else (0.0, 0.0)
        )
        for column in columns
    ]
    values_expr = array_of(f"double({quote(column)})" for column in columns)
    values_df = (
        _with_steps_passed(df, columns, ranges)
        .selectExpr("_passed", f"{values_expr} AS numbers")
        .selectExpr("*", f"explode({array_of(map(literal, steps))}) AS position")
        .selectExpr(
            "position", "IF(position <= _passed, numbers[position], NULL) AS value"
        )
        .filter("value <= double('inf')")
    )
    distributions = collect_distributions(values_df, pivots)
    return [distributions[step] for step in steps]


def _with_steps_passed(
    df: DataFrame, columns: Sequence[str], ranges: Iterable[tuple[float, float]]
) -> DataFrame:
    """Add ``_passed``, the number of consecutive leading columns that are within their ranges.

    The ranges are supplied as a column rather than as literals, so passes that differ only in their ranges reuse
    the same generated code, which is compiled and warmed up once.
    """
    bounds_expr = array_of(literal(bound) for bounds in ranges for bound in bounds)
    when_clauses = " ".join(
        f"WHEN ({value} >= _ends[{2 * step}] AND {value} <= _ends[{2 * step + 1}]) IS NOT true THEN {step}"
        for step, value in enumerate(map(quote, columns))
    )
    with_bounds_df = df.selectExpr("*", f"explode(array({bounds_expr})) AS _ends")
    return with_bounds_df.selectExpr(
        "* EXCEPT (_ends)", f"CASE {when_clauses} ELSE {len(columns)} END AS _passed"
    )


def _compute_fence_bounds(
    column: str, distribution: Distribution, max_shift: int, k: float
) -> tuple[Fence, Fence]:
    """Return the narrowest and widest possible fences if each quartile is off by up to ``max_shift`` ranks."""
    ranks = map(distribution.rank_of, _OUTER_QUARTILES)
    (q1_low, q1_high), (q3_low, q3_high) = (
        distribution.span(rank - max_shift, rank + max_shift) for rank in ranks
    )
    return Fence(column, q1_high, q3_low, k), Fence(column, q1_low, q3_high, k)


def _max_misclassified_rows(
    distribution: Distribution, estimate: Fence | None, narrowest: Fence, widest: Fence
) -> int:
    """Return an upper bound on the counted rows that the estimated and true fences classify differently."""
    lows = (estimate.lo if estimate else -math.inf, narrowest.lo, widest.lo)
    highs = (estimate.hi if estimate else math.inf, narrowest.hi, widest.hi)
    if any(map(math.isnan, (*lows, *highs))):
        return distribution.n
    return sum(
        distribution.most_between(min(bounds), max(bounds))
        for bounds in (lows, highs)
        if min(bounds) < max(bounds)
    )


def estimate_fence(
    column: str, distribution: Distribution, k: float = FENCE_FACTOR
) -> Fence:
    """Estimate a fence from the histogram buckets, without another pass over the data."""
    return Fence(
        column,
        *(distribution.estimate_at(distribution.rank_of(p)) for p in _OUTER_QUARTILES),
        k,
    )


def summarize_outlier_steps(
    spark: SparkSession, fences: Sequence[Fence], row_counts: Mapping[str | None, int]
) -> DataFrame:
    """Summarise the rows removed by each of the ``sequential_fences``, given row counts by ``first_outlier_column``.

    ``pct`` is relative to the row count before the first step.
    """
    total = remaining = sum(row_counts.values())
    rows = []
    for step, fence in enumerate(fences, start=1):
        n_outliers = row_counts.get(fence.column, 0)
        rows.append(
            (
                step,
                fence.column,
                remaining,
                *fence.figures,
                n_outliers,
                100 * n_outliers / total,
            )
        )
        remaining -= n_outliers
    schema = f"step int, feature string, n_before bigint, {_FENCE_SCHEMA}, n_outliers bigint, pct double"
    return create_local_dataframe(spark, rows, schema)


def remove_outliers_iteratively(
    df: DataFrame, columns: Sequence[str], k: float = FENCE_FACTOR
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Repeatedly compute and apply the exact fences of all columns at once until no more rows are removed.

    Returns the remaining rows and each iteration's ``(rows before, rows removed)``. Successive fences are
    intersected into one range per column, so the query plan does not grow with the number of iterations.
    """
    ranges = dict.fromkeys(columns, (-sys.float_info.max, sys.float_info.max))
    row_counts: list[int] = []
    hints = {}
    while True:
        remaining_df = (
            _with_steps_passed(df, columns, ranges.values())
            .filter(f"_passed = {len(columns)}")
            .drop("_passed")
        )
        quartiles = column_quantiles(
            remaining_df, columns, _OUTER_QUARTILES, hints=hints
        )
        row_counts.append(quartiles[columns[0]].n)
        if not row_counts[-1]:
            break
        fences = {
            column: Fence(column, *stats.observed, k)
            for column, stats in quartiles.items()
        }
        if all(
            fences[c].lo <= stats.minimum and stats.maximum <= fences[c].hi
            for c, stats in quartiles.items()
        ):
            row_counts.append(row_counts[-1])
            break
        ranges = {
            c: (max(lo, fences[c].lo), min(hi, fences[c].hi))
            for c, (lo, hi) in ranges.items()
        }
        hints = {column: stats.observed for column, stats in quartiles.items()}
    return remaining_df, [
        (before, before - after) for before, after in pairwise(row_counts)
    ]


def remove_group_outliers(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    k: float = FENCE_FACTOR,
    census: DataFrame | None = None,
) -> DataFrame:
    """Remove outliers column by column within each group, using the exact quartiles of the group's remaining rows.

    Groups that fit in one task are shuffled once and use one window per column. Rows of larger (hot) groups are
    not shuffled. With few hot groups, ``sequential_fences`` runs concurrently for each; with many, the quartiles
    come from distributed value counts. ``census`` is passed to ``split_hot_keys``.
    """
    regular_df, hot_df = split_hot_keys(filter_finite(df, columns), keys, census)
    filtered_dfs = [
        _apply_fences_sequentially(regular_df, keys, columns, k, _with_window_quartiles)
    ]
    if hot_df is not None:
        hot_df = stage(hot_df)
        hot_keys = (
            select_columns(hot_df, keys).distinct().take(_FEW_GROUPS_THRESHOLD + 1)
        )
        if len(hot_keys) > _FEW_GROUPS_THRESHOLD:
            filtered_dfs.append(
                _apply_fences_sequentially(
                    hot_df, keys, columns, k, _with_counted_quartiles
                )
            )
        else:
            group_dfs = [
                _filter_to_group(hot_df, keys, key_values) for key_values in hot_keys
            ]
            fences = run_concurrently(
                df.sparkSession,
                *(
                    partial(sequential_fences, group_df, columns, k)
                    for group_df in group_dfs
                ),
            )
            filtered_dfs += map(apply_fences, group_dfs, fences)
    return reduce(DataFrame.unionByName, filtered_dfs)


def _filter_to_group(
    df: DataFrame, keys: Sequence[str], key_values: Sequence
) -> DataFrame:
    return reduce(
        DataFrame.where,
        (col(quote(key)).eqNullSafe(value) for key, value in zip(keys, key_values)),
        df,
    )


def _apply_fences_sequentially(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    k: float,
    with_quartiles: Callable[[DataFrame, Sequence[str], str], DataFrame],
) -> DataFrame:
    margin = f"{literal(float(k))} * (_q3 - _q1)"
    for value in map(quote, columns):
        within_fence = f"{value} >= _q1 - {margin} AND {value} <= _q3 + {margin}"
        df = with_quartiles(df, keys, value).filter(within_fence).drop("_q1", "_q3")
    return df


def _with_window_quartiles(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    window = f"WITHIN GROUP (ORDER BY {value}) OVER (PARTITION BY {quote_all(keys)})"
    return df.selectExpr(
        "*",
        f"percentile_disc(0.25) {window} AS _q1",
        f"percentile_disc(0.75) {window} AS _q3",
    )


def _with_counted_quartiles(
    hot_rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    with scratch_scope() as keep:
        counts_df = value_counts(
            hot_rows.selectExpr(*map(quote, keys), f"double({value}) AS value"), keys
        )
        quartiles_df = keep(
            group_quantiles(counts_df, keys, {"_q1": 0.25, "_q3": 0.75}).drop("n")
        )
    return lookup_join(hot_rows, quartiles_df, keys, "inner")
