"""Histograms and kernel density estimates. Non-finite values are ignored."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import IntegralType

from gradewright.frames import (
    TOTAL_WEIGHT,
    WEIGHT,
    aggregate,
    collect_summary,
    create_local_dataframe,
    unpivot_weighted_values,
)
from gradewright.functions.numbers import equal_width_bin, finite
from gradewright.functions.sql import literal, lookup_by_index, quote
from gradewright.operators.profile import collect_statistics
from gradewright.operators.quantiles import Quantiles, column_quantiles

CURVE_POINTS = 200

# In exact mode, densities below this threshold are reported as 0.
_NEGLIGIBLE_DENSITY = 1e-12

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39

# Binning at this resolution changes the density by well under 1%, even in the far tails.
_BINS_PER_BANDWIDTH = 64

_MEAN = f"sum({WEIGHT} * value) / {TOTAL_WEIGHT}"


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high`` for a column with ``n`` values."""

    n: int
    low: float
    high: float
    count: int

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.count


def whole_number_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns whose finite values are all integers."""
    fractional_counts = aggregate(
        df,
        **{column: f"count_if({finite(quote(column))} % 1 != 0)" for column in columns},
    ).first()
    return [column for column in columns if not fractional_counts[column]]


def choose_bins(
    df: DataFrame,
    columns: Sequence[str],
    count: int | None = None,
    whole_numbers: Collection[str] = (),
) -> dict[str, Bins]:
    """Choose bins for each non-empty column, deriving ``count`` from its size and spread if not given.

    Automatically sized bins are at least 1 wide for columns that have an integer type or are in ``whole_numbers``.
    """
    bins_by_column = {}
    for column, stats in column_quantiles(
        df, columns, () if count else (0.25, 0.75)
    ).items():
        if stats.n and stats.minimum == stats.maximum:
            bins_by_column[column] = Bins(
                stats.n, stats.minimum - 0.5, stats.maximum + 0.5, 1
            )
        elif stats.n:
            is_integral = column in whole_numbers or isinstance(
                df.schema[column].dataType, IntegralType
            )
            bins_by_column[column] = Bins(
                stats.n,
                stats.minimum,
                stats.maximum,
                count or _bin_count(stats, is_integral),
            )
    return bins_by_column


def _bin_count(stats: Quantiles, whole_numbers: bool) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, capping the latter at ``2 * sqrt(n)``."""
    value_range = stats.maximum - stats.minimum
    iqr = stats.interpolated[1] - stats.interpolated[0]
    fd_count = value_range * stats.n ** (1 / 3) / (2 * iqr) if iqr else math.inf
    count = math.ceil(
        max(1 + math.log2(stats.n), min(2 * math.sqrt(stats.n), fd_count))
    )
    return min(count, int(value_range)) if whole_numbers else count


def histogram(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Return ``(feature, bin, lo, hi, n)`` for every bin, including empty ones. The last bin includes the maximum."""
    if not bins:
        return create_local_dataframe(
            df.sparkSession,
            [],
            "feature string, bin int, lo double, hi double, n bigint",
        )
    low, high, count = (
        lookup_by_index(getattr(spec, name) for spec in bins.values())
        for name in ("low", "high", "count")
    )
    binned = unpivot_weighted_values(df, bins).selectExpr(
        "position", equal_width_bin("value", low, high, count), WEIGHT
    )
    empty_bins = _positions(df, len(bins)).selectExpr(
        "position", f"explode(sequence(0, {count} - 1))", "0"
    )
    counts = aggregate(
        binned.union(empty_bins).toDF("position", "bin", "n"),
        ["position", "bin"],
        n="sum(n)",
    )
    return counts.selectExpr(
        f"{lookup_by_index(bins)} AS feature",
        "bin",
        f"{low} + bin * ({high} - {low}) / {count} AS lo",
        f"{low} + (bin + 1) * ({high} - {low}) / {count} AS hi",
        "n",
    )


def density(
    df: DataFrame,
    columns: Sequence[str],
    n_points: int = CURVE_POINTS,
    exact: bool = True,
) -> DataFrame:
    """Return ``(feature, point, x, density)``: a Gaussian KDE with Scott's bandwidth over each column's range.

    Equal values are grouped, and each group contributes to the grid points within the kernel cutoff. Unless
    ``exact``, nearby values are also binned together, so a continuous column costs no more than a discrete one.
    Columns with fewer than two distinct values are omitted.
    """
    compute_stats = (
        _compute_weighted_stats if WEIGHT in df.columns else collect_statistics
    )
    nonconstant_stats = {
        name: stats for name, stats in compute_stats(df, columns).items() if stats.std
    }
    if not nonconstant_stats:
        return create_local_dataframe(
            df.sparkSession, [], "feature string, point int, x double, density double"
        )
    low, high, sample_size = (
        lookup_by_index(stats[name] for stats in nonconstant_stats.values())
        for name in ("minimum", "maximum", "n")
    )
    bandwidth = lookup_by_index(
        stats.std * stats.n**-0.2 for stats in nonconstant_stats.values()
    )
    x = f"({low} + point * ({high} - {low}) / {n_points - 1})"

    def build_grid_index_expr(offset_bandwidths: int) -> str:
        raw_index = f"(value + {offset_bandwidths} * {bandwidth} - {low}) * {n_points - 1} / ({high} - {low})"
        return f"int(greatest(0D, least({n_points - 1}D, rint({raw_index}))))"

    bin_expr = (
        "value"
        if exact
        else f"floor((value - {low}) * {_BINS_PER_BANDWIDTH} / {bandwidth})"
    )
    values = unpivot_weighted_values(df, nonconstant_stats).selectExpr(
        "*", f"{bin_expr} AS pool"
    )
    binned = aggregate(
        values,
        ["position", "pool"],
        n=TOTAL_WEIGHT,
        value="min(value)" if exact else _MEAN,
    )
    grid_indices = f"sequence({build_grid_index_expr(-_KERNEL_CUTOFF)}, {build_grid_index_expr(_KERNEL_CUTOFF)})"
    weights = (
        binned.selectExpr("*", f"explode({grid_indices}) AS point")
        .selectExpr("*", f"({x} - value) / {bandwidth} AS z")
        .selectExpr("position", "point", "n * exp(-z * z / 2) AS weight")
        .union(
            _positions(df, len(nonconstant_stats)).selectExpr(
                "position", f"explode(sequence(0, {n_points - 1}))", "0D"
            )
        )
    )
    density_expr = f"sum(weight) / ({sample_size} * {bandwidth} * sqrt(2 * pi()))"
    return aggregate(weights, ["position", "point"], height=density_expr).selectExpr(
        f"{lookup_by_index(nonconstant_stats)} AS feature",
        "point",
        f"{x} AS x",
        f"IF(height < {_NEGLIGIBLE_DENSITY if exact else 0}, 0D, height) AS density",
    )


def _compute_weighted_stats(
    counted: DataFrame, columns: Sequence[str]
) -> dict[str, Row]:
    """Compute the count, range, mean and sample standard deviation of each non-empty column in ``count_values`` output.

    If a column's mean is so far from 0 that raw sums of squares lose precision, a second pass centres on the means.
    """

    def compute_centred_stats(centre: str) -> dict[int, Row]:
        sum_deviations, sum_squares = (
            f"sum({WEIGHT} * pow(value - {centre}, {power}))" for power in (1, 2)
        )
        variance = f"greatest({sum_squares} - pow({sum_deviations}, 2) / {TOTAL_WEIGHT}, 0D) / ({TOTAL_WEIGHT} - 1)"
        agg_exprs = {
            "n": TOTAL_WEIGHT,
            "minimum": "min(value)",
            "maximum": "max(value)",
            "mean": _MEAN,
        }
        std = f"IF(min(value) = max(value), NULL, sqrt({variance}))"
        summaries = aggregate(
            unpivot_weighted_values(counted, columns),
            ["position"],
            **agg_exprs,
            std=std,
        )
        return {row.position: row for row in sorted(collect_summary(summaries))}

    stats_by_position = compute_centred_stats("0D")
    if any(
        stats.std is not None and stats.std < abs(stats.mean) / 100
        for stats in stats_by_position.values()
    ):
        stats_by_position = compute_centred_stats(
            lookup_by_index(
                stats_by_position[i].mean if i in stats_by_position else 0.0
                for i in range(len(columns))
            )
        )
    return {columns[position]: stats for position, stats in stats_by_position.items()}


def scale_to_counts(curves: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Add ``scaled``: the density in rows per bin, for overlaying on the histogram."""
    factors = ", ".join(
        f"{literal(column)}, {literal(spec.n * spec.width)}"
        for column, spec in bins.items()
    )
    return curves.selectExpr(
        "*", f"density * cast(map({factors}) AS map<string, double>)[feature] AS scaled"
    )


def _positions(df: DataFrame, count: int) -> DataFrame:
    return df.sparkSession.range(0, count, numPartitions=1).selectExpr(
        "int(id) AS position"
    )
