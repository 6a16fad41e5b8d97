"""Ranks, exact quantiles and top-k rows within groups, for any number of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gradewright.frames import aggregate
from gradewright.functions.sql import literal, quote, quote_all
from gradewright.operators.skew import (
    SLICE_COLUMN,
    null_safe_join,
    with_range_slices,
    split_hot_keys,
)
from gradewright.sources.scratch import stage


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_by``. Aggregates map-side before the shuffle."""
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest_df = aggregate(
        df, keys, _row=f"max(struct({quote_all([*order_by, *other_columns])}))"
    )
    return latest_df.selectExpr(
        *(
            quote(column) if column in keys else f"_row.{quote(column)}"
            for column in df.columns
        )
    )


def top_per_key(df: DataFrame, keys: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Return the first ``k`` rows per key by the SQL ordering ``order_by``, with the row number in ``place``.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {quote_all(keys)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number_expr).filter(f"place <= {k}")


def value_counts(
    df: DataFrame, keys: Sequence[str], n: str = "count(*)", **extra_aggs: str
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group and stage the result for ``with_ranks``.

    ``extra_aggs`` are additional named aggregates over the rows that share a value.
    """
    return stage(aggregate(df, [*keys, "value"], n=n, **extra_aggs))


def with_ranks(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend ``value_counts`` with each group's ``total`` row count and the number of rows ``below`` each value."""
    regular_df, hot_df = split_hot_keys(counts_df, keys)
    total_expr = f"sum(n) OVER (PARTITION BY {quote_all(keys)}) AS total"
    ranked_df = regular_df.selectExpr(
        "*", total_expr, f"{_preceding_row_count_sql(keys, 'value')} AS below"
    )
    if hot_df is None:
        return ranked_df
    # One window covers a single slice and the other one row per slice, so neither buffers an entire group.
    sliced_df = with_range_slices(hot_df, [*keys, "value"])
    offsets_df = aggregate(sliced_df, [*keys, SLICE_COLUMN], n="sum(n)").selectExpr(
        *map(quote, keys),
        SLICE_COLUMN,
        total_expr,
        f"{_preceding_row_count_sql(keys, SLICE_COLUMN)} AS earlier",
    )
    hot_ranked_df = null_safe_join(
        sliced_df, offsets_df, [*keys, SLICE_COLUMN]
    ).selectExpr(
        f"* EXCEPT ({SLICE_COLUMN}, earlier)",
        f"earlier + {_preceding_row_count_sql([*keys, SLICE_COLUMN], 'value')} AS below",
    )
    return ranked_df.unionByName(hot_ranked_df)


def _preceding_row_count_sql(keys: Sequence[str], order_by: str) -> str:
    return f"(sum(n) OVER (PARTITION BY {quote_all(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - n)"


def group_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    interpolate: bool = False,
) -> DataFrame:
    """Compute each group's row count ``n`` and named exact quantiles from ``value_counts``.

    Quantile p is the ceil(p * n)-th smallest value or, with ``interpolate``, lies at 0-based position p * (n - 1).
    """

    def value_at_sql(rank: str) -> str:
        return f"min(IF(below + n >= {rank}, value, NULL))"

    def quantile_sql(p: str) -> str:
        if not interpolate:
            return value_at_sql(f"ceil({p} * total)")
        lower, upper = (
            value_at_sql(f"{round_func}({p} * (total - 1)) + 1")
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({p} * (max(total) - 1) % 1)"

    quantile_exprs = {
        name: quantile_sql(literal(float(p))) for name, p in probabilities.items()
    }
    return aggregate(
        with_ranks(counts_df, keys), keys, n="max(total)", **quantile_exprs
    )
