"""Column-level data profiling. All columns are profiled in shared passes, regardless of how many there are."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from gradewright.frames import (
    aggregate,
    aggregate_columns,
    collect_summary,
    select_finite_columns,
    create_local_dataframe,
)
from gradewright.functions import statistics
from gradewright.functions.rows import is_complete, missing_conditions, row_hash
from gradewright.functions.sql import any_of, array_of, literal, names_where, quote
from gradewright.operators.quantiles import column_quantiles
from gradewright.operators.skew import repartition_by_key
from gradewright.session import run_concurrently

WHOLE_ROW = "*"

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14

# Sketches are merged in two stages, because a single task could not merge those of a million tasks.
_SKETCHES_PER_MERGE = 1000


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's data type and null count. NaN is not counted as missing here."""
    dtypes = dict(df.dtypes)
    return aggregate_columns(
        df,
        dtypes,
        lambda name: {
            "data_type": literal(dtypes[name]),
            "n_missing": f"count(*) - count({quote(name)})",
        },
    )


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Return the count and fraction of rows for each combination of missing (null or NaN) columns."""
    patterns_df = df.selectExpr(
        f"{names_where(missing_conditions(df.dtypes))} AS missing_columns"
    )
    counts_df = aggregate(patterns_df, ["missing_columns"], n_rows="count(*)")
    return counts_df.withColumn(
        "share", col("n_rows") / aggregate(df, n="count(*)").scalar()
    )


def _range_conditions(column: str, low: float, high: float) -> dict[str, str]:
    value = f"nanvl(double({quote(column)}), NULL)"
    return {
        "missing": f"{value} IS NULL",
        "below": f"{value} < {literal(low)}",
        "above": f"{value} > {literal(high)}",
        "valid": f"{value} BETWEEN {literal(low)} AND {literal(high)}",
    }


def range_counts(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Count each column's values that are missing, below, above and within its inclusive range."""

    def build_counts(column: str) -> dict[str, str]:
        return {
            f"n_{name}": f"count_if({cond})"
            for name, cond in _range_conditions(column, *ranges[column]).items()
        }

    return aggregate_columns(df, ranges, build_counts)


def out_of_range(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Return rows with an out-of-range value, adding ``offending_columns``. Missing values are not violations."""
    violations = {
        column: f"NOT ({_range_conditions(column, *bounds)['valid']})"
        for column, bounds in ranges.items()
    }
    return df.filter(any_of(violations.values())).selectExpr(
        "*", f"{names_where(violations)} AS offending_columns"
    )


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return exact non-null counts and approximate distinct counts, per column and for whole rows."""
    hashes_df = df.selectExpr(
        *(
            f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in map(quote, df.columns)
        ),
        f"{row_hash(df.columns, seed=0)} AS {quote(WHOLE_ROW)}",
        f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS _branch",
    )

    def build_aggs(column: str) -> dict[str, str]:
        return {
            "n": f"count({quote(column)})",
            "sketch": f"hll_sketch_agg({quote(column)}, {_SKETCH_BITS})",
        }

    names = [*df.columns, WHOLE_ROW]
    zeros_df = create_local_dataframe(
        df.sparkSession, [(name, 0) for name in names], "column_name string, n bigint"
    ).coalesce(1)
    partial_df = aggregate_columns(
        hashes_df, names, build_aggs, by=["_branch"]
    ).unionByName(zeros_df, allowMissingColumns=True)
    estimate_expr = "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n))"
    merged_df = aggregate(
        partial_df, ["column_name"], n_values="sum(n)", n_distinct=estimate_expr
    ).coalesce(1)
    return merged_df.sortWithinPartitions(
        expr(f"array_position({array_of(map(literal, names))}, column_name)")
    )


def column_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(*by, feature, n, minimum, maximum, mean, variance, std)`` over finite values, using sample variance."""

    def build_aggs(column: str) -> dict[str, str]:
        value = quote(column)
        return {
            "n": f"count({value})",
            "minimum": f"min({value})",
            "maximum": f"max({value})",
            "mean": statistics.mean(value),
            "variance": statistics.sample_variance(value),
        }

    stats_df = aggregate_columns(
        select_finite_columns(df, columns, by), columns, build_aggs, by, name="feature"
    )
    return stats_df.selectExpr("*", "sqrt(variance) AS std")


def collect_statistics(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect ``column_statistics`` for the whole table, keyed by column name."""
    return (
        {row.feature: row for row in collect_summary(column_statistics(df, columns))}
        if columns
        else {}
    )


def incomplete_row_mean_shifts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each column's mean between complete and incomplete rows.

    ``shift`` is the difference in means, measured in standard deviations of the complete rows.
    """
    flagged_df = df.selectExpr("*", f"{is_complete(df.dtypes)} AS _kept")
    return aggregate(
        column_statistics(flagged_df, columns, ["_kept"]),
        ["feature"],
        n_kept="sum(IF(_kept, n, 0))",
        n_dropped="sum(IF(_kept, 0, n))",
        mean_kept="max(IF(_kept, mean, NULL))",
        mean_dropped="max(IF(_kept, NULL, mean))",
        std="max(IF(_kept, std, NULL))",
    ).selectExpr("* EXCEPT (std)", "try_divide(mean_dropped - mean_kept, std) AS shift")


def describe(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float = 1e-4,
    places: int = 2,
    known: dict[str, Row] | None = None,
) -> DataFrame:
    """Return rounded summary statistics and quartiles of each column's finite values.

    Pass a precomputed ``collect_statistics`` result as ``known`` to save a pass over the data.
    """
    stats_by_column, quartiles = run_concurrently(
        df.sparkSession,
        lambda: known or collect_statistics(df, columns),
        lambda: column_quantiles(df, columns, rank_error=rank_error),
    )
    rows = []
    for column, stats in stats_by_column.items():
        metrics = (
            stats.minimum,
            stats.maximum,
            stats.mean,
            stats.variance,
            stats.std,
            *quartiles[column].observed,
        )
        rows.append(
            (
                column,
                stats.n,
                *(
                    None if metric is None else round(metric, places)
                    for metric in metrics
                ),
            )
        )
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_name string, n bigint, minimum double, maximum double, mean double, variance double, std double,"
        "q1 double, q2 double, q3 double",
    )


def five_number_summaries(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float = 0.005
) -> DataFrame:
    """Compute the exact count, minimum and maximum and approximate quartiles of each column's finite values by group.

    A column is omitted for groups in which it has no finite values.
    """

    def build_aggs(column: str) -> dict[str, str]:
        value = quote(column)
        return {
            "n": f"count({value})",
            "minimum": f"min({value})",
            "q": f"percentile_approx({value}, array(0.25, 0.5, 0.75), {round(1 / rank_error)})",
            "maximum": f"max({value})",
        }

    stats_df = aggregate_columns(
        repartition_by_key(select_finite_columns(df, columns, by), by),
        columns,
        build_aggs,
        by,
        name="feature",
    )
    return stats_df.filter("n > 0").selectExpr(
        *map(quote, by),
        "feature",
        "n",
        "minimum",
        "q[0] AS q1",
        "q[1] AS median",
        "q[2] AS q3",
        "maximum",
    )
