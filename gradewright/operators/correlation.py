"""Pearson and Spearman correlations, and correlation-based feature ranking.

Missing values are handled by pairwise deletion: each column pair uses all rows where both values are finite.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from gradewright.frames import (
    aggregate,
    collect_summary,
    select_finite_columns,
    unpivot_finite_pairs,
    select_columns,
    create_local_dataframe,
)
from gradewright.functions.sql import literal, lookup_by_index, quote
from gradewright.functions.statistics import (
    STABLE_DECIMAL_PLACES,
    rounded_pearson,
    pearson,
)
from gradewright.operators.moments import moments_by_group, pool
from gradewright.operators.ranking import top_per_key, value_counts, with_ranks
from gradewright.operators.skew import repartition_by_key, lookup_join
from gradewright.sources.scratch import scratch_scope, stage

# A feature is relevant if its absolute correlation with the label is strictly above this threshold.
RELEVANCE_THRESHOLD = 0.1

# Each column doubles the number of possible missing-value patterns.
_MAX_PATTERN_COLUMNS = 10

_EMPTY_CORRELATION = (0, None)


def correlation_strength(r: float) -> float:
    """Return the absolute correlation, rounded to remove floating-point noise caused by summation order."""
    return round(abs(r), STABLE_DECIMAL_PLACES)


def pair_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> list[tuple[int, float | None]]:
    """Compute ``(n, r)`` for each column pair in one pass. ``r`` is None if either column is constant."""
    correlations = aggregate(
        unpivot_finite_pairs(df, pairs), ["position"], n="count(*)", r=pearson("x", "y")
    )
    results_by_position = {
        row.position: (row.n, row.r) for row in collect_summary(correlations)
    }
    return [
        results_by_position.get(position, _EMPTY_CORRELATION)
        for position in range(len(pairs))
    ]


def all_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix as ``(column_a, column_b, n, r)``. The diagonal is exactly 1, or null."""
    pairs = list(combinations_with_replacement(columns, 2))
    results = (
        _correlate_by_missing_pattern(df, columns)
        if len(columns) <= _MAX_PATTERN_COLUMNS
        else pair_correlations(df, pairs)
    )
    results_by_pair = {
        frozenset((a, b)): (n, 1.0 if a == b and r else r)
        for (a, b), (n, r) in zip(pairs, results)
    }
    rows = [
        (a, b, *results_by_pair[frozenset((a, b))]) for a in columns for b in columns
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "column_a string, column_b string, n bigint, r double"
    )


def _correlate_by_missing_pattern(
    df: DataFrame, columns: Sequence[str]
) -> Iterator[tuple[int, float | None]]:
    """Yield ``(n, r)`` for each pair, grouping by missing-value pattern to avoid aggregating each row once per pair."""
    null_mask_expr = " + ".join(
        f"IF({quote(column)} IS NULL, {1 << index}, 0)"
        for index, column in enumerate(columns)
    )
    fill_exprs = (f"coalesce({name}, 0D) AS {name}" for name in map(quote, columns))
    groups = moments_by_group(
        select_finite_columns(df, columns).selectExpr(
            f"{null_mask_expr} AS _gaps", *fill_exprs
        ),
        columns,
        "_gaps",
    )
    for a, b in combinations_with_replacement(range(len(columns)), 2):
        pooled = pool(
            moments
            for null_mask, moments in sorted(groups.items())
            if not null_mask & (1 << a | 1 << b)
        )
        if pooled is None:
            yield _EMPTY_CORRELATION
        else:
            yield int(pooled.n), (
                float(pooled.correlation[a, b].clip(-1, 1))
                if pooled.std[a] and pooled.std[b]
                else None
            )


def rank_features(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return ``(place, feature, r, selected)``, strongest first. Ties keep input order; undefined ``r`` counts as 0."""
    correlations = pair_correlations(df, [(feature, label) for feature in features])
    feature_correlations = [
        (feature, r or 0.0) for feature, (_, r) in zip(features, correlations)
    ]
    ranked = sorted(
        feature_correlations, key=lambda entry: -correlation_strength(entry[1])
    )
    rows = [
        (rank, feature, r, correlation_strength(r) > threshold)
        for rank, (feature, r) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "place int, feature string, r double, selected boolean"
    )


def top_features_within(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    k: int,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return ``(*keys, place, feature, n, r)`` for each group's top ``k`` features with ``abs(r) > threshold``."""
    repartitioned = repartition_by_key(
        select_columns(df, [*keys, *features, label]), keys
    )
    pairs = unpivot_finite_pairs(
        repartitioned, [(feature, label) for feature in features], keys
    )
    correlations = aggregate(
        pairs, [*keys, "position"], n="count(*)", r=rounded_pearson("x", "y")
    )
    top_features = top_per_key(
        correlations.filter(f"abs(r) > {literal(threshold)}"),
        keys,
        "abs(r) DESC, position",
        k,
    )
    return top_features.selectExpr(
        *map(quote, keys), "place", f"{lookup_by_index(features)} AS feature", "n", "r"
    )


def rank_correlations(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return each feature's Spearman correlation with the label as ``(feature, n, rho)``. Ties get their average rank.

    The input is scanned once to count distinct value pairs, and the ranks are computed from those counts.
    """
    pairs = unpivot_finite_pairs(df, [(feature, label) for feature in features])
    centred_rank = "(below + (n - total) / 2)"
    with scratch_scope():
        pair_counts = stage(aggregate(pairs, ["position", "x", "y"], n="count(*)"))
        label_counts = value_counts(
            pair_counts.withColumnRenamed("y", "value"), ["position"], n="sum(n)"
        )
        label_ranks = with_ranks(label_counts, ["position"]).selectExpr(
            "position", "value AS y", f"{centred_rank} AS y_rank"
        )
        feature_counts = value_counts(
            lookup_join(
                pair_counts, stage(label_ranks), ["position", "y"]
            ).withColumnRenamed("x", "value"),
            ["position"],
            n="sum(n)",
            y_sum="sum(n * y_rank)",
            y_squares="sum(n * y_rank * y_rank)",
        )
        ranked = with_ranks(feature_counts, ["position"]).selectExpr(
            "*", f"{centred_rank} AS x_rank"
        )
        rho = "try_divide(sum(x_rank * y_sum), sqrt(sum(n * x_rank * x_rank) * sum(y_squares)))"
        correlations = collect_summary(
            aggregate(ranked, ["position"], n="sum(n)", rho=rho)
        )
    results_by_position = {row.position: (row.n, row.rho) for row in correlations}
    rows = [
        (feature, *results_by_position.get(position, _EMPTY_CORRELATION))
        for position, feature in enumerate(features)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "feature string, n bigint, rho double"
    )
