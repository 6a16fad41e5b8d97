"""Reverse-coding detection and repair, and class imbalance checks, for ordinal labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradewright.frames import (
    aggregate,
    collect_summary,
    create_local_dataframe,
    filter_finite,
    with_expressions,
)
from gradewright.functions.numbers import is_finite
from gradewright.functions.sql import literal, quote, to_ddl_schema
from gradewright.functions.statistics import (
    rounded_pearson,
    pearson,
    round_for_comparison,
)

# A label is considered reverse-coded if its correlation with the anchor is strictly below this threshold.
REVERSAL_THRESHOLD = -0.5

# Classes are imbalanced if the ratio of the largest to the smallest is strictly above this threshold.
IMBALANCE_THRESHOLD = 3


def original_column_name(label: str) -> str:
    """Return the name of the column that stores a reversed label's original values."""
    return f"{label}_original"


def check_coding(
    df: DataFrame, label: str, anchor: str, threshold: float = REVERSAL_THRESHOLD
) -> DataFrame:
    """Check for reverse coding in a label that should correlate positively with ``anchor``.

    Returns a single row of ``(n, r_before, reversed, r_after)``.
    """
    pairs = filter_finite(df, [anchor, label])
    correlation = aggregate(
        pairs, n="count(*)", r_before=pearson(quote(anchor), quote(label))
    )
    flagged = correlation.selectExpr(
        "*",
        f"coalesce({round_for_comparison('r_before')} < {literal(threshold)}, false) AS reversed",
    )
    return flagged.selectExpr("*", "IF(reversed, -r_before, r_before) AS r_after")


def check_coding_by_group(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    anchor: str,
    threshold: float = REVERSAL_THRESHOLD,
    **extra_aggs: str,
) -> DataFrame:
    """Return ``(*keys, n, r, reversed)`` for each group, using its ``n`` rows where label and anchor are both finite.

    ``extra_aggs`` defines additional aggregates, which appear after ``n``.
    """
    x, y = quote(anchor), quote(label)
    both_finite = f"{is_finite(x)} AND {is_finite(y)}"
    pairs = with_expressions(
        df,
        {
            anchor: f"IF({both_finite}, {x}, NULL)",
            label: f"IF({both_finite}, {y}, NULL)",
        },
    )
    correlations = aggregate(
        pairs, keys, n=f"count({x})", **extra_aggs, r=rounded_pearson(x, y)
    )
    return correlations.selectExpr(
        "*", f"coalesce(r < {literal(threshold)}, false) AS reversed"
    )


def reverse_code(
    df: DataFrame, label: str, top: int, when: str | bool = True
) -> DataFrame:
    """Replace the label with ``top - label`` where ``when`` is true, saving the original value in a separate column."""
    value = quote(label)
    return with_expressions(
        df,
        {
            label: f"IF({when}, try_subtract({top}, {value}), {value})",
            original_column_name(label): f"IF({when}, {value}, NULL)",
        },
    )


def repair_coding(
    df: DataFrame,
    label: str,
    anchor: str,
    top: int,
    threshold: float = REVERSAL_THRESHOLD,
) -> DataFrame:
    """Reverse the label if ``check_coding`` detects reverse coding. Otherwise the original-value column is all null."""
    return reverse_code(
        df, label, top, check_coding(df, label, anchor, threshold).first().reversed
    )


def class_counts(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` of each observed class, ignoring null labels."""
    return aggregate(
        df.filter(f"{quote(label)} IS NOT NULL"), [*by, label], n="count(*)"
    )


def measure_imbalance(
    counts: DataFrame, by: Sequence[str] = (), threshold: float = IMBALANCE_THRESHOLD
) -> DataFrame:
    """Compute the largest-to-smallest class ratio from ``class_counts`` output. Unobserved classes are ignored."""
    return aggregate(
        counts,
        by,
        n_classes="count(*)",
        max_n="max(n)",
        min_n="min(n)",
        imbalance_ratio="max(n) / min(n)",
        imbalanced=f"max(n) > {literal(threshold)} * min(n)",
    )


def class_report(
    df: DataFrame, label: str, threshold: float = IMBALANCE_THRESHOLD
) -> DataFrame:
    """Return ``class_counts`` in ascending label order, with the overall ratio and flag as in ``measure_imbalance``."""
    counts = class_counts(df, label)
    classes = collect_summary(counts.orderBy(quote(label)))
    ratio = (
        max(row.n for row in classes) / min(row.n for row in classes)
        if classes
        else None
    )
    schema = to_ddl_schema(
        {**dict(counts.dtypes), "imbalance_ratio": "double", "imbalanced": "boolean"}
    )
    return create_local_dataframe(
        df.sparkSession, [(*row, ratio, ratio > threshold) for row in classes], schema
    )
