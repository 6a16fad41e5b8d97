"""Box plot statistics based on exact, interpolated quartiles per feature and group."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from gradewright.frames import WEIGHT, aggregate, unpivot_weighted_values
from gradewright.functions.sql import literal, lookup_by_index, quote
from gradewright.operators.outliers import FENCE_FACTOR
from gradewright.operators.ranking import group_quantiles, value_counts
from gradewright.operators.skew import lookup_join
from gradewright.sources.scratch import stage

# Interpolated fences are subject to rounding error, so values within this tolerance are treated as on the fence.
_FENCE_TOLERANCE = 1e-9


class BoxPlots(NamedTuple):
    """``boxes`` has one row per feature and group; ``fliers`` has one row per distinct value beyond the whiskers."""

    boxes: DataFrame
    fliers: DataFrame


def box_plots(
    df: DataFrame, features: Sequence[str], group: str, k: float = FENCE_FACTOR
) -> BoxPlots:
    """Compute box plot statistics for the finite values in each non-null group.

    The input is scanned once to build value counts. Each whisker extends to the most extreme value within
    ``k`` interquartile ranges of the box, and never ends inside the box.
    """
    keys = ["position", group]
    unpivoted_df = unpivot_weighted_values(
        df.filter(f"{quote(group)} IS NOT NULL"), features, [group]
    )
    counts_df = (
        unpivoted_df.withColumnRenamed(WEIGHT, "n")
        if WEIGHT in df.columns
        else value_counts(unpivoted_df, keys)
    )
    quartiles_df = group_quantiles(
        counts_df, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}, interpolate=True
    )
    values_df = lookup_join(counts_df, stage(quartiles_df.drop("n")), keys)
    fence_offset = f"({literal(float(k))} * (q3 - q1) + {_FENCE_TOLERANCE})"
    is_inlier = f"(value >= q1 - {fence_offset} AND value <= q3 + {fence_offset})"
    boxes_df = aggregate(
        values_df,
        keys,
        n="sum(n)",
        q1="first(q1)",
        median="first(median)",
        q3="first(q3)",
        whisker_lo=f"min(least(IF({is_inlier}, value, NULL), q1))",
        whisker_hi=f"max(greatest(IF({is_inlier}, value, NULL), q3))",
    )
    feature_expr = f"{lookup_by_index(features)} AS feature"
    return BoxPlots(
        boxes_df.selectExpr(feature_expr, "* EXCEPT (position)"),
        values_df.filter(f"NOT {is_inlier}").selectExpr(
            feature_expr, quote(group), "value AS flier", "n"
        ),
    )
