"""As-of join: match each left row to the latest right row at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradewright.frames import aggregate
from gradewright.functions.sql import quote, quote_all
from gradewright.operators.skew import SLICE_COLUMN, with_range_slices, split_hot_keys


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tie_break: str,
    key_stats_df: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the latest right row with the same join keys and ``right_time <= left_time``.

    Timestamp ties are resolved by the highest ``tie_break`` value. Null keys and timestamps never match.
    Both sides are unioned into one timeline per key and scanned once in order, which avoids a many-to-many join.
    ``key_stats_df`` is passed through to ``split_hot_keys``.
    """
    value_columns = [
        column
        for column in right.columns
        if column not in (*keys, right_time, tie_break)
    ]
    candidates_df = right.dropna(
        subset=[*map(quote, keys), quote(right_time)]
    ).selectExpr(
        *map(quote, keys),
        f"{quote(right_time)} AS _time",
        "false AS _is_left",
        f"struct({quote_all([right_time, tie_break, *value_columns])}) AS _offer",
    )
    timeline_df = left.selectExpr(
        "*", f"{quote(left_time)} AS _time", "true AS _is_left"
    ).unionByName(candidates_df, allowMissingColumns=True)
    cold_df, hot_df = split_hot_keys(timeline_df, keys, key_stats_df)
    matched_df = _match(cold_df, keys, left.columns)
    if hot_df is None:
        return matched_df
    return matched_df.unionByName(
        _match(_split_timelines(hot_df, keys), [*keys, SLICE_COLUMN], left.columns)
    )


def _match(
    timeline_df: DataFrame, keys: Sequence[str], left_columns: Sequence[str]
) -> DataFrame:
    window = f"PARTITION BY {quote_all(keys)} ORDER BY _time, _is_left ROWS UNBOUNDED PRECEDING"
    matched_df = timeline_df.selectExpr(
        "*", f"max(_offer) OVER ({window}) AS _match"
    ).filter("_is_left")
    return matched_df.selectExpr(*map(quote, left_columns), "_match.*")


def _split_timelines(timeline_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split hot-key timelines into slices, seeding each with the latest right row from earlier slices.

    Seed rows have a null timestamp so that they sort first.
    """
    # The input partition ID lets a slice boundary fall between rows with the same timestamp.
    tagged_df = timeline_df.selectExpr("*", "spark_partition_id() AS _origin")
    sliced_df = with_range_slices(tagged_df, [*keys, "_time", "_is_left", "_origin"])
    window = f"PARTITION BY {quote_all(keys)} ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    seed_df = aggregate(
        sliced_df, [*keys, SLICE_COLUMN], _best="max(_offer)"
    ).selectExpr(
        *map(quote, keys),
        SLICE_COLUMN,
        "false AS _is_left",
        f"max(_best) OVER ({window}) AS _offer",
    )
    return sliced_df.unionByName(seed_df, allowMissingColumns=True)
