"""Class balancing by undersampling."""

import math

from pyspark.sql import DataFrame

from gradewright.frames import select_columns
from gradewright.functions.rows import row_digest
from gradewright.functions.splits import SEED
from gradewright.functions.sql import quote
from gradewright.operators.labels import class_counts, measure_imbalance
from gradewright.operators.skew import lookup_join
from gradewright.sources.scratch import scratch_scope, stage


def undersample(df: DataFrame, label: str, seed: int = SEED) -> DataFrame:
    """Downsample every class to exactly the minority class size, uniformly and without replacement.

    Input rows must be distinct. Each row gets a seeded hash (``_ticket``), and each class keeps its lowest hashes.
    """
    with scratch_scope() as stage_result:
        hashed_df = stage(
            df.selectExpr("*", f"{row_digest(df.dtypes, seed)} AS _ticket")
        )
        class_stats = measure_imbalance(class_counts(hashed_df, label)).first()
        if not class_stats.n_classes:
            return df.filter("false")
        prefix_length = max(1, math.ceil(math.log(class_stats.max_n, 16) / 2))
        bucketed_df = hashed_df.selectExpr(
            "*", f"left(hex(_ticket), {prefix_length}) AS _range"
        )
        joined_df = lookup_join(
            hashed_df,
            stage(_sampling_thresholds(bucketed_df, label, class_stats.min_n)),
            [label],
            "inner",
        )
        return stage_result(
            select_columns(joined_df.filter("_ticket <= _last_ticket"), df.columns)
        )


def _sampling_thresholds(bucketed_df: DataFrame, label: str, n: int) -> DataFrame:
    """Return the n-th lowest hash per class. Only the bucket containing it is sorted: about sqrt(class size) rows."""
    partition_clause = f"PARTITION BY {quote(label)}"
    threshold_buckets_df = (
        class_counts(bucketed_df, label, by=["_range"])
        .selectExpr(
            "*",
            f"{n} - (sum(n) OVER ({partition_clause} ORDER BY _range) - n) AS _wanted",
        )
        .filter("_wanted BETWEEN 1 AND n")
        .drop("n")
    )
    return (
        lookup_join(
            bucketed_df, stage(threshold_buckets_df), [label, "_range"], "inner"
        )
        .selectExpr(
            "*", f"row_number() OVER ({partition_clause} ORDER BY _ticket) AS _place"
        )
        .filter("_place = _wanted")
        .selectExpr(quote(label), "_ticket AS _last_ticket")
    )
