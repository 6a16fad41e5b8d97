"""Skew-aware joins and shuffles.

All operations treat null as a regular key value. Classifying a key as hot only affects how its rows are distributed
across tasks, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from gradewright.frames import (
    MAX_SUMMARY_ROWS,
    aggregate,
    create_local_dataframe,
    with_expressions,
)
from gradewright.functions.sql import all_of, quote, quote_all
from gradewright.session import broadcast_bytes, rows_per_task
from gradewright.sources.scratch import stage

# Maximum number of hot keys to broadcast, largest first. The rest are kept in a staged table.
_BROADCAST_KEYS = MAX_SUMMARY_ROWS

# Rows sampled per task's worth of data when estimating key sizes, giving about 10% relative error.
_SAMPLES_PER_TASK = 100

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and their required task counts (``_tasks``). ``others_need`` is an upper bound for ``others``."""

    keys: Sequence[str]
    largest: DataFrame
    others: DataFrame | None = None
    others_need: int = 1

    def mark(self, df: DataFrame) -> DataFrame:
        """Append ``_tasks`` (null unless the row's key is hot) without shuffling a hot key into a single task."""
        marked_df = null_safe_join(df, broadcast(self.largest), self.keys, "left")
        if self.others is None:
            return marked_df
        salted_df = marked_df.selectExpr(
            "*",
            f"spark_partition_id() % coalesce(_tasks, {self.others_need}) AS _share",
        )
        salt_expr = f"explode(sequence(0, {self.others_need - 1})) AS _share"
        replicated_df = self.others.selectExpr(
            *map(quote, self.keys), "_tasks AS _other_tasks", salt_expr
        )
        joined_df = null_safe_join(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_share"], "left"
        )
        return joined_df.selectExpr(
            "* EXCEPT (_tasks, _other_tasks, _share)",
            "coalesce(_tasks, _other_tasks) AS _tasks",
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys whose estimated row count exceeds the per-task limit, or None if there are none."""
    spark = df.sparkSession
    row_limit = rows_per_task(spark)
    samples_per_task = min(_SAMPLES_PER_TASK, row_limit)
    sample_df = df.select(*map(quote, keys)).sample(
        fraction=samples_per_task / row_limit, seed=0
    )
    hot_keys_df = aggregate(
        sample_df, keys, _tasks=f"int(ceil(count(*) / {samples_per_task}))"
    ).filter("_tasks > 1")
    top_keys = hot_keys_df.orderBy(desc("_tasks")).limit(_BROADCAST_KEYS).collect()
    if not top_keys:
        return None
    top_keys_df = create_local_dataframe(spark, top_keys, hot_keys_df.schema)
    if len(top_keys) < _BROADCAST_KEYS:
        return HotKeys(keys, top_keys_df)
    return HotKeys(
        keys,
        top_keys_df,
        stage(null_safe_join(hot_keys_df, broadcast(top_keys_df), keys, "anti")),
        top_keys[-1]["_tasks"],
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], census: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys. The latter is None if no key is hot.

    If given, ``census`` is a cheaper table to estimate key sizes from. It must have each key at least as often.
    """
    hot_keys = find_hot_keys(df if census is None else census, keys)
    if hot_keys is None:
        return df, None
    marked_df = hot_keys.mark(df)
    return marked_df.filter("_tasks IS NULL").drop("_tasks"), marked_df.filter(
        "_tasks IS NOT NULL"
    ).drop("_tasks")


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key, salting hot keys across multiple partitions.

    When small groups are scattered over many files, partial aggregation has nothing to combine and expands every
    row into a full aggregation buffer. Shuffling the narrow rows first is then much cheaper.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.repartition(*map(quote, keys))
    return _salt(df, hot_keys).repartition(*map(quote, keys), "_salt").drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Append the named per-group aggregates to every row. Each must be a single aggregate function.

    Small groups use a window. Hot groups use partial aggregation, and the results are joined back to their rows.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    over_clause = f"OVER (PARTITION BY {quote_all(keys)})"
    windowed_df = with_expressions(
        regular_df,
        {name: f"{agg_expr} {over_clause}" for name, agg_expr in aggregates.items()},
    )
    if hot_df is None:
        return windowed_df
    return windowed_df.unionByName(
        lookup_join(hot_df, stage(aggregate(hot_df, keys, **aggregates)), keys, "inner")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a stored or staged lookup table with one row per key. ``how`` is left, inner, semi or anti.

    The lookup table is broadcast to avoid a shuffle if its estimated size is small enough. Otherwise a sort-merge
    join is used, with hot keys salted and their lookup rows replicated for each salt value.
    See ``split_hot_keys`` for ``census``.
    """
    if _estimate_size_in_bytes(lookup_df) <= broadcast_bytes(df.sparkSession):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    hot_keys = find_hot_keys(df if census is None else census, keys)
    if hot_keys is None:
        return null_safe_join(df, lookup_df.hint("merge"), keys, how)
    replicated_df = hot_keys.mark(lookup_df).selectExpr(
        "* EXCEPT (_tasks)", "explode(sequence(0, coalesce(_tasks, 1) - 1)) AS _salt"
    )
    return null_safe_join(
        _salt(df, hot_keys), replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def with_range_slices(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition rows into task-sized slices and append the partition ID as ``_slice``.

    A running total over a large group can then be computed per slice and offset by the totals of preceding slices.
    Range boundaries are non-deterministic, so the result is staged.
    """
    n_slices = max(math.ceil(df.count() / rows_per_task(df.sparkSession)), 1)
    partitioned_df = df.repartitionByRange(n_slices, *map(quote, sort_columns))
    return stage(
        partitioned_df.selectExpr("*", f"spark_partition_id() AS {SLICE_COLUMN}")
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from the left side."""
    if not keys:
        raise ValueError("a join needs at least one key")
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = all_of(
        f"{quote(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def _salt(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    # Salt by input partition ID: it separates even exact duplicates and, unlike a random salt, is stable on task retry.
    return hot_keys.mark(df).selectExpr(
        "* EXCEPT (_tasks)", "spark_partition_id() % coalesce(_tasks, 1) AS _salt"
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate size as 8 bytes per field and 8 per row, plus the length of variable-length values."""
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    length_exprs = [
        f"coalesce(octet_length(string({quote(field.name)})), 0)"
        for field in df.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *length_exprs])
    return aggregate(df, total=f"coalesce(sum({row_bytes}), 0)").first().total
