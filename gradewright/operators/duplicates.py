"""Deduplication and missing-value filtering.

Rows are duplicates if all their columns are equal: null equals null, NaN equals NaN and strings are compared exactly.
Duplicates are combined map-side before the shuffle, so even a heavily duplicated row is sent only once per task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gradewright.frames import aggregate, select_columns, with_expressions
from gradewright.functions.rows import FLOATING_TYPES, is_complete, missing_conditions
from gradewright.functions.sql import names_where, quote, quote_all
from gradewright.operators.sieve import (
    HASH_COLUMN,
    split_by_bloom_filter,
    with_row_hash,
)
from gradewright.operators.skew import lookup_join
from gradewright.sources.scratch import stage

COPIES = "_copies"


def drop_missing(df: DataFrame, infinite_too: bool = False) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.filter(is_complete(df.dtypes, infinite_too))


def count_copies(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all columns, returning the ``keep`` columns and each row's occurrence count in ``_copies``."""
    row_counts = aggregate(df, df.columns, **{COPIES: "count(*)"})
    return row_counts if keep is None else select_columns(row_counts, [*keep, COPIES])


def count_stored_copies(
    table: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``count_copies`` for a table that is cheap to rescan and stays unchanged while the result is in use.

    Rows with a unique hash have no duplicates, so they are read from the table without being shuffled or written.
    Only the remaining rows are compared by value and staged.
    """
    # Spark cannot hash maps, and strings that are equal under a collation can have different hashes.
    hashed = with_row_hash(
        table,
        [
            name
            for name, dtype in table.dtypes
            if "map<" not in dtype and "collate" not in dtype
        ],
    )
    duplicate_hashes = aggregate(hashed, [HASH_COLUMN], n="count(*)").filter("n > 1")
    candidates, unique_rows = (
        rows.drop(HASH_COLUMN)
        for rows in split_by_bloom_filter(hashed, duplicate_hashes)
    )
    # Adding zero normalises -0.0 to 0.0, as grouping does.
    normalised_floats = {
        name: f"{quote(name)} + {dtype}(0)"
        for name, dtype in table.dtypes
        if dtype in FLOATING_TYPES
    }
    unique_counts = with_expressions(unique_rows, {**normalised_floats, COPIES: "1L"})
    candidate_counts = stage(count_copies(candidates, keep))
    return select_columns(unique_counts, candidate_counts.columns).union(
        candidate_counts
    )


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all columns and return the ``keep`` columns."""
    return count_copies(df, keep).drop(COPIES)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key in a stream. Only the keys are stored as state."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key within each Arrow batch, without a shuffle.

    Unlike aggregation, streaming deduplication has no map-side combine. A hot key with a third of all rows would
    send them all to one task; this step reduces it to one row per batch of 10,000.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(batch.num_rows)}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def duplicate_counts(row_counts: DataFrame) -> DataFrame:
    """Return the total, distinct and duplicate row counts from ``count_copies`` output."""
    totals = aggregate(
        row_counts, n_rows=f"coalesce(sum({COPIES}), 0)", n_distinct="count(*)"
    )
    return totals.selectExpr("*", "n_rows - n_distinct AS n_duplicates")


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n_versions, differing_columns)`` for every key with more than one distinct row.

    Only the rows of those keys are compared column by column.
    """
    conflicting_keys = aggregate(
        distinct_rows(df, [key]), [key], n_versions="count(*)"
    ).filter("n_versions > 1")
    conflict_conditions = {
        column: f"min({value}) != max({value}) OR count({value}) BETWEEN 1 AND count(*) - 1"
        for column, value in zip(df.columns, map(quote, df.columns))
        if column != key
    }
    conflicting_rows = lookup_join(df, stage(conflicting_keys), [key], "inner")
    return aggregate(
        conflicting_rows,
        [key, "n_versions"],
        differing_columns=names_where(conflict_conditions),
    )


def resolve_versions(df: DataFrame, key: str, arrival_column: str) -> DataFrame:
    """Return each distinct row with its key's ``n_versions`` and an ``is_winner`` flag for the preferred version.

    Prefer the latest ``arrival_column``, then the fewest nulls and NaNs, then the greater first differing value.
    """
    n_missing = " + ".join(
        f"int({is_missing})" for is_missing in missing_conditions(df.dtypes).values()
    )
    priority = f"struct({quote(arrival_column)} AS arrival, -({n_missing}) AS filled, struct({quote_all(df.columns)}) AS row)"
    versions = stage(distinct_rows(df))
    conflicting_keys = stage(
        aggregate(versions, [key], n_versions="count(*)").filter("n_versions > 1")
    )
    best_versions = aggregate(
        lookup_join(versions, conflicting_keys, [key], "inner"),
        [key, "n_versions"],
        _best=f"max({priority})",
    )
    return lookup_join(versions, stage(best_versions), [key]).selectExpr(
        *map(quote, df.columns),
        "coalesce(n_versions, 1) AS n_versions",
        f"_best IS NULL OR _best = {priority} AS is_winner",
    )


def diff_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one of two tables, with ``change`` set to ``added`` or ``removed``."""
    combined = old.selectExpr("*", "'removed' AS _side").unionByName(
        new.selectExpr("*", "'added' AS _side")
    )
    membership = aggregate(
        combined,
        old.columns,
        _is_old="any(_side = 'removed')",
        _is_new="any(_side = 'added')",
    )
    change_expr = "IF(_is_new, 'added', 'removed') AS change"
    return membership.filter("_is_old != _is_new").selectExpr(
        change_expr, *map(quote, old.columns)
    )
