"""Co-locate equal windows from across a corpus in one task, where a string index finds the first occurrence.

A window is a fixed number of consecutive bytes or words. Its anchor (minimizer) is the shorter n-gram inside it with
the smallest hash, so equal windows have equal anchors. Adjacent windows usually share an anchor and are shuffled
together as one segment. The search has four steps:

1. Count the anchors. A segment whose anchor occurs only once has no duplicates, so its text is not shuffled.
2. Extract the remaining segments and deduplicate them, keeping the earliest position of each.
3. Re-split the segments of skewed anchors, which have more than fit in a block, using longer anchors. The longest
   anchor is the window itself, which has a single distinct segment, so no group remains oversized.
4. Index the segments block by block, grouped by anchor, and emit the first occurrence of each window.

Hashes are only used for partitioning. Window equality is always checked on the actual symbols.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame

from gradewright.frames import aggregate
from gradewright.llm.documents import KEY, select_keyed_text, workspace
from gradewright.llm.segments import (
    RUN_SCHEMA,
    SEGMENT_SCHEMA,
    STRIPPED_SCHEMA,
    WindowSearch,
)
from gradewright.operators.skew import lookup_join
from gradewright.sources.scratch import stage


def remove_repeats(
    docs: DataFrame, search: WindowSearch, group_bytes: int
) -> DataFrame:
    """Remove repeated windows, returning each row's ``doc_id``, ``length``, ``removed`` spans and ``kept`` symbols.

    An anchor's group is split if its distinct segments total more than ``group_bytes``.
    """
    texts = select_keyed_text(docs)
    with workspace(docs.sparkSession) as materialize:
        unique_runs = stage(_merge_runs_by_document(_find_unique_runs(texts, search)))
        segments = _with_runs(texts, unique_runs).mapInArrow(
            search.cut_others, SEGMENT_SCHEMA
        )
        blocks = (
            _split_skewed_anchors(segments, search, group_bytes)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        earliest_runs = _merge_runs_by_document(
            blocks.mapInArrow(search.first_runs, RUN_SCHEMA)
        )
        first_occurrences = materialize(
            aggregate(
                unique_runs.unionByName(earliest_runs),
                KEY,
                runs="flatten(collect_list(runs))",
            )
        )
    return _with_runs(texts, first_occurrences).mapInArrow(
        search.strip, STRIPPED_SCHEMA
    )


def _find_unique_runs(texts: DataFrame, search: WindowSearch) -> DataFrame:
    """Return the runs of windows whose anchor occurs only once in the corpus."""
    anchor_runs = texts.mapInArrow(search.list_anchors, f"{RUN_SCHEMA}, anchor long")
    min_exprs = {name: f"min({name})" for name in anchor_runs.drop("anchor").columns}
    return (
        aggregate(anchor_runs, ["anchor"], n="count(*)", **min_exprs)
        .filter("n = 1")
        .select(*min_exprs)
    )


def _split_skewed_anchors(
    segments: DataFrame, search: WindowSearch, group_bytes: int
) -> DataFrame:
    """Deduplicate segments and re-split oversized anchor groups using progressively longer anchors."""
    unskewed_parts = []
    for anchor_length in (
        search.window - (search.window - search.anchor_length) // 4,
        search.window,
    ):
        deduplicated = stage(_deduplicate_segments(segments))
        group_sizes = aggregate(deduplicated, ["anchor"], size="sum(length(text))")
        skewed_anchors = stage(
            group_sizes.filter(f"size > {group_bytes}").select("anchor")
        )
        if skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_parts, deduplicated)
        unskewed_parts.append(
            lookup_join(deduplicated, skewed_anchors, ["anchor"], "anti")
        )
        skewed_segments = lookup_join(deduplicated, skewed_anchors, ["anchor"], "semi")
        segments = skewed_segments.mapInArrow(
            partial(search.cut_again, anchor_length), SEGMENT_SCHEMA
        )
    return reduce(
        DataFrame.unionByName, unskewed_parts, _deduplicate_segments(segments)
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = aggregate(
        segments, ["anchor", "text"], place=f"min(struct({', '.join(KEY)}, start))"
    )
    return earliest.select("place.*", "anchor", "text")


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's disjoint runs into one array, merging adjacent runs."""
    # A document's runs are scattered across partitions, so map-side aggregation before the shuffle would not help.
    bounds = aggregate(
        runs.repartition(*KEY),
        KEY,
        begins="collect_list(start)",
        ends="collect_list(start + n_windows)",
    )
    outer_bounds = (
        "sort_array(array_except(begins, ends)), sort_array(array_except(ends, begins))"
    )
    merged = f"zip_with({outer_bounds}, (low, high) -> struct(low AS start, high - low AS n_windows))"
    return bounds.selectExpr(*KEY, f"{merged} AS runs")


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    return texts.join(runs.hint("merge"), KEY, "left")
