"""Benchmark decontamination using a positional inverted index.

The corpus is indexed in shards of a few megabytes, each with one postings list per term. This bounds the list size
for frequent terms and lets every phrase query be evaluated within a shard. A search takes the positions of a phrase's
rarest term, subtracts the term's offset in the phrase, and intersects them with the other terms' postings, rarest first.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gradewright.frames import aggregate, create_local_dataframe
from gradewright.llm.arrays import (
    distinct,
    counts_to_offsets,
    owners,
    concat_ranges,
    slice_by_size,
    split_text_batches,
    with_columns,
)
from gradewright.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_text,
    exclude_documents,
    workspace,
)
from gradewright.llm.symbols import Words
from gradewright.operators.skew import lookup_join
from gradewright.sources.scratch import stage

_SHARD_BYTES = 4 << 20
_CANDIDATES_PER_CHUNK = 1 << 19

# Right-padding for phrases shorter than the window.
_NO_TERM = -1
_NO_POSITION = 1 << 31

_INDEX_SCHEMA = f"shard long, term string, positions array<int>, doc_id long, {KEY_SCHEMA}, first_word long, n_words long"
_BLOCK_SCHEMA = "block long, term string, code long, item_id string, phrases array<int>"
_MATCH_SCHEMA = f"doc_id long, {KEY_SCHEMA}, item_id string, first_word long, last_word long, gaps long"


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of all corpus terms (see ``extract_terms``). Persist it once to reuse across searches.

    Each ``shard`` has one row per ``term`` with its ``positions``, plus one null-term row per input row holding
    that row's ``first_word`` position and ``n_words``.
    """
    return select_keyed_text(docs).mapInArrow(_index_shards, _INDEX_SCHEMA)


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Find all matches in a persisted index for the windows of each item (``item_id``, ``text``).

    A window is ``window`` consecutive terms of an item, or the whole item if it is shorter and non-empty. It matches
    where its terms appear in order with at most ``slop`` other terms between them; ``gaps`` counts those terms and is
    0 for an exact match. ``first_word`` and ``last_word`` are zero-based positions in the document. Item ids are cast
    to strings, and null ids become empty strings.

    The executors preprocess the items into blocks of about ``block_bytes``. Blocks are broadcast, searched and
    destroyed one at a time, so there is no limit on the number of items. The search runs eagerly and stages its matches.
    """
    spark = index.sparkSession
    with workspace(spark) as materialize:
        blocks = stage(_build_item_blocks(items, window, block_bytes))
        matches = []
        for (block_id,) in blocks.select("block").distinct().collect():
            block = blocks.filter(f"block = {block_id}")
            broadcast_block = spark.sparkContext.broadcast(block.toArrow())
            try:
                matches.append(
                    materialize(
                        _search_block(
                            index,
                            block.select("term").dropna(),
                            broadcast_block,
                            window,
                            slop,
                        )
                    )
                )
            finally:
                broadcast_block.destroy()
    return (
        reduce(DataFrame.unionByName, matches)
        if matches
        else create_local_dataframe(spark, [], _MATCH_SCHEMA)
    )


def measure_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Measure how much each corpus row overlaps with the benchmark items.

    ``n_hit`` counts how many of its ``n_words`` are covered by an exact window match, as defined in ``search``.
    ``items`` lists the ids with an exact match and ``near_items`` those that only match with gaps; both are sorted as
    strings. Null texts have no words, and items that share an id count as one. See ``documents`` for id edge cases.
    """
    with workspace(docs.sparkSession) as materialize:
        index = stage(build_index(docs))
        exact_filter = "FILTER (WHERE gaps = 0)"
        hits = aggregate(
            search(index, items, window, slop),
            KEY,
            n_hit=f"size(array_distinct(flatten(collect_set(sequence(first_word, last_word)) {exact_filter})))",
            items=f"array_sort(collect_set(item_id) {exact_filter})",
            all_items="array_sort(collect_set(item_id))",
        )
        doc_rows = index.filter("term IS NULL").select("doc_id", *KEY, "n_words")
        report = lookup_join(doc_rows, stage(hits), KEY).selectExpr(
            *doc_rows.columns,
            "bigint(coalesce(n_hit, 0)) AS n_hit",
            "coalesce(items, array()) AS items",
            "coalesce(array_except(all_items, items), array()) AS near_items",
        )
        return materialize(report)


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop the corpus rows that contain an exact match for any window of a benchmark item."""
    contaminated = measure_contamination(docs, items, window, slop=0).filter(
        "n_hit > 0"
    )
    return exclude_documents(docs, stage(contaminated.select(KEY).distinct()))


def _index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_idx, batch in enumerate(split_text_batches(batches, _SHARD_BYTES)):
        words = Words.terms(batch["text"])
        by_term = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        ).astype(np.int32)
        positions = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(words.codes)), by_term
        )
        postings = pa.table(
            {"term": words.vocabulary.view(pa.string()), "positions": positions}
        )
        doc_rows = with_columns(
            batch.drop_columns("text"),
            first_word=words.offsets[:-1],
            n_words=np.diff(words.offsets),
        )
        shard = pa.concat_tables(
            [postings, pa.table(doc_rows)], promote_options="default"
        )
        shard_id = TaskContext.get().partitionId() << 32 | batch_idx
        yield from shard.add_column(
            0, "shard", pa.repeat(shard_id, len(shard))
        ).to_batches()


def _build_item_blocks(items: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Hash-partition the items into blocks and encode their phrases.

    Each ``block`` has one row per ``term`` with its ``code``, and one row per item with its flattened ``phrases``.
    """

    def encode_block(block: pa.Table) -> pa.Table:
        words = Words.terms(block["text"].combine_chunks())
        item_indices, phrases = _extract_phrases(words, window)
        offsets = counts_to_offsets(
            np.bincount(item_indices, minlength=len(block)) * window
        )
        terms = pa.table(
            {
                "term": words.vocabulary.view(pa.string()),
                "code": np.arange(len(words.vocabulary)),
            }
        )
        item_rows = pa.table(
            {
                "item_id": block["item_id"],
                "phrases": pa.ListArray.from_arrays(offsets, phrases.ravel()),
            }
        )
        encoded = pa.concat_tables([terms, item_rows], promote_options="default")
        return encoded.add_column(
            0, "block", pa.repeat(block["block"][0], len(encoded))
        )

    texts = (
        items.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
        )
        .dropna()
        .distinct()
    )
    total_bytes = (
        aggregate(
            texts, size="coalesce(sum(octet_length(item_id) + octet_length(text)), 0)"
        )
        .first()
        .size
    )
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    bucketed = texts.selectExpr(
        "*", f"pmod(xxhash64(item_id, text), {n_blocks}) AS block"
    )
    return bucketed.groupBy("block").applyInArrow(encode_block, _BLOCK_SCHEMA)


def _unpack_block(
    block: pa.Table, window: int
) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Return a block's terms sorted by code, its item ids, and its windows in the ``_extract_phrases`` format."""
    vocabulary = (
        block.select(["term", "code"])
        .drop_null()
        .sort_by("code")["term"]
        .combine_chunks()
    )
    item_indices = np.repeat(
        np.arange(len(block)),
        pc.list_value_length(block["phrases"]).fill_null(0).to_numpy() // window,
    )
    phrases = pc.list_flatten(block["phrases"]).to_numpy().reshape(-1, window)
    return vocabulary, block["item_id"].combine_chunks(), item_indices, phrases


def _search_block(
    index: DataFrame, terms: DataFrame, block: Broadcast, window: int, slop: int
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        vocabulary, item_ids, item_indices, phrases = _unpack_block(block.value, window)
        doc_rows = shard.filter(shard["term"].is_null()).sort_by(
            [("first_word", "ascending"), ("n_words", "ascending")]
        )
        offsets = counts_to_offsets(doc_rows["n_words"].to_numpy())
        phrase_idx, first, last = _Postings(
            shard.filter(shard["term"].is_valid()), vocabulary
        ).find(phrases, slop)
        doc_idx = owners(offsets, first)
        matches = {name: doc_rows[name].take(doc_idx) for name in ("doc_id", *KEY)} | {
            "item_id": item_ids.take(item_indices[phrase_idx]),
            "first_word": first - offsets[doc_idx],
            "last_word": last - offsets[doc_idx],
            "gaps": last - first + 1 - (phrases[phrase_idx] != _NO_TERM).sum(axis=1),
        }
        return pa.table(matches).filter(last < offsets[doc_idx + 1])

    postings = index.join(broadcast(terms), "term", "semi")
    return (
        index.filter("term IS NULL")
        .unionByName(postings)
        .groupBy("shard")
        .applyInArrow(search_shard, _MATCH_SCHEMA)
    )


def _extract_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the item index and a row of term codes for each distinct window of each item."""
    lengths = np.diff(words.offsets)
    window_counts = np.maximum(lengths - window + 1, lengths > 0)
    item_indices = np.repeat(np.arange(len(lengths)), window_counts)
    positions = concat_ranges(words.offsets[:-1], window_counts)[:, None] + np.arange(
        window
    )
    codes = np.where(
        positions < words.offsets[item_indices + 1, None],
        np.pad(words.codes, (0, window))[positions],
        _NO_TERM,
    )
    unique_phrases = np.unique(
        np.column_stack([item_indices, codes]).astype(np.int32), axis=0
    )
    return unique_phrases[:, 0], unique_phrases[:, 1:]


class _Postings:
    """The postings of one shard as a sorted array of ``term code << 32 | position``."""

    def __init__(self, postings: pa.Table, vocabulary: pa.Array):
        codes = pc.index_in(postings["term"], vocabulary).to_numpy().astype(np.int64)
        sizes = pc.list_value_length(postings["positions"]).to_numpy()
        entries = (
            np.repeat(codes << 32, sizes)
            | pc.list_flatten(postings["positions"]).to_numpy()
        )
        self._entries = np.append(np.sort(entries), np.iinfo(np.int64).max >> 1)
        self._offsets = np.searchsorted(
            self._entries, np.arange(len(vocabulary) + 1) << 32
        )
        # _NO_TERM indexes the appended sentinel count, so padding is checked after all real terms.
        self._counts = np.append(np.diff(self._offsets), _NO_POSITION).astype(np.uint32)

    def find(self, phrases: np.ndarray, slop: int) -> np.ndarray:
        """Return a three-row array with the phrase index, first position and last position of every match."""
        min_counts = self._counts[phrases].min(axis=1)
        candidates = np.flatnonzero(min_counts)
        matches = [np.empty((3, 0), np.int64)]
        for chunk in slice_by_size(
            min_counts[candidates], _CANDIDATES_PER_CHUNK // (slop + 1)
        ):
            terms = phrases[candidates[chunk]].astype(np.int64)
            phrase_idx, first, last = self._in_order(
                terms, *self._intersect(terms, slop), slop
            )
            matches.append(np.stack([candidates[chunk][phrase_idx], first, last]))
        return np.hstack(matches)

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase indices and starts where every term occurs at its offset or up to ``slop`` positions later."""
        rarest_offsets, *other_offsets = np.argsort(self._counts[terms], axis=1).T
        seeds = terms[np.arange(len(terms)), rarest_offsets]
        phrase_idx = np.repeat(np.arange(len(terms)), self._counts[seeds])
        max_starts = (
            self._entries[concat_ranges(self._offsets[seeds], self._counts[seeds])]
            & 0xFFFFFFFF
        ) - rarest_offsets[phrase_idx]
        starts = np.maximum(max_starts[:, None] - np.arange(slop + 1), 0)
        phrase_idx, start = np.divmod(
            distinct((phrase_idx[:, None] << 32 | starts).ravel()), 1 << 32
        )
        for offsets in other_offsets:
            term = terms[phrase_idx, offsets[phrase_idx]]
            min_position = start + offsets[phrase_idx]
            is_match = (term == _NO_TERM) | (
                self._next(term, min_position) <= min_position + slop
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
        return phrase_idx, start

    def _in_order(
        self, terms: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Filter to candidates whose terms appear in order beginning exactly at ``start``, and add their last positions."""
        last = start
        for term in terms[phrase_idx, 1:].T:
            last = np.where(term == _NO_TERM, last, self._next(term, last + 1))
        length = (terms != _NO_TERM).sum(axis=1)[phrase_idx]
        is_match = (self._next(terms[phrase_idx, 0], start) == start) & (
            last - start < length + slop
        )
        return phrase_idx[is_match], start[is_match], last[is_match]

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after ``position``, or ``_NO_POSITION`` if there is none."""
        entry = self._entries[np.searchsorted(self._entries, term << 32 | position)]
        return np.minimum(entry - (term << 32), _NO_POSITION)
