"""Cross-document passage deduplication using prefix-partitioned suffix trees.

A suffix tree needs many times the memory of its text, so the full tree is never built. Variable-length prefixes,
extended wherever they are frequent, partition the suffixes into fixed-capacity groups (Mansour, Allam, Skiadopoulos
and Kalnis, 2011), and each group's subtree is built independently, top-down. A sufficiently deep internal node whose
suffixes are not all preceded by the same word is a maximal repeat. ``repeats`` distributes the work across the cluster.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from gradewright.llm.arrays import (
    interval_mask,
    hash_ngrams,
    counts_to_offsets,
    run_start_mask,
    slice_by_size,
)
from gradewright.llm.repeats import remove_repeats
from gradewright.llm.segments import WindowSearch, window_start_mask
from gradewright.llm.symbols import Words

_BLOCK_BYTES = 4 << 20

# The subtree nodes at one depth: (depth, suffix start positions grouped by node, offset of each node's group).
Nodes = tuple[int, np.ndarray, np.ndarray]


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    subtree_suffixes: int = 1 << 15,
    group_bytes: int = 1 << 18,
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word sequence that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Sequences are matched against the original
    input, and repeats within a document are ignored. Each output row has ``doc_id``, ``n_words``, the maximal
    ``removed`` word spans (``start``, exclusive ``end``) and the ``kept`` words, joined by spaces. Null text has no
    words, and duplicate rows are not deduplicated against each other; see ``documents``. ``subtree_suffixes`` and
    ``group_bytes`` only affect partitioning.
    """
    mark_fn = partial(mark_repeats, capacity=subtree_suffixes)
    search = WindowSearch(
        Words,
        mark_fn,
        min_words,
        max(min_words // 5, 1),
        _BLOCK_BYTES,
        _unmark_intra_document_repeats,
    )
    deduplicated = remove_repeats(docs, search, group_bytes)
    return deduplicated.selectExpr(
        "doc_id", "length AS n_words", "removed", "string(kept) AS kept"
    )


def mark_repeats(words: Words, min_words: int, capacity: int) -> np.ndarray:
    """Return a mask of the positions whose next ``min_words`` words also occur earlier in the block."""
    n_texts = len(words.offsets) - 1
    # Terminate each text with a unique sentinel so that no tree path crosses a text boundary.
    text = np.insert(
        words.codes, words.offsets[1:], len(words.vocabulary) + np.arange(n_texts)
    )
    is_word = text < len(words.vocabulary)
    long_suffixes = np.flatnonzero(is_word)[window_start_mask(words, min_words)]
    repeat_lengths = np.zeros(len(text), np.int32)
    for group, prefix_length in partition_by_prefix(
        text, long_suffixes, capacity, min_words
    ):
        for length, starts, node_offsets in iter_internal_nodes(
            text, group, prefix_length, min_words
        ):
            prev_symbols = text[starts - 1]
            is_maximal = np.minimum.reduceat(
                prev_symbols, node_offsets
            ) != np.maximum.reduceat(prev_symbols, node_offsets)
            is_repeat = np.repeat(is_maximal, np.diff(node_offsets, append=len(starts)))
            is_repeat[node_offsets] = False
            repeat_lengths[starts[is_repeat]] = length
    repeat_starts = np.flatnonzero(repeat_lengths)
    return interval_mask(
        repeat_starts,
        repeat_starts + repeat_lengths[repeat_starts] - min_words + 1,
        len(text),
    )[is_word]


def partition_by_prefix(
    text: np.ndarray, suffixes: np.ndarray, capacity: int, max_prefix: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Partition suffixes into groups of complete subtrees, yielding each group with its common prefix length.

    Rare prefixes are packed together. A group has at most ``capacity`` suffixes unless they share ``max_prefix`` words.
    """
    half_capacity = max(capacity // 2, 1)
    pending = [(suffixes, 0)]
    while pending:
        group, prefix_length = pending.pop()
        if len(group) <= capacity or prefix_length == max_prefix:
            yield group, prefix_length
            continue
        sorted_keys = np.sort(
            text[group + prefix_length].astype(np.int64) << 32 | group
        )
        group, run_starts = sorted_keys & 0xFFFFFFFF, np.flatnonzero(
            run_start_mask(sorted_keys >> 32)
        )
        sizes = np.diff(run_starts, append=len(group))
        is_rare = sizes <= half_capacity
        pending += [
            (group[start : start + size], prefix_length + 1)
            for start, size in zip(run_starts[~is_rare], sizes[~is_rare])
        ]
        rare_suffixes = group[np.repeat(is_rare, sizes)]
        offsets = counts_to_offsets(sizes[is_rare])
        for chunk in slice_by_size(sizes[is_rare], half_capacity):
            yield rare_suffixes[
                offsets[chunk.start] : offsets[chunk.stop]
            ], prefix_length


def iter_internal_nodes(
    text: np.ndarray, suffixes: np.ndarray, depth: int, min_depth: int
) -> Iterator[Nodes]:
    """Build the subtree of suffixes that share ``depth`` symbols, yielding internal nodes at ``min_depth`` or deeper.

    All edges are extended one symbol at a time. An edge whose suffixes diverge ends in a node, whose children are new
    edges, or leaves if they have a single suffix. Suffixes passed in ascending order stay sorted within each node.
    """
    edge_ids = np.zeros(len(suffixes), np.int64)
    while len(suffixes) > 1:
        child_keys = edge_ids << 32 | text[suffixes + depth]
        is_branching = np.zeros(edge_ids[-1] + 1, bool)
        is_branching[
            edge_ids[run_start_mask(child_keys) & ~run_start_mask(edge_ids)]
        ] = True
        if len(branch_indices := np.flatnonzero(is_branching[edge_ids])):
            if depth >= min_depth:
                yield depth, suffixes[branch_indices], np.flatnonzero(
                    run_start_mask(edge_ids[branch_indices])
                )
            order = np.argsort(child_keys, kind="stable")
            is_run_start = run_start_mask(child_keys[order])
            is_internal = ~(is_run_start & np.roll(is_run_start, -1))
            suffixes = suffixes[order[is_internal]]
            edge_ids = np.cumsum(is_run_start[is_internal])
        depth += 1


def _unmark_intra_document_repeats(
    words: Words, is_repeat: np.ndarray, window: int
) -> None:
    """Clear ``is_repeat`` in place for windows whose first occurrence in the corpus is in the same document."""
    for doc_start, doc_end in pairwise(words.offsets.tolist()):
        codes, is_marked = (
            words.codes[doc_start:doc_end],
            is_repeat[doc_start : max(doc_end - window + 1, doc_start)],
        )
        if is_marked.any() and not is_marked.all():
            hashes = hash_ngrams(codes, window)
            candidates = np.flatnonzero(is_marked)[
                np.isin(hashes[is_marked], hashes[~is_marked])
            ]
            first_occurrences = np.flatnonzero(
                ~is_marked & np.isin(hashes, hashes[candidates])
            )
            original_windows = {
                codes[start : start + window].tobytes() for start in first_occurrences
            }
            is_marked[candidates] = [
                codes[start : start + window].tobytes() not in original_windows
                for start in candidates
            ]
