"""Byte-level exact substring deduplication using the Burrows-Wheeler transform (BWT).

Equal substrings are adjacent in the suffix array, and adjacent suffixes are duplicates if their longest common prefix
(LCP) is long enough. LCP values are computed from the BWT alone, in increasing order, by extending intervals backwards
one symbol at a time (Beller, Gog, Ohlebusch and Schnattinger, 2013). Extension stops at the minimum length, since any
boundary not reached by then is inside a repeat. ``repeats`` distributes the work across the cluster.
"""

import numpy as np
from pyspark.sql import DataFrame

from gradewright.llm.arrays import concat_ranges, run_start_mask
from gradewright.llm.repeats import remove_repeats
from gradewright.llm.segments import WindowSearch
from gradewright.llm.symbols import Bytes

# Sorting packs two ranks and a position into one integer, so a block must have fewer than 2 ** _BITS symbols.
_BITS = 21
_BLOCK_BYTES = 1 << 17

# Byte values are offset to reserve codes for these two sentinels.
_END, _SEPARATOR = 0, 1
_SYMBOL_BITS = 9


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, group_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings may overlap,
    never cross documents, and are matched against the original input. Each output row has ``doc_id``, the UTF-8 length
    ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive ``end``) and the ``kept`` bytes, which are binary
    because a span can end mid-character. Null text is treated as empty, and duplicate rows are not deduplicated
    against each other; see ``documents``. ``group_bytes`` only affects partitioning.
    """
    search = WindowSearch(
        Bytes, mark_repeats, min_length, max(min_length // 3, 1), _BLOCK_BYTES
    )
    return remove_repeats(docs, search, group_bytes).withColumnRenamed(
        "length", "n_bytes"
    )


def mark_repeats(symbols: Bytes, min_length: int) -> np.ndarray:
    """Return a mask of the positions whose next ``min_length`` bytes also occur earlier in the block."""
    text = np.insert(
        symbols.codes.astype(np.uint16) + _SEPARATOR + 1,
        symbols.offsets[1:],
        _SEPARATOR,
    )
    text[-1] = _END
    suffix_array = build_suffix_array(text)
    lcp = compute_bounded_lcp(text[suffix_array - 1], min_length)
    is_repeat = np.ones(len(text), bool)
    is_repeat[np.minimum.reduceat(suffix_array, np.flatnonzero(lcp < min_length))] = (
        False
    )
    return is_repeat[text > _SEPARATOR]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(text)
    if size >= 1 << _BITS:
        raise ValueError(
            f"a block of {size} symbols is too large to sort; lower group_bytes"
        )
    depth = 2 * _BITS // _SYMBOL_BITS
    padded = np.pad(text, (0, depth)).astype(np.int64)
    prefixes = sum(
        padded[shift : shift + size] << _SYMBOL_BITS * (depth - 1 - shift)
        for shift in range(depth)
    )
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    tied = starts = np.arange(size)
    while len(tied):
        sorted_keys = np.sort(prefixes << _BITS | starts)
        suffix_array[tied] = starts = sorted_keys & ((1 << _BITS) - 1)
        is_run_start = run_start_mask(sorted_keys >> _BITS)
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied[still_tied]
        starts = starts[still_tied]
        prefixes = ranks[starts] << _BITS | ranks[starts + depth]
        depth *= 2
    return suffix_array


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP of each sorted suffix with its predecessor, capped at ``max_lcp``.

    Rows that share a prefix form an interval. Prepending a symbol to the prefix maps that symbol's first and last row
    in the interval to the endpoints of a new interval. If no shorter prefix's interval ended at the same row, the next
    row shares all but the last symbol of the new prefix. Only those intervals need to be extended further.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    is_first_of_symbol = run_start_mask(bwt[sort_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sort_order] = np.arange(size)
    prev_occurrence[sort_order] = np.where(
        is_first_of_symbol, -1, np.roll(sort_order, 1)
    )
    next_occurrence[sort_order] = np.where(
        np.roll(is_first_of_symbol, -1), size, np.roll(sort_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        # Intervals for the same prefix length are disjoint, so sorting realigns their starts and ends.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]
