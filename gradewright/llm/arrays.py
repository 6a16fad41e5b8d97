"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with good bit mixing, from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets[:-1], positions, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open intervals."""
    boundaries = np.concatenate([starts, ends])
    order = np.argsort(boundaries, kind="stable")
    is_inside = np.cumsum(np.where(order < len(starts), 1, -1)) > 0
    return np.repeat(
        np.concatenate([[False], is_inside]),
        np.diff(boundaries[order], prepend=0, append=size),
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On integers this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram by repeatedly doubling the window size."""
    hashes = symbols.astype(np.uint64) + np.uint64(ngram_size << 32)
    window_size = 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        mixed = hashes[:-step] * _HASH_MULTIPLIERS[0]
        mixed += hashes[step:]
        mixed *= _HASH_MULTIPLIERS[1]
        mixed ^= mixed >> np.uint64(29)
        hashes, window_size = mixed, window_size + step
    return hashes


def assign_ngram_ids(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Assign an integer id to every n-gram. Ids are collision-free within a single call."""
    base = int(codes.max(initial=0)) + 1
    ngram_ids = codes.astype(np.int64)
    for offset in range(1, ngram_size):
        if (int(ngram_ids.max(initial=0)) + 1) * base > np.iinfo(np.int64).max:
            ngram_ids = np.unique(ngram_ids, return_inverse=True)[1]
        ngram_ids = ngram_ids[:-1] * base + codes[offset:]
    return ngram_ids


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices by size. A slice may exceed ``limit`` by less than its last item's size."""
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. This is the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def with_columns(
    batch: pa.RecordBatch, /, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes of text, so memory usage is independent of row count."""
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, payload: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``limit`` bytes of ``payload``, never splitting a key across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts = np.flatnonzero(run_start_mask(pending[key].to_numpy(False)))
        *complete, last = slice_by_size(
            np.add.reduceat(pc.binary_length(pending[payload]).to_numpy(), starts),
            limit,
        )
        for chunk in complete:
            yield pending[starts[chunk.start] : starts[chunk.stop]]
        pending = pending[starts[last.start] :]
    if pending is not None:
        yield pending
