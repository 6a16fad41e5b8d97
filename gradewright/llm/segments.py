"""Executor-side logic for substring deduplication: split texts into segments and remove duplicate windows."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewright.llm.arrays import (
    interval_mask,
    distinct,
    hash_ngrams,
    counts_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    split_text_batches,
    find_true_runs,
    rebatch_by_key,
    with_columns,
)
from gradewright.llm.documents import KEY, KEY_SCHEMA
from gradewright.llm.symbols import Bytes, Words

Symbols = Bytes | Words

# A run is ``n_windows`` consecutive windows in one document, the first of which begins at ``start``.
RUN_SCHEMA = f"{KEY_SCHEMA}, start int, n_windows int"
SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start int, anchor long, text binary"
STRIPPED_SCHEMA = "doc_id long, length long, removed array<struct<start: long, end: long>>, kept binary"

_WINDOWS_PER_CHUNK = 1 << 15
_SYMBOLS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class WindowSearch:
    """Duplicate window search that tokenizes texts with ``read`` and indexes them in blocks of about ``block_bytes``.

    ``mark_repeats(symbols, window)`` returns a mask of the start positions of windows that also occur earlier.
    ``spare(symbols, is_repeat, window)`` may clear that mask in place to exempt whole documents from removal.
    """

    read: type[Symbols]
    mark_repeats: Callable[[Symbols, int], np.ndarray]
    window: int
    anchor_length: int
    block_bytes: int
    spare: Callable[[Symbols, np.ndarray, int], None] | None = None

    def __post_init__(self):
        if not 1 <= self.anchor_length < self.window:
            raise ValueError(
                "a window must have at least two symbols, and an anchor fewer than a window"
            )

    def list_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``RUN_SCHEMA`` columns and the ``anchor`` for each segment of the input texts."""
        for batch in split_text_batches(batches):
            symbols = self.read(batch["text"])
            starts, counts, anchors = self._segments(symbols, self.anchor_length)
            yield with_columns(
                _locate_in_documents(batch, symbols, starts),
                n_windows=counts.astype(np.int32),
                anchor=anchors,
            )

    def cut_others(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``SEGMENT_SCHEMA`` rows covering all windows outside each text's ``runs``."""
        for batch in split_text_batches(batches):
            symbols = self.read(batch["text"])
            starts, ends = find_true_runs(self._other_windows(symbols, batch["runs"]))
            yield from self.cut_again(
                self.anchor_length,
                self._excerpts(batch, symbols, starts, ends - starts),
            )

    def cut_again(
        self, anchor_length: int, excerpts: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split excerpts into segments using anchors of the given length."""
        for batch in split_text_batches(excerpts):
            symbols = self.read(batch["text"])
            starts, counts, anchors = self._segments(symbols, anchor_length)
            yield from self._excerpts(batch, symbols, starts, counts, anchor=anchors)

    def first_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``RUN_SCHEMA`` rows covering each window's first occurrence. Segments must be sorted by anchor."""
        for unsorted in rebatch_by_key(batches, "anchor", "text", self.block_bytes):
            block = unsorted.sort_by([(name, "ascending") for name in (*KEY, "start")])
            symbols = self.read(block["text"])
            starts, ends = find_true_runs(
                window_start_mask(symbols, self.window)
                & ~self.mark_repeats(symbols, self.window)
            )
            yield with_columns(
                _locate_in_documents(block, symbols, starts),
                n_windows=(ends - starts).astype(np.int32),
            )

    def strip(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove all windows outside each text's ``runs`` and yield ``STRIPPED_SCHEMA`` rows."""
        for batch in split_text_batches(batches):
            symbols = self.read(batch["text"])
            is_repeat = self._other_windows(symbols, batch["runs"])
            if self.spare:
                self.spare(symbols, is_repeat, self.window)
            yield with_columns(
                batch.select(["doc_id"]), **self._without(symbols, is_repeat)
            )

    def _segments(
        self, symbols: Symbols, anchor_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, window count and anchor hash of each segment."""
        changes, anchors = _find_anchor_changes(
            symbols.hashes, self.window, anchor_length
        )
        lower_bounds, upper_bounds = _window_bounds(symbols, self.window)
        boundaries = distinct(np.concatenate([changes, lower_bounds, upper_bounds]))
        in_bounds = (
            boundaries[:-1] < upper_bounds[owners(symbols.offsets, boundaries[:-1])]
        )
        starts = boundaries[:-1][in_bounds]
        return (
            starts,
            np.diff(boundaries)[in_bounds],
            anchors[np.searchsorted(changes, starts, side="right") - 1],
        )

    def _excerpts(
        self,
        batch: pa.RecordBatch,
        symbols: Symbols,
        starts: np.ndarray,
        counts: np.ndarray,
        **extra_columns: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the document key, start offset and text of each run of windows."""
        lengths = counts + self.window - 1
        for chunk in slice_by_size(lengths, _SYMBOLS_PER_CHUNK):
            text = symbols.join(
                concat_ranges(starts[chunk], lengths[chunk]), lengths[chunk]
            )
            columns = {name: values[chunk] for name, values in extra_columns.items()}
            yield with_columns(
                _locate_in_documents(batch, symbols, starts[chunk]),
                **columns,
                text=text,
            )

    def _other_windows(self, symbols: Symbols, runs: pa.ListArray) -> np.ndarray:
        """Return a mask of the windows in each text that are not covered by its runs."""
        relative_starts, counts = (
            field.to_numpy() for field in runs.flatten().flatten()
        )
        starts = (
            np.repeat(
                symbols.offsets[:-1], pc.list_value_length(runs).fill_null(0).to_numpy()
            )
            + relative_starts
        )
        return window_start_mask(symbols, self.window) & ~interval_mask(
            starts, starts + counts, len(symbols.codes)
        )

    def _without(
        self, symbols: Symbols, is_repeat: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Remove the flagged windows and return the ``length``, ``removed`` and ``kept`` columns."""
        starts, ends = find_true_runs(is_repeat)
        rows = owners(symbols.offsets, starts)
        ends = ends + self.window - 1
        is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        lengths = np.diff(symbols.offsets)
        text_offsets = symbols.offsets[rows]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        n_kept = lengths - np.bincount(rows, ends - starts, len(lengths)).astype(
            np.int64
        )
        return {
            "length": lengths,
            "removed": pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(rows, minlength=len(lengths))), spans
            ),
            "kept": symbols.join(
                ~interval_mask(starts, ends, len(symbols.codes)), n_kept
            ),
        }


def window_start_mask(symbols: Symbols, window: int) -> np.ndarray:
    """Return a mask of the start positions where a full window fits within a single text."""
    return interval_mask(*_window_bounds(symbols, window), len(symbols.codes))


def _window_bounds(symbols: Symbols, window: int) -> tuple[np.ndarray, np.ndarray]:
    return symbols.offsets[:-1], np.maximum(
        symbols.offsets[1:] - window + 1, symbols.offsets[:-1]
    )


def _find_anchor_changes(
    hashes: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows where the anchor (minimizer) changes position, and the new anchors' hashes."""
    n_candidates = window - anchor_length + 1
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    prev_position = -1
    for start in range(0, len(hashes) - window + 1, _WINDOWS_PER_CHUNK):
        ngrams = hash_ngrams(
            hashes[start : start + _WINDOWS_PER_CHUNK + window - 1], anchor_length
        ).view(np.int64)
        # Pack the position into the low bits so that ties for the minimum hash resolve to the leftmost n-gram.
        minima = ngrams & ~0xFFFFFF | np.arange(len(ngrams))
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions = minima & 0xFFFFFF
        change_indices = np.flatnonzero(run_start_mask(positions))[
            int(start + positions[0] == prev_position) :
        ]
        changes.append(start + change_indices)
        anchors.append(ngrams[positions[change_indices]])
        prev_position = start + positions[-1]
    return np.concatenate(changes), np.concatenate(anchors)


def _locate_in_documents(
    batch: pa.RecordBatch, symbols: Symbols, positions: np.ndarray
) -> pa.RecordBatch:
    """Map each position in a batch of texts or excerpts to its document key and ``start`` offset in that document."""
    rows = owners(symbols.offsets, positions)
    starts = positions - symbols.offsets[rows]
    if "start" in batch.schema.names:
        starts += batch["start"].to_numpy()[rows]
    return with_columns(batch.select(KEY).take(rows), start=starts.astype(np.int32))
