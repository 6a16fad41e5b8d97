"""Executor-side MinHash signatures and per-tile comparisons of word shingle sets.

Shingle hashes are only used to generate candidate pairs. Set sizes and matches are always computed from the words.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewright.llm.arrays import (
    build_binary_array,
    distinct,
    flatten_binary_array,
    hash_ngrams,
    assign_ngram_ids,
    counts_to_offsets,
    run_start_mask,
    split_text_batches,
    rebatch_by_key,
    with_columns,
)
from gradewright.llm.components import local_connected_components
from gradewright.llm.symbols import Words

# A sketch stores one byte of the MinHash value for each of SKETCH_BYTES permutations. The first N_TOKENS values
# are also stored at 32 bits for use as branching keys.
SKETCH_BYTES = 256
N_TOKENS = 63

SIGNATURE_SCHEMA = (
    "n_shingles long, words_digest binary, tokens array<int>, sketch binary"
)

_PRODUCTS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def sets(self, words: Words) -> Iterator[np.ndarray]:
        """Yield the distinct shingle IDs of each text. IDs are collision-free but only valid within this batch."""
        shingles = assign_ngram_ids(words.codes, self.shingle_words)
        short_text_ids: dict[bytes, int] = {}
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                yield distinct(shingles[start : end - self.shingle_words + 1])
            elif end > start:
                yield np.array(
                    [
                        short_text_ids.setdefault(
                            words.codes[start:end].tobytes(), -1 - len(short_text_ids)
                        )
                    ]
                )
            else:
                yield np.empty(0, np.int64)

    def hashes(self, words: Words) -> Iterator[np.ndarray]:
        """Yield the 64-bit shingle hashes of each text. Hashes are stable across batches."""
        shingles = hash_ngrams(words.hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                yield shingles[start : end - self.shingle_words + 1]
            else:
                yield hash_ngrams(words.hashes[start:end], end - start)

    def sign(
        self, seed: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with the ``SIGNATURE_SCHEMA`` columns."""
        multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=(SKETCH_BYTES, 1), dtype=np.uint32
            )
            | 1
        )
        for batch in split_text_batches(batches):
            words = Words(pc.ascii_lower(batch["text"]))
            normalized_texts = words.join(
                np.arange(len(words.codes)), np.diff(words.offsets)
            ).to_pylist()
            # Shingles are ranked by the low 32 bits, so the high 32 bits stay uniformly distributed for the minimum.
            tokens = np.stack(
                [
                    _compute_minhash(shingles, multipliers)
                    for shingles in self.hashes(words)
                ]
            ) >> np.uint64(32)
            rows = np.arange(len(batch) + 1)
            yield with_columns(
                batch.drop_columns("text"),
                n_shingles=np.fromiter(map(len, self.sets(words)), np.int64),
                words_digest=pa.array(
                    [hashlib.sha256(text).digest() for text in normalized_texts]
                ),
                tokens=pa.ListArray.from_arrays(
                    rows * N_TOKENS, tokens[:, :N_TOKENS].astype(np.int32).ravel()
                ),
                sketch=build_binary_array(
                    tokens.astype(np.uint8).ravel(), rows * SKETCH_BYTES
                ),
            )

    def screen(
        self, miss_rate: float, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare the sketches of all pairs in a ``tile`` that are not already in the same ``component``.

        Direct and transitive candidate matches get the same ``node``: the smallest ``vertex`` among them.
        ``miss_rate`` is the false negative rate at the threshold. The rate is much lower for more similar pairs.
        """
        p_match = float(self.threshold)
        min_matches = SKETCH_BYTES * p_match + NormalDist().inv_cdf(
            miss_rate
        ) * math.sqrt(SKETCH_BYTES * p_match * (1 - p_match))
        for batch in rebatch_by_key(batches, "tile", "sketch", 1024 * SKETCH_BYTES):
            tiles, vertices, components = (
                batch[name].to_numpy() for name in ("tile", "vertex", "component")
            )
            sketches = flatten_binary_array(batch["sketch"])[0].reshape(
                -1, SKETCH_BYTES
            )
            candidate_pairs = [np.empty((2, 0), np.int64)]
            for shift in count(1):
                is_same_tile = tiles[:-shift] == tiles[shift:]
                if not is_same_tile.any():
                    break
                left = np.flatnonzero(
                    is_same_tile & (components[:-shift] != components[shift:])
                )
                match_counts = np.bitwise_count(
                    (sketches[left] == sketches[left + shift]).view(np.uint64)
                )
                left = left[match_counts.sum(axis=1, dtype=np.int16) >= min_matches]
                candidate_pairs.append(np.stack([left, left + shift]))
            roots = local_connected_components(len(batch), *np.hstack(candidate_pairs))
            has_candidates = np.bincount(roots)[roots] > 1
            yield pa.record_batch({"node": vertices[roots], "vertex": vertices}).filter(
                has_candidates
            )

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare exact shingle sets per ``tile`` and link each ``vertex`` to its component's first (``other``)."""
        for batch in rebatch_by_key(batches, "tile", "text", 1 << 20):
            sets = list(self.sets(Words(pc.ascii_lower(batch["text"]))))
            bounds = pairwise(
                [*np.flatnonzero(run_start_mask(batch["tile"].to_numpy())), len(batch)]
            )
            vertices = batch["vertex"].to_numpy()
            roots = vertices[
                np.concatenate(
                    [
                        start + self._first_reachable(sets[start:end])
                        for start, end in bounds
                    ]
                )
            ]
            yield pa.record_batch({"vertex": vertices, "other": roots}).filter(
                vertices != roots
            )

    def _first_reachable(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return, for each set, the index of the first set in its connected component.

        Each set is only compared with unvisited sets, so a cluster of near-duplicates takes linear time.
        """
        sizes = np.fromiter(map(len, sets), np.int64)
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        members = np.split(codes, counts_to_offsets(sizes)[1:-1])
        roots = np.arange(len(sets))
        unvisited = np.arange(len(sets))
        stack = []
        while len(unvisited):
            if not stack:
                stack = [unvisited[0]]
                codes = codes[sizes[unvisited[0]] :]
                unvisited = unvisited[1:]
                continue
            current = stack.pop()
            is_member = np.zeros(len(shingles), bool)
            is_member[members[current]] = True
            n_intersection = np.add.reduceat(
                is_member[codes],
                counts_to_offsets(sizes[unvisited])[:-1],
                dtype=np.int64,
            )
            n_union = sizes[current] + sizes[unvisited] - n_intersection
            is_similar = (
                n_intersection * self.threshold.denominator
                >= n_union * self.threshold.numerator
            )
            if is_similar.any():
                roots[unvisited[is_similar]] = roots[current]
                stack += unvisited[is_similar].tolist()
                codes = codes[np.repeat(~is_similar, sizes[unvisited])]
                unvisited = unvisited[~is_similar]
        return roots


def _compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle under each permutation, where a permutation is multiplication by an odd number."""
    if not len(shingles):
        return np.zeros(len(multipliers), np.uint64)
    low_bits = shingles.astype(np.uint32)
    step = max(_PRODUCTS_PER_CHUNK // len(shingles), 1)
    min_indices = [
        (multipliers[i : i + step] * low_bits).argmin(axis=1)
        for i in range(0, len(multipliers), step)
    ]
    return shingles[np.concatenate(min_indices)]
