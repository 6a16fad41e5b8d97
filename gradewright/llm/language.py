"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length 1 to 3, with word boundaries counted as characters. A
text is assigned the language whose profile has the smallest out-of-place distance to the text's own n-grams.
"""

import sys
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from gradewright.frames import aggregate
from gradewright.llm.arrays import concat_ranges, run_start_mask, split_text_batches
from gradewright.operators.ranking import top_per_key

UNDETERMINED = "und"

# Limits the size of the profiles, which every task holds in memory. More labels than this suggest the wrong column.
MAX_LANGUAGES = 1000

# An n-gram is encoded by bit-packing its code points into one integer.
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")
_LETTERS_PER_CHUNK = 1 << 18

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram ranks: ``grams[i]`` has rank ``ranks[i]`` in ``languages[owners[i]]``. Sorted by n-gram."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def nearest(self, ranked_ngrams: np.ndarray) -> tuple[str, float]:
        """Return the language nearest to the rank-ordered n-grams and its score, ``1 - distance / max_distance``.

        An n-gram missing from a profile incurs the maximum penalty of ``size``.
        """
        if not len(ranked_ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        starts = np.searchsorted(self.grams, ranked_ngrams)
        counts = np.searchsorted(self.grams, ranked_ngrams, side="right") - starts
        match_indices = concat_ranges(starts, counts)
        rank_distances = np.abs(
            self.ranks[match_indices] - np.repeat(np.arange(len(ranked_ngrams)), counts)
        )
        scores = np.bincount(
            self.owners[match_indices], self.size - rank_distances, len(self.languages)
        )
        return self.languages[scores.argmax()], scores.max() / (
            self.size * len(ranked_ngrams)
        )


def learn_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build profiles of the ``size`` most frequent n-grams per ``lang``, skipping rows with null ``lang`` or ``text``.

    Frequency ties are broken by n-gram length, then by code points. Duplicate rows are all counted.
    """
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, n long"
    )
    counts = aggregate(partial_counts, ["lang", "gram"], n="sum(n)")
    top = (
        top_per_key(counts, ["lang"], "n DESC, gram", size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
        .sort_by("gram")
    )
    languages, lang_ids = np.unique(top["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        tuple(languages),
        size,
        top["gram"].to_numpy(),
        lang_ids,
        top["place"].to_numpy() - 1,
    )


def detect_language(
    text: Column, profiles: LanguageProfiles, top_grams: int = 300
) -> Column:
    """Return a struct of the predicted ``lang`` and a 0-1 ``score``, using the ``top_grams`` most frequent n-grams.

    Ties between languages are broken by code point order. Returns ``und`` with a score of 0 if the text is null or has
    no letters, or if the profiles are empty.
    """
    max_ngrams = min(top_grams, profiles.size)

    @arrow_udf("lang string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        counter = _NgramCounter()
        predictions = []
        for value in texts:
            ngrams, counts = counter.count(value.as_py() or "")
            predictions.append(
                profiles.nearest(
                    ngrams[np.argsort(-counts, kind="stable")[:max_ngrams]]
                )
            )
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    return nearest_language(text.cast("string"))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows detected as one of ``languages`` (default: all profiled ones) with a score of at least ``min_score``.

    If the profiles are empty, detection is not possible and only texts without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(col("text").cast("string").rlike(r"\p{L}"))
    prediction = detect_language(col("text"), profiles)
    allowed_languages = profiles.languages if languages is None else languages
    return docs.filter(
        prediction["lang"].isin(*allowed_languages) & (prediction["score"] >= min_score)
    )


class _NgramCounter:
    """Character n-gram counter that caches the letter check and lowercase mapping for each code point."""

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def count(self, text: str) -> NgramCounts:
        """Return the text's distinct n-grams in ascending order, with their counts."""
        letters = self._letters(text)
        partial_counts = []
        for start in range(0, len(letters) - 1, _LETTERS_PER_CHUNK):
            chunk = letters[start : start + _LETTERS_PER_CHUNK + 2].astype(np.int64)
            first = chunk[:-2]
            second = chunk[1:-1]
            third = chunk[2:]
            bigrams = first << _CODE_POINT_BITS | second
            ngrams = [
                first[first != _WORD_BOUNDARY],
                bigrams,
                (bigrams << _CODE_POINT_BITS | third)[second != _WORD_BOUNDARY],
            ]
            partial_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
        return (
            partial_counts[0]
            if len(partial_counts) == 1
            else _merge_counts(partial_counts)
        )

    def _letters(self, text: str) -> np.ndarray:
        """Return lowercase code points with one boundary marker before each word and two at the end."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        folded = self._folded[code_points]
        if not folded.all():
            for code_point in np.unique(code_points[folded == 0]).tolist():
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0])
                    if chr(code_point).isalpha()
                    else _WORD_BOUNDARY
                )
            folded = self._folded[code_points]
        return np.append(
            folded[(folded != _WORD_BOUNDARY) | run_start_mask(folded)],
            np.uint32(_WORD_BOUNDARY),
        )


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per batch and language. Concatenating texts is safe because no n-gram spans two words."""
    counter = _NgramCounter()
    for batch in split_text_batches(batches):
        texts_by_language = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language[lang].append(text)
        for lang, texts in texts_by_language.items():
            ngrams, counts = counter.count(" ".join(texts))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )
