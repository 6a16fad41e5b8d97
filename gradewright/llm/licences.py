"""Licence scanning using a positional index of rare tokens, implemented entirely in SQL expressions.

The IDF of each template word is computed from the corpus. Each template is indexed by the rarest word in its key
phrases. Every match must contain this anchor word, so looking up only the anchors in a document loses no matches.
Each index hit determines a candidate start position for the template. The template's postings are then intersected
with the document's words by offset from that position, and the key phrases are verified by exact match.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gradewright.frames import aggregate, collect_summary, create_local_dataframe
from gradewright.functions.sql import all_of, array_of, literal
from gradewright.llm.documents import KEY, select_keyed_text, workspace
from gradewright.llm.licence_notices import PHRASES, TEMPLATES
from gradewright.llm.symbols import extract_terms, extract_terms_sql
from gradewright.sources.scratch import stage

_INDEX_SCHEMA = (
    "word string, offset int, label string, postings array<struct<word: string, offset: int, share: double>>, "
    "key_phrases array<struct<phrase: string, offset: int, n_words: int>>"
)


@dataclass(frozen=True)
class Template:
    """A tokenized licence notice and the spans of its key phrases."""

    label: str
    words: list[str]
    key_phrases: list[range]

    @classmethod
    def parse(cls, label: str, notice: str) -> "Template":
        words, key_phrases = [], []
        for i, part in enumerate(re.split(r"[\[\]]", notice)):
            start = len(words)
            words += extract_terms(part)
            if i % 2 and len(words) > start:
                key_phrases.append(range(start, len(words)))
        if not key_phrases:
            raise ValueError(f"the notice for {label} marks no key phrase")
        return cls(label, words, key_phrases)

    def index_row(self, idf: Mapping[str, float]) -> tuple:
        weights = [idf[word] for word in self.words]
        anchor_offset = max(
            (offset for span in self.key_phrases for offset in span),
            key=weights.__getitem__,
        )
        postings = [
            (word, offset, weights[offset] / sum(weights))
            for offset, word in enumerate(self.words)
        ]
        phrases = [
            (" ".join(self.words[span.start : span.stop]), span.start, len(span))
            for span in self.key_phrases
        ]
        return self.words[anchor_offset], anchor_offset, self.label, postings, phrases


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    slop: int = 3,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and the licence ``phrases`` and ``notices`` found in its text.

    Text is tokenized as in ``extract_terms``, with 0-based positions. ``phrases`` holds the ``start`` and ``label`` of
    every exact phrase match. ``notices`` holds, per ``label``, the best template ``score`` and the first ``start`` with
    that score. The score is the IDF-weighted fraction of template words found within ``slop`` words of their expected
    position. A notice must reach ``min_score`` and contain all its key phrases. Null text has no words, and duplicate
    rows all count towards the IDF. See ``documents`` for ID edge cases.
    """
    parsed_templates = [Template.parse(label, notice) for label, notice in templates]
    vocabulary = sorted(
        {word for template in parsed_templates for word in template.words}
    )
    tokenized = select_keyed_text(docs).selectExpr(
        "doc_id", *KEY, f"{extract_terms_sql('text')} AS words"
    )
    with workspace(docs.sparkSession) as persist_result:
        summaries = stage(
            tokenized.selectExpr(
                "* EXCEPT (words)",
                "bigint(size(words)) AS n_words",
                f"{_phrase_positions(phrases)} AS phrases",
                f"array_intersect(words, {array_of(map(literal, vocabulary))}) AS licence_words",
            )
        )
        idf = _compute_idf(summaries, vocabulary)
        matches = _match_templates(tokenized, parsed_templates, idf, slop).filter(
            f"score >= {literal(float(min_score))}"
        )
        best_matches = aggregate(
            matches,
            [*KEY, "label"],
            start="min_by(start, struct(-score, start))",
            score="max(score)",
        )
        notices = stage(
            aggregate(
                best_matches,
                KEY,
                notices="sort_array(collect_list(struct(label, start, score)))",
            )
        )
        results = summaries.join(notices.hint("merge"), KEY, "left")
        return persist_result(
            results.selectExpr(
                "doc_id", "n_words", "phrases", "coalesce(notices, array()) AS notices"
            )
        )


def _phrase_positions(phrases: Mapping[str, str]) -> str:
    """Build SQL for the ``start`` and ``label`` of every phrase match in ``words``, ordered by start."""
    first_terms = ["NULL"]
    match_exprs = ["cast(NULL AS struct<start: int, label: string>)"]
    for phrase, label in phrases.items():
        terms = list(map(literal, extract_terms(phrase)))
        is_match = all_of(
            f"get(words, at + {offset}) = {term}" for offset, term in enumerate(terms)
        )
        first_terms.append(terms[0])
        match_exprs.append(
            f"IF({is_match}, struct(at AS start, {literal(label)} AS label), NULL)"
        )
    return f"array_compact(flatten(transform({_word_positions(first_terms)}, at -> {array_of(match_exprs)})))"


def _word_positions(literals: Sequence[str]) -> str:
    return f"array_compact(transform(words, (word, place) -> IF(word IN ({', '.join(literals)}), place, NULL)))"


def _compute_idf(summaries: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the IDF of each licence word, smoothed to stay positive even if the word is in every document."""
    licence_words = summaries.selectExpr("explode(licence_words) AS word")
    doc_freqs = dict(collect_summary(aggregate(licence_words, ["word"], n="count(*)")))
    n_docs = summaries.count()
    return {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _match_templates(
    tokenized: DataFrame,
    templates: Sequence[Template],
    idf: Mapping[str, float],
    slop: int,
) -> DataFrame:
    """Return the ``label``, ``start`` and ``score`` for every position where all of a template's key phrases match."""
    index_rows = [template.index_row(idf) for template in templates]
    anchor_words = sorted({literal(word) for word, *_ in index_rows})
    window_radius = max(len(template.words) for template in templates) + slop
    context_windows = (
        tokenized.selectExpr(
            *KEY, "words", f"{_word_positions(anchor_words)} AS places"
        )
        .selectExpr(*KEY, "words", "explode(places) AS place")
        .selectExpr(
            *KEY,
            "place",
            f"least(place, {window_radius}) AS centre",
            f"slice(words, greatest(place - {window_radius}, 0) + 1, {2 * window_radius + 1}) AS around",
        )
    )
    index = broadcast(
        create_local_dataframe(tokenized.sparkSession, index_rows, _INDEX_SCHEMA)
    )
    aligned = context_windows.join(index, expr("around[centre] = word")).selectExpr(
        "*", "centre - offset AS origin"
    )

    def build_slice_sql(offset: str, n_words: str) -> str:
        start = f"greatest(origin + {offset} - {slop}, 0)"
        end = f"origin + {offset} + {n_words} + {slop}"
        return f"slice(around, {start} + 1, greatest({end} - {start}, 0))"

    is_within_slop = (
        f"array_contains({build_slice_sql('posting.offset', '1')}, posting.word)"
    )
    score = f"aggregate(postings, 0D, (total, posting) -> total + IF({is_within_slop}, posting.share, 0))"
    nearby_text = f"concat(' ', array_join({build_slice_sql('key.offset', 'key.n_words')}, ' '), ' ')"
    verified = aligned.filter(
        f"forall(key_phrases, key -> contains({nearby_text}, concat(' ', key.phrase, ' ')))"
    )
    return verified.selectExpr(
        *KEY,
        "label",
        "greatest(place - offset, 0) AS start",
        f"round({score}, 9) AS score",
    )
