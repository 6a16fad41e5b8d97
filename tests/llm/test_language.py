"""Tests for language identification against a reference rank-order classifier and on held-out texts."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from gradewright.llm.language import detect_language, filter_by_language, learn_profiles
from tests.llm.brute_force import sliding_windows
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_as_multiset,
    corpus,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "xa": "ka lo mi nu pe".split(),
    "xb": "sch ung ei ch lo".split(),
    "xc": "да не ли то ва".split(),
}
LABELLED_ROWS = [
    (n, generate_text(n, 80, syllables), lang)
    for n in range(20)
    for lang, syllables in SYLLABLES.items()
]


def get_top_ngrams(text: str, size: int) -> list[str]:
    words = [
        "".join(c.lower()[0] for c in run)
        for is_letter, run in groupby(text, str.isalpha)
        if is_letter
    ]
    counts = Counter(
        ngram
        for word in words
        for n in (1, 2, 3)
        for ngram in sliding_windows(f" {word} ", n)
        if ngram != " "
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def detect_language_reference(
    text: str | None, profiles: dict[str, list[str]], profile_size: int, top_k: int
) -> tuple[str, float]:
    if not (ngrams := get_top_ngrams(text or "", top_k)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else profile_size
                for rank, ngram in enumerate(ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (profile_size * len(ngrams))


def test_predictions_and_scores_match_out_of_place_distance_reference(spark):
    rows = (
        LABELLED_ROWS
        + [(doc_id, text, None) for doc_id, text in make_edge_case_documents()]
        + [(0, None, "xd"), (0, "1", "xd")]
    )
    docs_df = corpus(spark, rows, SCHEMA)
    predictions = docs_df.select(
        "text",
        detect_language(col("text"), learn_profiles(docs_df, size=60), top_grams=40),
    ).collect()
    profiles = {
        lang: get_top_ngrams(
            " ".join(row[1] for row in LABELLED_ROWS if row[2] == lang), 60
        )
        for lang in SYLLABLES
    }
    assert len(predictions) == len(rows)
    for text, prediction in predictions:
        assert tuple(prediction) == pytest.approx(
            detect_language_reference(text, profiles, 60, 40)
        )


def test_filter_keeps_held_out_texts_and_drops_unknown_scripts(spark):
    profiles = learn_profiles(corpus(spark, LABELLED_ROWS, SCHEMA))
    held_out = [
        (n, generate_text(n, 12, syllables), lang)
        for n in range(50, 70)
        for lang, syllables in SYLLABLES.items()
    ]
    docs_df = corpus(
        spark,
        held_out + [(1, "καλημέρα κόσμε", "xa"), (2, "12 + 30", "xa"), (3, None, None)],
        SCHEMA,
    )
    assert collect_as_multiset(
        filter_by_language(docs_df, profiles)
    ) == collect_as_multiset(corpus(spark, held_out, SCHEMA))
    assert collect_as_multiset(
        filter_by_language(docs_df, profiles, ["xb"]).select("lang")
    ) == {("xb",): 20}


def test_language_is_undetermined_without_profiles(spark):
    profiles = learn_profiles(corpus(spark, [], SCHEMA))
    docs_df = corpus(spark, [(1, "some words"), (2, "42"), (3, None)])
    assert collect_as_multiset(
        docs_df.select(detect_language(col("text"), profiles))
    ) == {(("und", 0.0),): 3}
    assert collect_as_multiset(
        filter_by_language(docs_df, profiles).select("doc_id")
    ) == {(1,): 1}
