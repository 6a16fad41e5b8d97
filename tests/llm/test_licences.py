"""Tests for licence scanning on synthetic documents, with exact phrase matches checked against brute force."""

import math
from collections import Counter

import pytest

from gradewright.llm.licence_notices import TEMPLATES
from gradewright.llm.licences import Template, scan_licences
from tests.llm.brute_force import find_licence_phrases, terms
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_as_multiset,
    corpus,
    generate_text,
)


def test_detects_each_template_at_its_offset_and_in_combined_document(spark):
    rows = [
        (n, f"{generate_text(n, n)}\n{notice.upper()} {generate_text(n, n % 2)}")
        for n, (_, notice) in enumerate(TEMPLATES)
    ]
    combined_row = (
        -1,
        f" {generate_text(0, 50)} ".join(notice for _, notice in TEMPLATES),
    )
    notices_by_doc = dict(
        collect_as_multiset(
            scan_licences(corpus(spark, [*rows, combined_row])).select(
                "doc_id", "notices"
            )
        ).keys()
    )
    assert all(
        (label, n, 1.0) in notices_by_doc[n] for n, (label, _) in enumerate(TEMPLATES)
    )
    assert {notice[0] for notice in notices_by_doc[-1]} == {
        label for label, _ in TEMPLATES
    }


def test_requires_key_phrases_and_scores_other_words_by_rarity_and_position(spark):
    texts = {
        "whole": "shared under the tidy toy licence without any warranty",
        "inserted": "shared here under the tidy toy licence and so without any warranty",
        "moved": "shared under the tidy toy licence without any a b c d e f warranty",
        "broken": "shared under the tidy old toy licence without any warranty",
        "bare": "tidy toy licence",
    }
    docs_df = corpus(spark, enumerate(texts.values()))
    scanned_df = scan_licences(
        docs_df,
        [("toy", "Shared under the [Tidy Toy Licence], without any warranty")],
        phrases={},
    )
    scores = {
        name: [notice.score for notice in row.notices]
        for name, row in zip(texts, sorted(scanned_df.collect()))
    }
    common_weight = math.log(7 / 6)
    rare_weight = math.log(7 / 5)
    missing_word_score = pytest.approx(
        1 - rare_weight / (3 * common_weight + 6 * rare_weight)
    )
    assert scores == {
        "whole": [1],
        "inserted": [1],
        "moved": [missing_word_score],
        "broken": [],
        "bare": [],
    }


def test_phrase_matches_agree_with_brute_force_on_edge_cases(spark):
    licence_rows = [
        (50, "CC cc-BY; cc by\nGeneral_Public LICENSE cc"),
        (51, "all rights"),
        (None, "All rights reserved"),
    ]
    rows = (
        make_edge_case_documents()
        + licence_rows * 2
        + [(52, "écc by all rights reservedé, the mit of a license")]
    )
    scanned_df = scan_licences(corpus(spark, rows))
    expected = Counter(
        (doc_id, len(terms(text)), find_licence_phrases(text)) for doc_id, text in rows
    )
    assert (
        collect_as_multiset(scanned_df.select("doc_id", "n_words", "phrases"))
        == expected
    )
    assert collect_as_multiset(
        scanned_df.selectExpr("doc_id", "explode(notices.label)")
    ) == {(None, "reserved"): 2}


def test_empty_corpus(spark):
    assert scan_licences(corpus(spark, [])).collect() == []


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        Template.parse("toy", "Tidy Toy Licence")
