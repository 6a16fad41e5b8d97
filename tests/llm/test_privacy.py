"""Tests for detecting and redacting PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from gradewright.llm.identifiers import find_identifiers
from gradewright.llm.privacy import sanitise
from tests.llm.brute_force import find_identifier_spans
from tests.llm.corpus import make_edge_case_documents, collect_as_multiset, corpus

PII_FRAGMENTS = [
    *"a_@.-+ ()é1",
    "0",
    "255",
    "256",
    "1.2.",
    "b.c",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1 555 0100",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_identifier_spans_match_brute_force(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == find_identifier_spans(text)


def test_scans_long_alphanumeric_runs_in_linear_time():
    start_time = time.process_time()
    assert (
        find_identifiers(f"{'a' * 300_000} @ {'9' * 300_000}.1.1.1 +1{' ' * 300_000}")
        == []
    )
    assert time.process_time() - start_time < 5


def test_disclosing_terms_are_generalised_or_redacted(spark):
    background_rows = [
        (n, f"write to the market about number{chr(97 + n % 26)}")
        for n in range(100, 300)
    ]
    rows = [
        (1, "Write to Marwenna Quillfeather: mq@example.com"),
        (
            2,
            "🙂 MQ@example.com is Marwenna Quillfeather."
            + " the" * 20
            + " Quillfeather",
        ),
        (
            3,
            "Zebulon is at 10.0.0.1, card 4111-1111-1111-1111, phone +1 (202) 555-0100",
        ),
        (4, "call +1.22.133.144 now"),
    ]
    result = {
        row.doc_id: row
        for row in sanitise(corpus(spark, rows + background_rows)).collect()
    }
    assert result[1].sanitised == "Write to mar* [TERM]: [EMAIL]"
    assert [span[:3] for span in result[1].spans] == [
        ("email", 32, 46),
        ("term", 9, 17),
        ("term", 18, 30),
    ]
    # In this corpus the emoji, "is", "at", "card", "phone", "call" and "now" are as rare as the names.
    assert (
        result[2].sanitised
        == "[TERM] [EMAIL] [TERM] mar* [TERM]." + " the" * 20 + " [TERM]"
    )
    assert (
        result[3].sanitised
        == "[TERM] [TERM] [TERM] [IP], [TERM] [CARD], [TERM] [PHONE]"
    )
    assert result[4].sanitised == "[TERM] [PHONE] [TERM]"
    assert [span.kind for span in result[4].spans] == ["ip", "phone", "term", "term"]
    assert all(
        result[doc_id].sanitised == text and not result[doc_id].spans
        for doc_id, text in background_rows
    )


def test_masks_unique_names_near_unique_addresses_and_preserves_common_words(spark):
    background_rows = [(n, "the market is at the gate") for n in range(100, 300)]
    rows = [
        (1, "Zebulon is at 10.0.0.1"),
        (2, "Marwenna is at mq@example.com"),
        (3, "Quillfeather is at the gate"),
    ]
    result = {
        row.doc_id: row.sanitised
        for row in sanitise(corpus(spark, rows + background_rows)).collect()
    }
    assert result == dict(rows + background_rows) | {
        1: "[TERM] is at [IP]",
        2: "mar* is at [EMAIL]",
    }


def test_max_disclosure_is_a_fraction_of_entity_information_content(spark, at_scale):
    # The entity occurs in 2 of 128 rows (6 bits). A term in 4 rows discloses 5 bits, and a term in 8 rows discloses 4.
    texts = (
        ["four eight a@example.com"] * 2
        + ["four eight"] * 2
        + ["eight"] * 4
        + ["plain"] * 120
    )
    actual = collect_as_multiset(
        sanitise(corpus(spark, enumerate(texts)), max_disclosure=0.75).select(
            "sanitised"
        )
    )
    assert actual == {
        ("[TERM] eight [EMAIL]",): 2,
        ("four eight",): 2,
        ("eight",): 4,
        ("plain",): 120,
    }


def test_edge_case_documents(spark):
    rows = (
        make_edge_case_documents()
        + [(None, "a@example.com")] * 2
        + [(None, "b@example.com")]
    )
    expected = Counter(
        (doc_id, "[EMAIL]" if "@" in (text or "") else text or "")
        for doc_id, text in rows
    )
    assert (
        collect_as_multiset(sanitise(corpus(spark, rows)).select("doc_id", "sanitised"))
        == expected
    )


def test_empty_corpus(spark):
    assert sanitise(corpus(spark, [])).collect() == []
