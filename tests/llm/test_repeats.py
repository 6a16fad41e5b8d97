"""Tests for byte-level and word-level substring deduplication against brute-force references."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewright.llm import repeated_bytes, repeated_words
from gradewright.llm.segments import window_start_mask
from gradewright.llm.symbols import Bytes, Words
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_as_multiset,
    corpus,
    apply_random_edits,
    map_results_to_rows,
    generate_text,
)

hypothesis_settings = settings(deadline=None, max_examples=200)

parametrize_dedup_operators = pytest.mark.parametrize(
    "remove, expected",
    [
        (repeated_bytes.remove_repeated_bytes, brute_force.without_repeated_bytes),
        (repeated_words.remove_repeated_words, brute_force.without_repeated_words),
    ],
    ids=["bytes", "words"],
)


@hypothesis_settings
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_suffix_array_and_bounded_lcp_match_brute_force(symbols, max_lcp):
    text = np.array([*symbols, 0], np.uint16)
    suffix_array = repeated_bytes.build_suffix_array(text)
    sorted_suffixes = sorted(text[start:].tolist() for start in range(len(text)))
    assert [text[start:].tolist() for start in suffix_array] == sorted_suffixes
    expected = [
        0,
        *(
            min(len(commonprefix(pair)), max_lcp)
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
    assert (
        repeated_bytes.compute_bounded_lcp(text[suffix_array - 1], max_lcp).tolist()
        == expected
    )


@hypothesis_settings
@given(
    st.lists(st.text("ab\x00", max_size=25), min_size=1, max_size=6),
    st.integers(2, 5),
    st.integers(1, 30),
)
def test_byte_and_word_indexes_mark_exactly_the_previously_seen_windows(
    texts, window_size, capacity
):
    windows = [
        window
        for text in texts
        for window in brute_force.sliding_windows(text, window_size)
    ]
    expected = [window in windows[:position] for position, window in enumerate(windows)]
    byte_symbols = Bytes(pa.array(texts))
    word_symbols = Words(pa.array([" ".join(text) for text in texts]))
    assert (
        repeated_bytes.mark_repeats(byte_symbols, window_size)[
            window_start_mask(byte_symbols, window_size)
        ].tolist()
        == expected
    )
    assert (
        repeated_words.mark_repeats(word_symbols, window_size, capacity)[
            window_start_mask(word_symbols, window_size)
        ].tolist()
        == expected
    )


def test_extends_frequent_prefixes_until_partitions_fit_capacity():
    text = np.random.default_rng(0).choice(4, 5000, p=[0.7, 0.2, 0.05, 0.05])
    partitions = list(
        repeated_words.partition_by_prefix(
            text, np.arange(4900), capacity=100, max_prefix=50
        )
    )
    assert sorted(np.concatenate([partition for partition, _ in partitions])) == list(
        range(4900)
    )
    assert (
        max(len(partition) for partition, _ in partitions) <= 100
        and len({prefix_length for _, prefix_length in partitions}) > 5
    )
    assert all(
        len({text[start : start + prefix_length].tobytes() for start in partition}) == 1
        for partition, prefix_length in partitions
    )


@parametrize_dedup_operators
def test_edge_case_documents(spark, remove, expected):
    rows = make_edge_case_documents()
    assert collect_as_multiset(remove(corpus(spark, rows))) == map_results_to_rows(
        rows, expected(rows)
    )


@parametrize_dedup_operators
def test_deduplication_is_exact_when_frequent_passage_is_split_across_groups(
    spark, at_scale, remove, expected
):
    passage = generate_text(0, 70)
    rows = [
        (
            n,
            f"{generate_text(n, 45)} {apply_random_edits(passage, n, n % 2)} {generate_text(1000 + n, 45)}",
        )
        for n in range(1, 120)
    ]
    assert collect_as_multiset(
        remove(corpus(spark, rows), group_bytes=1000)
    ) == map_results_to_rows(rows, expected(rows))


@parametrize_dedup_operators
def test_empty_corpus(spark, remove, expected):
    assert collect_as_multiset(remove(corpus(spark, []))) == expected([])


def test_ignores_repeats_below_min_length_or_spanning_document_boundaries(spark):
    text = generate_text(0, 100, "abcdefgh")
    rows = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, text[100:200]),
        (4, f"#{text[:99]}#"),
        (5, f"%{text[:100]}%"),
    ]
    removed_spans = collect_as_multiset(
        repeated_bytes.remove_repeated_bytes(corpus(spark, rows)).select(
            "doc_id", "removed"
        )
    )
    assert dict(removed_spans.keys()) == {1: (), 2: (), 3: (), 4: (), 5: ((1, 101),)}
