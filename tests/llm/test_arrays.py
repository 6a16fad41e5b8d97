"""Tests for the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewright.llm.arrays import (
    interval_mask,
    hash_ngrams,
    assign_ngram_ids,
    rebatch_by_key,
)
from gradewright.llm.symbols import Words, extract_terms, extract_terms_sql
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_documents, corpus

hypothesis_settings = settings(deadline=None, max_examples=200)


@hypothesis_settings
@given(st.lists(st.text("aZ9 \t\n\x00-é İ🙂", max_size=12), min_size=1, max_size=6))
def test_batch_tokenization_matches_regex_reference(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    for words, tokenize in (
        (Words(sliced), brute_force.spaced_words),
        (Words.terms(sliced), brute_force.terms),
    ):
        joined = words.join(np.arange(len(words.codes)), np.diff(words.offsets))
        assert joined.to_pylist() == [
            " ".join(tokenize(text)).encode() for text in texts
        ]


def test_sql_term_extraction_matches_python(spark):
    rows = (
        corpus(spark, make_edge_case_documents())
        .selectExpr("text", extract_terms_sql("text"))
        .collect()
    )
    assert all(
        sql_terms == extract_terms(text) == brute_force.terms(text)
        for text, sql_terms in rows
        if text is not None
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)).map(sorted)))
def test_interval_mask_marks_union_of_intervals(intervals):
    starts, ends = np.array(intervals, np.int64).reshape(-1, 2).T
    assert interval_mask(starts, ends, 12).tolist() == [
        any(start <= i < end for start, end in intervals) for i in range(12)
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 1), max_size=40))
def test_ngram_hashes_match_iff_ngrams_are_equal(tokens):
    ngram_hash_pairs = {
        (ngram, ngram_hash)
        for length in range(1, 9)
        for ngram, ngram_hash in zip(
            brute_force.sliding_windows(tuple(tokens), length),
            hash_ngrams(np.array(tokens), length),
        )
    }
    assert (
        len(ngram_hash_pairs)
        == len({ngram for ngram, _ in ngram_hash_pairs})
        == len({ngram_hash for _, ngram_hash in ngram_hash_pairs})
    )


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 2**31 - 1]), max_size=40), st.integers(1, 8))
def test_ngram_ids_match_iff_ngrams_are_equal(codes, length):
    ngram_ids = assign_ngram_ids(np.array(codes, np.int32), length)
    ngram_id_pairs = set(
        zip(brute_force.sliding_windows(tuple(codes), length), ngram_ids, strict=True)
    )
    assert (
        len(ngram_id_pairs)
        == len({ngram for ngram, _ in ngram_id_pairs})
        == len(set(ngram_ids))
    )
    assert (ngram_ids >= 0).all()


@hypothesis_settings
@given(
    st.lists(st.integers(0, 9), min_size=1).map(sorted),
    st.integers(1, 7),
    st.integers(1, 9),
)
def test_rebatch_by_key_never_splits_drops_or_reorders_groups(keys, batch_rows, limit):
    batches = pa.table({"key": keys, "text": ["ab"] * len(keys)}).to_batches(batch_rows)
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", "text", limit)
    ]
    assert sum(keys_per_batch, []) == keys and sum(
        len(set(batch_keys)) for batch_keys in keys_per_batch
    ) == len(set(keys))
