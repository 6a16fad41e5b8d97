"""Tests that closed syncmer fingerprints satisfy their definition and guarantees."""

import base64
import json
from itertools import pairwise

import pytest

from gradewright.frames import create_local_dataframe
from gradewright.llm.syncmers import (
    K,
    S,
    format_fingerprint,
    compare_texts,
    fingerprint,
    fingerprint_documents,
    likeness,
    find_shared_passages,
)
from tests.llm.brute_force import spaced_words, sliding_windows
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_as_multiset,
    corpus,
    map_results_to_rows,
    generate_text,
)


def compute_hashes(spark, values: set[bytes]) -> dict[bytes, int]:
    arrow_table = (
        create_local_dataframe(spark, zip(values), "value binary")
        .selectExpr("value", "hash(value)")
        .toArrow()
    )
    return dict(zip(*(column.to_pylist() for column in arrow_table.columns)))


def fingerprint_pairs(spark, pairs):
    pairs_df = create_local_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "pair_id long, a string, b string",
    )
    return pairs_df.selectExpr(
        "pair_id", f"{fingerprint('a')} AS left", f"{fingerprint('b')} AS right"
    )


@pytest.mark.parametrize(("k", "s"), [(K, S), (8, 2), (4, 3), (6, 4), (12, 5)])
def test_anchors_are_kmers_whose_minimum_smer_is_first_or_last(spark, k, s):
    rows = (
        make_edge_case_documents()
        + [(n, generate_text(n, n)) for n in range(1, 20)]
        + [(n, generate_text(n, 20)[:n]) for n in range(60)]
    )
    texts = {
        (doc_id, text or ""): " ".join(spaced_words(text)).encode()
        for doc_id, text in rows
    }
    smer_hashes = compute_hashes(
        spark, {smer for data in texts.values() for smer in sliding_windows(data, s)}
    )
    anchors_by_doc = {}
    for doc_key, data in texts.items():
        hash_windows = sliding_windows(
            [smer_hashes[smer] for smer in sliding_windows(data, s)], k - s + 1
        )
        starts = [
            start
            for start, hashes in enumerate(hash_windows)
            if min(hashes) in (hashes[0], hashes[-1])
        ]
        assert all(
            next_start - prev_start <= k - s
            for prev_start, next_start in pairwise([-1, *starts, len(hash_windows)])
        )
        anchors_by_doc[doc_key] = [
            (start, data[start : start + k]) for start in starts
        ] or [(0, data)] * bool(data)
    kmer_hashes = compute_hashes(
        spark, {kmer for anchors in anchors_by_doc.values() for _, kmer in anchors}
    )
    expected = {
        doc_key: (tuple((start, kmer_hashes[kmer]) for start, kmer in anchors),)
        for doc_key, anchors in anchors_by_doc.items()
    }
    assert collect_as_multiset(
        fingerprint_documents(corpus(spark, rows), k, s)
    ) == map_results_to_rows(rows, expected)
    assert len(set(kmer_hashes.values())) == len(kmer_hashes)
    assert fingerprint_documents(corpus(spark, []), k, s).collect() == []


def test_texts_with_few_words_remain_similar_after_edit(spark):
    # The base64 text, the JSON and their corrupted copies are synthetic.
    encoded = base64.b64encode(generate_text(1, 400).encode()).decode()
    minified = json.dumps(
        dict(enumerate(generate_text(2, 400).split())), separators=(",", ":")
    )
    pairs = [(text, f"{text[:1000]}#{text[1001:]}") for text in (encoded, minified)]
    shared_prefix = "Internationally distinguished mathematicians congratulated"
    pairs += [
        (
            f"{shared_prefix} all of the young prize winners",
            f"{shared_prefix} one another",
        )
    ]
    fingerprints_df = fingerprint_pairs(spark, pairs).orderBy("pair_id")
    *unspaced_scores, short_text_score = (
        row[0]
        for row in fingerprints_df.selectExpr(likeness("left", "right")).collect()
    )
    assert (
        all(0.95 < score <= 1 for score in unspaced_scores) and 0 < short_text_score < 1
    )


def test_fingerprint_normalises_whitespace(spark):
    text = generate_text(1, 100)
    pairs = [
        (text, whitespace + text.replace(" ", whitespace) + whitespace)
        for whitespace in (" ", "\n", "  ", " \r\n\t")
    ]
    assert all(
        row.left == row.right for row in fingerprint_pairs(spark, pairs).collect()
    )


def test_similarity_reflects_overlap_regardless_of_position(spark):
    a, b, c = (generate_text(seed, 400) for seed in range(3))
    pairs = [
        (a, a),
        (None, ""),
        ("short", "short"),
        (a, b),
        (a, ""),
        ("short", "other"),
    ]
    pairs += [(a + b, c + a), (a + b, b + a)]
    fingerprints_df = fingerprint_pairs(spark, pairs).orderBy("pair_id")
    rows = fingerprints_df.selectExpr(
        likeness("left", "right"),
        f"{format_fingerprint('left')} = {format_fingerprint('right')}",
    ).collect()
    *exact_scores, half_overlap_score, swapped_score = (row[0] for row in rows)
    assert (
        exact_scores == [1, 1, 1, 0, 0, 0]
        and 0.4 < half_overlap_score < 0.6
        and 0.95 < swapped_score < 1
    )
    assert [row[1] for row in rows] == [True] * 3 + [False] * 5


def test_shared_passages_are_located_in_both_texts(spark):
    first, second, *fillers = (generate_text(seed, 100) for seed in range(5))
    pairs = [
        (f"{first} {fillers[0]} {second}", f"{second} {fillers[1]} and {first}"),
        (first, fillers[2]),
    ]
    passages = sorted(find_shared_passages(fingerprint_pairs(spark, pairs)).collect())
    left, right = (text.encode() for text in pairs[0])
    for row, passage in zip(passages, (first.encode(), second.encode()), strict=True):
        start = left.index(passage)
        assert (row.pair_id, row.right_start - row.left_start) == (
            0,
            right.index(passage) - start,
        )
        assert (
            0 <= row.left_start - start < K - S
            and 0 <= start + len(passage) - row.left_start - row.n_bytes < K - S
        )


def test_compare_texts_scores_each_column_and_preserves_input_rows(spark):
    text = generate_text(1, 400)
    schema = "doc_id long, text string, anchors string, `first draft` string"
    rows = [
        (1, text, text, generate_text(2, 400)),
        (2, text, f"{generate_text(1, 200)} {generate_text(3, 200)}", None),
        (None, None, "", text),
    ]
    docs_df = corpus(spark, [*rows, rows[0]], schema)
    comparison_df = compare_texts(docs_df, ["anchors", "first draft"])
    assert collect_as_multiset(comparison_df.select("row.*")) == collect_as_multiset(
        docs_df
    )
    assert collect_as_multiset(
        comparison_df.select("row.doc_id", "anchors")
    ) == collect_as_multiset(fingerprint_documents(docs_df))
    similarities = {
        result.row.doc_id: [other.likeness for other in result.others]
        for result in comparison_df.collect()
    }
    assert similarities[1] == similarities[None] == [1, 0]
    assert 0.35 < similarities[2][0] < 0.65 and similarities[2][1] == 0
    assert compare_texts(corpus(spark, [], schema), ["anchors"]).collect() == []


def test_precomputed_fingerprints_give_same_result_without_rescanning_text(spark):
    rows = [
        (1, generate_text(1, 400), generate_text(1, 200), generate_text(2, 50)),
        (2, None, "", "short"),
        (3, "a" * 99, "a" * 70, None),
    ]
    docs_df = corpus(
        spark, rows, "doc_id long, text string, draft string, source string"
    )
    fingerprints_df = docs_df.selectExpr(
        "*",
        f"{fingerprint('text')} AS anchors",
        f"{fingerprint('draft')} AS `of draft`",
    )
    empty_text_df = fingerprints_df.selectExpr(
        "* EXCEPT (text, draft)", "'' AS text", "'' AS draft"
    )
    comparison_df = compare_texts(
        empty_text_df,
        ["draft", "source"],
        known={"text": "anchors", "draft": "of draft"},
    )
    assert (
        comparison_df.drop("row").collect()
        == compare_texts(docs_df, ["draft", "source"]).drop("row").collect()
    )
