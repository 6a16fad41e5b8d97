"""Tests for the corpus queries on the small dataset against brute-force references."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gradewright.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import collect_as_multiset, map_results_to_rows


@pytest.fixture(scope="module")
def documents(small_dir) -> list[dict]:
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def rows(documents) -> list[tuple]:
    return [(document["doc_id"], document["text"]) for document in documents]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def total_length(spans: tuple) -> int:
    return sum(end - start for start, end in spans)


def test_language_detection_accuracy_on_held_out_documents(spark, small_dir, documents):
    predictions = sorted(queries.detect_document_languages(spark, small_dir).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in documents
    ]
    held_out_pairs = [
        (row.lang_pred, doc["lang"])
        for row, doc in zip(predictions, documents)
        if row.held_out and doc["text"]
    ]
    assert (
        np.mean(
            [predicted_lang == lang for predicted_lang, lang in held_out_pairs if lang]
        )
        > 0.97
    )


def test_detect_personal_data(spark, small_dir, rows):
    for actual, (_, text) in zip(
        sorted(queries.detect_personal_data(spark, small_dir).collect()),
        rows,
        strict=True,
    ):
        spans = brute_force.find_identifier_spans(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        assert actual[1:6] == (
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
            sha256(formatted_spans),
        )
        assert (
            actual.spans.startswith(formatted_spans)
            and actual.spans.count("term:") == actual.n_term
        )


def test_measure_benchmark_overlap(spark, small_dir, rows):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    ]
    for actual, (_, text) in zip(
        sorted(queries.measure_benchmark_overlap(spark, small_dir).collect()),
        rows,
        strict=True,
    ):
        matches = brute_force.find_phrase_matches(text, items)
        matched_positions = {
            position
            for _, first, last, _ in matches
            for position in range(first, last + 1)
        }
        item_ids = sorted({item_id for item_id, *_ in matches})
        assert actual[1:6] == (
            len(brute_force.terms(text)),
            len(matched_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(matched_positions),
        )


def test_export_tokens(spark, small_dir, rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    offset = 0
    for actual, (doc_id, text) in zip(
        sorted(queries.export_tokens(spark, small_dir).collect()), rows, strict=True
    ):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        assert actual == (doc_id, offset, len(token_ids), zlib.crc32(token_ids))
        offset += len(token_ids)


def test_count_repeated_bytes(spark, small_dir, rows):
    deduplicated = brute_force.without_repeated_bytes(rows).items()
    expected = {
        key: (n, total_length(spans), len(spans), sha256(retained))
        for key, (n, spans, retained) in deduplicated
    }
    assert collect_as_multiset(
        queries.count_repeated_bytes(spark, small_dir)
    ) == map_results_to_rows(rows, expected)


def test_count_repeated_words(spark, small_dir, rows):
    deduplicated = brute_force.without_repeated_words(rows).items()
    expected = {
        key: (n, total_length(spans), sha256(retained))
        for key, (n, spans, retained) in deduplicated
    }
    assert collect_as_multiset(
        queries.count_repeated_words(spark, small_dir)
    ) == map_results_to_rows(rows, expected)


def test_find_near_duplicates(spark, small_dir, rows):
    assert collect_as_multiset(
        queries.find_near_duplicates(spark, small_dir)
    ) == map_results_to_rows(rows, brute_force.near_duplicate_classes(rows))


def test_report_source_mix(spark, small_dir, documents):
    source_sizes, sampled_sizes = Counter(), Counter()
    for document in documents:
        source_sizes[document["source"]] += len(
            brute_force.spaced_words(document["text"])
        )
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((3, 1, 2)),
        )
    )
    targets, budget = {}, 1.5 * source_sizes.total()
    for source in sorted(
        source_sizes, key=lambda source: source_sizes[source] / weights[source]
    ):
        targets[source] = min(
            2 * source_sizes[source],
            budget / sum(weights.values()) * weights.pop(source),
        )
        budget -= targets[source]
    mix_rows = queries.report_source_mix(spark, small_dir).collect()
    for row in mix_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in mix_rows if row.source == source) / 2
        )


def test_label_licences(spark, small_dir, rows):
    for actual, (_, text) in zip(
        sorted(queries.label_licences(spark, small_dir).collect()), rows, strict=True
    ):
        label_by_position = dict(brute_force.find_licence_phrases(text))
        position_bounds = (
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        )
        labels = set(label_by_position.values())
        assert actual[1:6] == (
            len(brute_force.terms(text)),
            len(label_by_position),
            *position_bounds,
            ",".join(sorted(labels)),
        )
        assert labels <= set(actual.labels.split(",")) and 0 <= actual.score <= 1
        assert ("mit" in actual.labels.split(",")) == (
            "mit license" in " ".join(brute_force.terms(text))
        )
