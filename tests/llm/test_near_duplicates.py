"""Tests for near-duplicate clustering and connected components against brute-force references."""

import random

import pyarrow as pa
import pytest

from gradewright.frames import create_local_dataframe
from gradewright.llm.arrays import hash_ngrams
from gradewright.llm.components import EDGE_SCHEMA, connected_components
from gradewright.llm.near_duplicates import ForestConfig, cluster_near_duplicates
from gradewright.llm.symbols import Words
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_as_multiset,
    corpus,
    apply_random_edits,
    map_results_to_rows,
    generate_text,
)


def assert_classes_match_brute_force(spark, rows, **options):
    clusters_df = cluster_near_duplicates(corpus(spark, rows), **options)
    actual = collect_as_multiset(
        clusters_df.select("doc_id", "n_shingles", "component_id", "kept")
    )
    assert actual == map_results_to_rows(rows, brute_force.near_duplicate_classes(rows))


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{number}" for number in range(start, end))


def test_clusters_edge_cases_chains_and_threshold_boundary_pairs(spark):
    chain = [
        make_numbered_words("chain", 10 * step, 10 * step + 100) for step in range(30)
    ]
    # A 104-word text has 100 shingles. Its 79-word prefix shares exactly 75, and its 78-word prefix only 74.
    pairs = [
        make_numbered_words(f"pair{n}", 0, end)
        for n in range(200)
        for end in (104, 79 - n % 2)
    ]
    assert_classes_match_brute_force(
        spark, make_edge_case_documents() + list(enumerate(chain + pairs, 100))
    )


def test_clusters_correctly_when_large_clusters_and_shared_passage_force_tree_splits(
    spark,
):
    original = generate_text(0, 150)
    passage = generate_text(1, 40)
    edited_copies = [apply_random_edits(original, n, n % 9) for n in range(400)]
    texts_with_passage = [
        f"{passage} {generate_text(1000 + n // 2, 50)} end{n}" for n in range(200)
    ]
    texts = edited_copies + texts_with_passage
    random.Random(0).shuffle(texts)
    assert_classes_match_brute_force(spark, list(enumerate(texts)), leaf_size=30)


def test_clusters_by_exact_shingles_despite_hash_collisions(spark):
    # Synthetic data: two bigrams found by searching for a hash collision.
    colliding = ["w2479636 w3286941", "w2140233 w2362532"]
    first_hash, _, second_hash = hash_ngrams(Words(pa.array(colliding)).hashes, 2)
    assert first_hash == second_hash
    same_shingle_texts = [
        "ha " * 5,
        "HA " * 9,
        "a b c d e a b c d",
        "b c d e a b c d e",
    ]
    assert_classes_match_brute_force(
        spark, list(enumerate(colliding + same_shingle_texts))
    )


def test_empty_corpus(spark):
    assert_classes_match_brute_force(spark, [])


def test_higher_recall_and_lower_thresholds_require_more_trees():
    def n_trees(threshold: float, recall: float) -> int:
        return ForestConfig(threshold, recall, leaf_size=500, seed=0).n_trees()

    assert (
        n_trees(1, 0.99)
        < n_trees(0.75, 0.9)
        < n_trees(0.75, 0.9999)
        < n_trees(0.5, 0.9999)
    )
    with pytest.raises(ValueError, match="out of reach"):
        ForestConfig(0.1, 0.9999, leaf_size=500, seed=0).first_tokens()


def test_finds_connected_components_across_tasks(spark, at_scale):
    path = random.Random(0).sample(range(100, 130), 30)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    expected = (
        dict.fromkeys(range(101, 130), 100)
        | dict.fromkeys([500, *range(201, 260)], 200)
        | {9: 8}
    )
    assert sorted(
        connected_components(
            create_local_dataframe(spark, edges, EDGE_SCHEMA)
        ).collect()
    ) == sorted(expected.items())
