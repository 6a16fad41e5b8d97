"""Tests for phrase and proximity search against a brute-force reference."""

from collections import Counter

from pyspark import SparkContext, TaskContext

from gradewright.frames import create_local_dataframe
from gradewright.llm.phrase_index import (
    build_index,
    measure_contamination,
    decontaminate,
    search,
)
from gradewright.llm.symbols import Words
from gradewright.sources.tables import write_table
from tests.llm.brute_force import find_phrase_matches, terms
from tests.llm.corpus import (
    make_edge_case_documents,
    collect_as_multiset,
    corpus,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_persisted_index_finds_all_exact_and_proximity_matches_across_block_sizes(
    spark, tmp_path
):
    rows = [(n, generate_text(n, n % 40, "ab")) for n in range(80)]
    items = [(n, generate_text(500 + n, n, "ab")) for n in range(12)]
    index_df = write_table(build_index(corpus(spark, rows)), str(tmp_path / "index"))
    for slop, block_bytes in ((0, 1000), (2, 100)):
        matches_df = search(
            index_df,
            create_local_dataframe(spark, items, ITEMS_SCHEMA),
            window=3,
            slop=slop,
            block_bytes=block_bytes,
        )
        expected = {
            (doc_id, *match)
            for doc_id, text in rows
            for match in find_phrase_matches(text, items, 3, slop)
        }
        assert (
            set(
                collect_as_multiset(
                    matches_df.select(
                        "doc_id", "item_id", "first_word", "last_word", "gaps"
                    )
                )
            )
            == expected
        )
        assert max(match[-1] for match in expected) == slop


def test_tokenizes_items_on_executors_and_broadcasts_one_block_at_a_time(
    spark, tmp_path, monkeypatch
):
    items = [(n, generate_text(n, 10)) for n in range(8)]
    index_df = write_table(build_index(corpus(spark, items)), str(tmp_path / "index"))
    broadcasts = []
    original_broadcast = SparkContext.broadcast
    original_terms = Words.terms.__func__

    def tokenize_on_executor(cls, texts):
        assert TaskContext.get() is not None
        return original_terms(cls, texts)

    def all_broadcasts_released() -> bool:
        return not any(broadcast._jbroadcast.isValid() for broadcast in broadcasts)

    def track_broadcast(context, value):
        assert all_broadcasts_released()
        broadcasts.append(original_broadcast(context, value))
        return broadcasts[-1]

    monkeypatch.setattr(SparkContext, "broadcast", track_broadcast)
    monkeypatch.setattr(Words, "terms", classmethod(tokenize_on_executor))
    matches_df = search(
        index_df, create_local_dataframe(spark, items, ITEMS_SCHEMA), block_bytes=200
    )
    assert collect_as_multiset(matches_df.select("doc_id", "item_id")) == {
        (n, str(n)): 1 for n, _ in items
    }
    assert len(broadcasts) > 1 and all_broadcasts_released()


def test_block_without_terms_matches_nothing(spark):
    assert (
        search(
            build_index(corpus(spark, [(1, "a b")])),
            create_local_dataframe(spark, [(1, "...")], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_edge_case_documents_and_benchmark_items(spark):
    rows = make_edge_case_documents() + [
        (50, "The quick, very BROWN fox."),
        (51, "the quick"),
        (52, "brown fox"),
    ]
    items = [
        (1, generate_text(1, 30)),
        (1, generate_text(8, 12)),
        (10, generate_text(1, 10)),
        (9, "One!"),
        (None, "ha " * 20),
    ]
    items += [(2, "the quick brown fox"), (3, None), (4, "..."), (9, "One!")]

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        matches = find_phrase_matches(text, items, slop=2)
        matched_positions = {
            position
            for _, first, last, gaps in matches
            if not gaps
            for position in range(first, last + 1)
        }
        exact_item_ids = {item_id for item_id, *_, gaps in matches if not gaps}
        near_item_ids = {item_id for item_id, *_ in matches} - exact_item_ids
        return (
            doc_id,
            len(terms(text)),
            len(matched_positions),
            tuple(sorted(exact_item_ids)),
            tuple(sorted(near_item_ids)),
        )

    docs_df = corpus(spark, rows)
    benchmark_df = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    report = collect_as_multiset(
        measure_contamination(docs_df, benchmark_df).select(
            "doc_id", "n_words", "n_hit", "items", "near_items"
        )
    )
    assert (
        report == Counter(build_expected_row(*row) for row in rows)
        and (50, 5, 0, (), ("2",)) in report
    )
    assert collect_as_multiset(
        decontaminate(docs_df, benchmark_df)
    ) == collect_as_multiset(
        corpus(spark, [row for row in rows if not build_expected_row(*row)[2]])
    )


def test_empty_corpus_and_empty_benchmark(spark):
    assert (
        measure_contamination(
            corpus(spark, []), create_local_dataframe(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    report_df = measure_contamination(
        corpus(spark, [(1, "a b"), (2, None)]),
        create_local_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert collect_as_multiset(report_df.select("doc_id", "n_words", "n_hit")) == {
        (1, 2, 0): 1,
        (2, 0, 0): 1,
    }
