"""Tests for water-filling allocation against hand-computed targets, and for sampling invariants."""

import random
from collections import Counter
from itertools import cycle

import pytest

from gradewright.frames import aggregate, create_local_dataframe
from gradewright.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
    compute_source_targets,
)
from gradewright.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, settings
from tests.llm.brute_force import spaced_words
from tests.llm.corpus import make_edge_case_documents, collect_as_multiset, corpus

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0.1, {"a": 20, "b": 10, None: 10}),
        # Redistributing the first source's excess pushes the second over its cap too.
        (1.0, {"a": 40, "b": 160, None: 200}),
        (3.0, {"a": 40, "b": 160, None: 400}),
    ],
)
def test_redistributes_excess_until_all_sources_are_within_caps(
    spark, budget, expected
):
    sizes = {"a": 20, "b": 80, None: 200, "unweighted": 100, "blank": 0}
    sizes_df = compute_document_sizes(
        corpus(
            spark,
            [(1, "word " * size, source) for source, size in sizes.items()],
            SCHEMA,
        )
    )
    weights_df = create_local_dataframe(
        spark,
        [("a", 2.0), ("b", 1.0), (None, 1.0), ("blank", 5.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    targets = dict(
        compute_source_targets(sizes_df, weights_df, budget, max_epochs=2)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(expected | {"unweighted": 0, "blank": 0})


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, at_scale):
    sources = ["", "Z", "a", *sorted(f"s{n}" for n in range(100)), "é", "￮", "🙂", None]
    sizes_df = compute_document_sizes(
        corpus(spark, [(1, "word", source) for source in sources * 2], SCHEMA)
    )
    assert dict(assign_cyclic_weights(sizes_df, (3, 1, 2)).collect()) == dict(
        zip(sources, cycle((3, 1, 2)))
    )


def test_plan_approximates_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "word " * rng.randint(1, 60), "hot" if n % 3 else f"s{n % 4}")
        for n in range(1500)
    ]
    sizes_df = compute_document_sizes(corpus(spark, rows, SCHEMA))
    weights_df = assign_cyclic_weights(sizes_df, (3, 1, 2))
    plan_df = plan_mix(sizes_df, weights_df, budget=1.2)
    summary_df = aggregate(
        plan_df,
        ["source"],
        miss="sum(copies * size) - max(target)",
        spread="max(copies) - min(copies)",
    )
    assert all(abs(row.miss) <= 30 and row.spread <= 1 for row in summary_df.collect())
    assert set(collect_as_multiset(plan_df.select("copies"))) == {(0,), (1,), (2,)}
    with settings(spark, {ROWS_PER_TASK_KEY: "4", BROADCAST_BYTES_KEY: "0"}):
        assert collect_as_multiset(
            plan_mix(
                compute_document_sizes(corpus(spark, rows[::-1], SCHEMA)),
                weights_df,
                budget=1.2,
            )
        ) == collect_as_multiset(plan_df)
    assert collect_as_multiset(
        plan_mix(sizes_df, weights_df, budget=1.2, seed=1)
    ) != collect_as_multiset(plan_df)


def test_edge_case_rows_are_sized_and_replicated_as_planned(spark):
    rows = [
        (doc_id, text, ("a", "b", None)[(doc_id or 0) % 3])
        for doc_id, text in make_edge_case_documents()
    ]
    docs_df = corpus(spark, rows, SCHEMA)
    sizes_df = compute_document_sizes(docs_df)
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (3, 1, 2)), budget=1.5)
    assert collect_as_multiset(plan_df.select("doc_id", "size")) == Counter(
        (doc_id, len(spaced_words(text))) for doc_id, text, _ in rows
    )
    mixed_rows = collect_as_multiset(apply_mix(docs_df, plan_df))
    assert set(mixed_rows) <= set(collect_as_multiset(docs_df))
    planned_counts = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    assert Counter(row[0] for row in mixed_rows.elements()) == planned_counts


def test_empty_corpus(spark):
    sizes_df = compute_document_sizes(corpus(spark, [], SCHEMA))
    assert plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (1,))).collect() == []
