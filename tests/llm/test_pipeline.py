"""End-to-end pipeline tests: every stage is applied and clean documents are retained."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from gradewright.frames import create_local_dataframe
from tests.helpers import get_file_mtimes
from tests.llm.corpus import (
    collect_as_multiset,
    corpus,
    apply_random_edits,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def run_pipeline_and_read_stages(spark, tmp_path, rows):
    corpus(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = create_local_dataframe(
        spark, [(1, generate_text(900, 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    return [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 100), "xa", f"s{n % 3}") for n in range(30)]
    clean += [
        (None, generate_text(40, 80), None, None),
        (3, generate_text(41, 80), "xa", "s0"),
        (42, generate_text(42, 30_000), "xa", "s0"),
    ]
    contaminated = [
        (50, f"{generate_text(50, 60)} {generate_text(900, 12)}", "xa", "s1")
    ]
    duplicates = [
        (60, generate_text(1, 100), "xa", "s2"),
        (61, apply_random_edits(generate_text(2, 100), 0, 1), "xa", "s2"),
        clean[4],
    ]
    unknown_language = [
        (70, None, "xa", "s0"),
        (71, "", None, None),
        (72, "12 34", "xa", "s0"),
        (73, "καλημέρα", None, "s0"),
    ]
    *filtered_dfs, mixed_df, tokens_df = run_pipeline_and_read_stages(
        spark, tmp_path, clean + contaminated + duplicates + unknown_language
    )
    for stage_df, expected in zip(
        filtered_dfs,
        (clean + contaminated + duplicates, clean + contaminated, clean),
        strict=True,
    ):
        assert collect_as_multiset(stage_df) == collect_as_multiset(
            corpus(spark, expected, SCHEMA)
        )
    assert all(
        stage_df.dtypes == corpus(spark, [], SCHEMA).dtypes
        for stage_df in (*filtered_dfs, mixed_df)
    )
    assert (
        set(collect_as_multiset(mixed_df)) <= set(collect_as_multiset(filtered_dfs[-1]))
        and max(collect_as_multiset(mixed_df).values()) == 2
    )
    token_rows = tokens_df.orderBy("start").collect()
    assert Counter(row.doc_id for row in token_rows) == Counter(
        row.doc_id for row in mixed_df.collect()
    )
    assert [row.start for row in token_rows] == list(
        accumulate((row.n_tokens for row in token_rows[:-1]), initial=0)
    )


def test_empty_corpus_runs_all_stages_and_rerun_skips_them(spark, tmp_path):
    assert [
        stage_df.count()
        for stage_df in run_pipeline_and_read_stages(spark, tmp_path, [])
    ] == [0] * 5
    original_mtimes = get_file_mtimes(tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()
    assert get_file_mtimes(tmp_path) == original_mtimes


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_reader_batch_size_stays_small_after_stage_returns(spark, tmp_path, name):
    session = spark.newSession()
    rows = [(n, generate_text(n, 30), "xa", "s0") for n in range(256)]
    corpus(session, rows, SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = create_local_dataframe(
        session, [(1, generate_text(900, 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs_df = session.read.parquet(str(tmp_path / "documents.parquet"))
    result_df = dict(corpus_pipeline.STAGES)[name](session, docs_df, str(tmp_path))
    assert {row.doc_id for row in result_df.collect()} == {
        row.doc_id for row in docs_df.collect()
    }
    scan = docs_df._jdf.queryExecution().executedPlan().child()
    assert len(rows) / scan.metrics().apply("numInputBatches").value() <= 64


def test_run_respects_session_config_and_leaves_it_unchanged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "8")
    original_conf = session.conf.getAll
    (filtered_df,) = run_pipeline_and_read_stages(
        session, tmp_path, [(1, generate_text(1, 100), "xa", "s0")]
    )
    assert filtered_df.count() == 1 and session.conf.getAll == original_conf
    corpus_pipeline.keep_known_languages(session, filtered_df, str(tmp_path))
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "8"
