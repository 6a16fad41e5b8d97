"""Tests for CSV I/O, the model store, keyed and versioned tables, and scratch storage."""

import math
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from gradewright.frames import collect_summary, create_local_dataframe
from gradewright.operators.scaling import Scale
from gradewright.operators.scoring import LinearModel
from gradewright.plans.changes import merge_record_changes, refresh_scaler_after_changes
from gradewright.sources.csv_files import read_csv, read_csv_columns, write_csv
from gradewright.sources.filesystem import check_replaceable
from gradewright.sources.models import ModelStore, collect_models, build_model_table
from gradewright.sources.reports import write_report
from gradewright.sources.scratch import scratch_scope, get_shared_folder, stage
from gradewright.sources.tables import write_table
from gradewright.sources.versions import KeyedTable, VersionedTable
from tests import school
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    sorted_rows,
    run_sql,
    get_reference_sql,
)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Generate random strings from characters that commonly break CSV parsing.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('"\\,\r\n\t \x00#a\ufeff\u00e9', k=rng.randrange(1, 7)))
        for _ in range(3000)
    ]
    df = create_local_dataframe(
        spark, zip(texts, reversed(texts)), "first string, last string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert sorted_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == sorted_rows(df)


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        2e23,
        -0.0,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    timestamps = [
        datetime(2024, 3, 31, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ] * 3
    df = create_local_dataframe(
        spark,
        zip(range(2**63 - 9, 2**63), numbers, timestamps),
        "id bigint, x double, at timestamp_ntz",
    )
    write_csv(df, str(tmp_path / "out"))
    assert repr(sorted_rows(read_csv(spark, str(tmp_path / "out"), df.schema))) == repr(
        sorted_rows(df)
    )


def test_csv_export_overwrites_previous_output_and_supports_schema_inference(
    spark, tmp_path
):
    path = str(tmp_path / "new" / "folder")
    write_csv(spark.range(100), path)
    df = create_local_dataframe(
        spark,
        [(1, 2**40, 0.5, "a"), (None, 1, 2.0, "7")],
        "a int, b bigint, c double, d string",
    )
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path), df)
    assert_same_rows(
        read_csv_columns(spark, path, {"c": "double", "a": "int"}), df.select("c", "a")
    )
    with pytest.raises(ValueError, match="grade"):
        read_csv_columns(spark, path, {"grade": "int"})


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "name", ["thesis.txt", "_notes", "a=b.txt", "run=1/thesis.txt"]
)
def test_detects_unrelated_file_among_many_part_files(spark, tmp_path, name):
    (tmp_path / "run=1").mkdir()
    for i in range(2000):
        (tmp_path / f"part-{i:05}.parquet").touch()
    check_replaceable(spark, str(tmp_path))
    (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match=Path(name).name):
        check_replaceable(spark, str(tmp_path))


def test_report_is_written_as_single_csv_file(spark, tmp_path):
    write_report(
        create_local_dataframe(spark, [(1, None), (2, 0.25)], "run int, rmse double"),
        str(tmp_path),
        "metrics",
    )
    assert (tmp_path / "reports/metrics.csv").read_bytes() == b"run,rmse\n1,\n2,0.25\n"


def test_collect_summary_rejects_large_result(spark):
    with pytest.raises(ValueError, match="short summary"):
        collect_summary(spark.range(10**12))


def test_saving_existing_run_overwrites_only_that_run(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    old_model = LinearModel({"b_z": 1.0, "a_z": 2.0}, 0.5)
    new_model = LinearModel({"c_z": 3.0}, 1.5)
    store.save(build_model_table(spark, {1: old_model, 2: old_model}))
    store.save(build_model_table(spark, {2: new_model}))
    loaded = collect_models(store.load())
    assert loaded == {1: old_model, 2: new_model} and loaded[1].features == [
        "b_z",
        "a_z",
    ]
    assert all("run=2" in file for file in store.load([2]).inputFiles())
    with pytest.raises(ValueError, match="run=3"):
        store.load([3])


def test_model_and_scaler_are_replaced_atomically(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    old_scaler = {"a": Scale(1.0, 2.0)}
    new_scaler = {"a": Scale(5.0, 6.0)}
    model = LinearModel({"a_z": 1.0}, 0.5)
    store.save(build_model_table(spark, {1: model, 2: model}, old_scaler))
    failing_df = build_model_table(spark, {1: model}, new_scaler).selectExpr(
        "*", "string(raise_error('stopped')) AS fault"
    )
    with pytest.raises(PySparkException):
        store.save(failing_df)
    store.save(build_model_table(spark, {2: model}, new_scaler))
    assert (store.load_model(1).scaler, store.load_model(2).scaler) == (
        old_scaler,
        new_scaler,
    )


def test_small_upserts_are_compacted_without_rewriting_large_layer(spark, tmp_path):
    def make_batch(keys: range, version: int):
        return spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
            "id", f"{version} AS value"
        )

    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.upsert(make_batch(range(100_000), 0))
    base_mtimes = get_file_mtimes(tmp_path)
    for version in range(1, 13):
        table.upsert(make_batch(range(version, version + 2), version))
    assert (
        base_mtimes.items() <= get_file_mtimes(tmp_path).items()
        and len(list(tmp_path.iterdir())) <= 5
    )
    assert sorted_rows(table.read("id < 15")) == [
        *((key, key) for key in range(13)),
        (13, 12),
        (14, 0),
    ]


def test_versioned_table_prunes_only_versions_written_by_same_instance(spark, tmp_path):
    for versions in (range(2), range(2, 6)):
        table = VersionedTable(spark, str(tmp_path), "id bigint")
        for version in versions:
            table.advance(spark.range(1), version)
    assert table.versions() == [0, 1, 4, 5]


def test_upserts_are_merged_and_replayed_versions_are_ignored(spark, tmp_path):
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    for version in range(6):
        rows = dict.fromkeys([None, version, version + 1], version)
        table.upsert(create_local_dataframe(spark, rows.items(), schema), version)
        table.upsert(create_local_dataframe(spark, [(0, -1)], schema), version)
        expected |= rows
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(tmp_path.iterdir())) <= 4


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.upsert(spark.range(4).selectExpr("id", "'old' AS value"))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(4).selectExpr(
                "id", "IF(id < 3, 'half', raise_error('stopped')) AS value"
            )
        )
    assert {row.value for row in table.read().collect()} == {"old"}
    table.upsert(spark.range(2).selectExpr("id", "'new' AS value"))
    assert sorted_rows(table.read()) == [(0, "new"), (1, "new"), (2, "old"), (3, "old")]


def test_merge_handles_out_of_order_changes_across_batches(
    spark, awkward_dir, tmp_path
):
    tables = school.make_edge_case_tables()
    for batch_id in range(3):
        batch_changes = {"record_changes": tables["record_changes"][batch_id::3]}
        batch_dir = school.write_tables(
            tmp_path / str(batch_id), tables | batch_changes
        )
        merged_df = merge_record_changes(spark, batch_dir, str(tmp_path / "out"))
    expected = run_sql(awkward_dir, get_reference_sql(merge_record_changes))
    assert_same_rows(merged_df, expected)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert_same_rows(
        merge_record_changes(spark, awkward_dir, str(tmp_path / "out")), expected
    )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_incremental_scaler_refresh_updates_only_affected_courses(
    spark, tmp_path, monkeypatch
):
    tables = school.make_edge_case_tables()
    changes = tables["record_changes"]
    data_dir = school.write_tables(tmp_path / "data", tables | {"record_changes": []})
    captured_upserts = []
    original_upsert = KeyedTable.upsert
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda table, rows: captured_upserts.append(rows.collect())
        or original_upsert(table, rows),
    )
    for batch in (changes[::2], changes[1::2], []):
        school.add_file(data_dir, "record_changes", batch)
        refreshed_df = refresh_scaler_after_changes(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_same_rows(
            refreshed_df,
            run_sql(data_dir, get_reference_sql(refresh_scaler_after_changes)),
        )
    changed_ids = {change["record_id"] for change in changes}
    affected_courses = {
        row.get("course_id")
        for row in [*tables["student_records"], *changes]
        if row["record_id"] in changed_ids
    }
    assert {
        row.course_id for rows in captured_upserts[1:] for row in rows
    } <= affected_courses
    assert {row.course_id for row in refreshed_df.collect()} - affected_courses


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = stage(spark.range(3))
    with scratch_scope():
        file = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert not file.exists() and outer_scope_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
