"""Tests for streaming jobs with incremental input, restarts and micro-batch replays."""

import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import batched
from pathlib import Path

import numpy as np
import pytest

from gradewright.frames import create_local_dataframe
from gradewright.plans.forecasts_sql import SCORE_REQUEST_BATCH
from gradewright.plans.uploads_sql import INGEST_UPLOADS
from gradewright.session import BYTES_PER_BATCH_KEY, settings
from gradewright.streaming.forecasts import (
    stream_latest_forecasts,
    stream_score_requests,
)
from gradewright.streaming.models import stream_model_errors, stream_ridge_refresh
from gradewright.streaming.outliers import stream_adaptive_outliers
from gradewright.streaming.records import (
    stream_clean_records,
    stream_course_statistics,
    stream_daily_quality,
)
from gradewright.streaming.retraining import stream_drift_retraining
from gradewright.streaming.uploads import UploadStateStore, stream_ingest_uploads
from tests import school
from tests.helpers import assert_same_rows, run_sql, get_reference_sql


def delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch writes its output but before it commits to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (stream_score_requests, "score_requests"),
        (stream_latest_forecasts, "score_requests"),
        (stream_ingest_uploads, "upload_lines"),
        (stream_clean_records, "student_records"),
        (stream_daily_quality, "student_records"),
        (stream_course_statistics, "student_records"),
        (stream_model_errors, "student_records"),
        (stream_ridge_refresh, "student_records"),
    ],
)
def test_stream_matches_reference_sql_after_restart_and_replay(
    spark, tmp_path, stream, table
):
    rows = school.make_edge_case_tables()[table]
    data_dir = school.write_tables(tmp_path / "data", {table: rows[::2]}, files=2)
    with settings(spark, {BYTES_PER_BATCH_KEY: "1"}):
        assert_same_rows(
            stream(spark, data_dir, str(tmp_path / "out")),
            run_sql(data_dir, get_reference_sql(stream)),
        )
        delete_last_checkpoint_commit(tmp_path / "out")
        school.add_file(data_dir, table, rows[1::2])
        assert_same_rows(
            stream(spark, data_dir, str(tmp_path / "out")),
            run_sql(data_dir, get_reference_sql(stream)),
        )
    assert (tmp_path / "out/checkpoint/commits/2").exists()
    assert not spark.streams.active


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    rows = school.make_edge_case_tables()["student_records"]
    data_dir = school.write_tables(tmp_path, {"student_records": rows[::2]})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_daily_quality, spark, data_dir, interval="100 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        query.processAllAvailable()
        school.add_file(data_dir, "student_records", rows[1::2])
        while query.lastProgress.batchId < 1:
            query.processAllAvailable()
        query.processAllAvailable()
        query.stop()
    assert_same_rows(
        future.result(), run_sql(data_dir, get_reference_sql(stream_daily_quality))
    )


def test_lines_arriving_before_header_are_ingested_exactly_once(spark, tmp_path):
    lines = school.make_edge_case_tables()["upload_lines"]
    data_dir = str(tmp_path / "data")
    for remainder in (2, 1, 0):
        school.add_file(
            data_dir,
            "upload_lines",
            [line for line in lines if line["line_no"] % 3 == remainder],
        )
        stream_ingest_uploads(spark, data_dir, str(tmp_path / "out"))
    store = UploadStateStore(spark, str(tmp_path / "out"))
    accepted_sql = (
        f"SELECT * EXCLUDE (status) FROM ({INGEST_UPLOADS}) WHERE status = 'ok'"
    )
    quarantined_sql = f"""SELECT file_id, line_no, raw_line, status
        FROM ({INGEST_UPLOADS}) JOIN upload_lines USING (file_id, line_no) WHERE status != 'ok'"""
    assert_same_rows(store.accepted(), run_sql(data_dir, accepted_sql))
    assert_same_rows(store.quarantined(), run_sql(data_dir, quarantined_sql))


def test_upload_store_bounds_state_directories_and_does_not_reread_old_lines(
    spark, tmp_path
):
    store = UploadStateStore(spark, str(tmp_path))
    line = school.to_csv_line(school.record(random.Random(0), 1))
    for batch_id in range(6):
        for file in (tmp_path / "lines").rglob("*.parquet"):
            file.write_text("corrupted on purpose, so that reading it would fail")
        # Each batch has a new header, a line that arrives before its header, and another line for the first file.
        lines = [
            (batch_id, 1, school.HEADER),
            (batch_id + 1, 2, line),
            (0, batch_id + 2, line),
        ]
        store.load(
            create_local_dataframe(
                spark, lines, "file_id bigint, line_no int, raw_line string"
            ).coalesce(1),
            batch_id,
        )
    assert dict(store.receipts().select("file_id", "n_ok").collect()) == {
        0: 6,
        **dict.fromkeys(range(1, 6), 1),
        6: 0,
    }
    assert (
        len(list((tmp_path / "waiting").iterdir())) == 2
        and len(list((tmp_path / "headers").iterdir())) <= 4
    )


def make_records_for_day(
    rng: random.Random, ids: range, day: int, **overrides: object
) -> list[dict]:
    return [
        school.record(
            rng, record_id, received_at=school.START + timedelta(days=day), **overrides
        )
        for record_id in ids
    ]


def test_outlier_bounds_adapt_to_previous_records(spark, tmp_path):
    rng = random.Random(0)
    high_hours = {"study_hours": 60.0}
    batches = [
        make_records_for_day(rng, range(1), day=0, **high_hours)
        + make_records_for_day(rng, range(10, 500), day=40),
        make_records_for_day(rng, range(1, 2), day=70, **high_hours)
        + make_records_for_day(rng, range(3, 4), day=70, study_hours=math.nan),
        [
            row | {"study_hours": row["study_hours"] + 30}
            for row in make_records_for_day(rng, range(500, 1000), day=100)
        ],
        make_records_for_day(rng, range(2, 3), day=130, **high_hours)
        + make_records_for_day(rng, range(4, 5), day=130, study_hours=math.inf),
    ]
    data_dir = str(tmp_path / "data")
    for batch in batches:
        school.add_file(data_dir, "student_records", batch)
        flags_df = stream_adaptive_outliers(spark, data_dir, str(tmp_path / "out"))
        delete_last_checkpoint_commit(tmp_path / "out")
    assert_same_rows(flags_df, stream_adaptive_outliers(spark, data_dir))
    assert flags_df.count() == sum(map(len, batches))
    injected_rows = flags_df.filter("record_id < 5").orderBy("record_id").collect()
    assert ["study_hours" in row.outlier_columns for row in injected_rows] == [
        True,
        True,
        False,
        False,
        True,
    ]

    last_batch_row = (
        spark.read.parquet(str(tmp_path / "out/records"))
        .filter("record_id = 2")
        .first()
    )
    for measure in ("exam_score", "platform_minutes"):
        values = [row[measure] for batch in batches[:-1] for row in batch]
        q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        assert last_batch_row[f"{measure}_hi"] == pytest.approx(
            q3 + 1.5 * (q3 - q1), rel=0.01
        )


def test_outlier_flag_is_null_until_bounds_exist(spark, tmp_path):
    data_dir = school.write_tables(
        tmp_path,
        {"student_records": make_records_for_day(random.Random(0), range(200), day=0)},
    )
    assert [
        row.is_outlier for row in stream_adaptive_outliers(spark, data_dir).collect()
    ] == [None] * 200


def write_files_in_arrival_order(
    data_dir: str, table: str, rows: list[dict], n_files: int
) -> None:
    for chunk in batched(
        sorted(rows, key=lambda row: row["received_at"]), math.ceil(len(rows) / n_files)
    ):
        school.add_file(data_dir, table, chunk)
        time.sleep(0.01)


@pytest.mark.parametrize(
    ("stream", "record_files", "request_files"),
    [
        (stream_adaptive_outliers, 5, 1),
        (stream_drift_retraining, 5, 1),
        (stream_drift_retraining, 2, 3),
    ],
)
def test_results_are_independent_of_batch_size(
    spark, tmp_path, stream, record_files, request_files
):
    """File boundaries fall mid-week and mid-month, and the grade scale is reversed halfway through the data."""
    rng, records = random.Random(0), []
    for n in range(7000):
        row = school.record(
            rng, n, received_at=school.START + timedelta(minutes=20 * n)
        )
        records.append(
            row
            | (
                {"final_grade": 3 - row["final_grade"]}
                if n > 3500
                else {"sleep_hours": None}
            )
        )
    records[3]["sleep_hours"] = 20.0
    requests = [
        school.make_score_request(row, row["record_id"], received_at=row["received_at"])
        for row in records[::10]
    ]
    data_dir = str(tmp_path)
    for table, rows in school.make_saved_model_tables().items():
        school.add_file(data_dir, table, rows)
    write_files_in_arrival_order(data_dir, "student_records", records, record_files)
    write_files_in_arrival_order(data_dir, "score_requests", requests, request_files)
    single_batch_result = stream(spark, data_dir).toArrow()
    with settings(spark, {BYTES_PER_BATCH_KEY: "1"}):
        assert_same_rows(stream(spark, data_dir), single_batch_result)
    assert (
        len(single_batch_result.column(1).unique()) > 1
        and not single_batch_result.column(1).null_count
    )


def test_prediction_is_provisional_until_records_reach_request_week(spark, tmp_path):
    rng = random.Random(0)
    high_scorer = school.record(rng, 0, exam_score=95)
    requests = [
        school.make_score_request(
            high_scorer, n, received_at=school.START + timedelta(weeks=1)
        )
        for n in range(2)
    ]
    data_dir = school.write_tables(tmp_path / "data", {"score_requests": requests[:1]})
    provisional_row = stream_drift_retraining(
        spark, data_dir, str(tmp_path / "out")
    ).first()
    assert (provisional_row.model_version, provisional_row.is_final) == (0, False)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_drift_retraining,
            spark,
            data_dir,
            str(tmp_path / "out"),
            "100 milliseconds",
        )
        try:
            while not future.done() and not any(
                "Waiting" in query.status["message"] for query in spark.streams.active
            ):
                time.sleep(0.05)
            reverse_coded = [
                row | {"final_grade": 3 - row["final_grade"]}
                for row in make_records_for_day(rng, range(600), day=0)
            ]
            school.add_file(
                data_dir,
                "student_records",
                reverse_coded + make_records_for_day(rng, range(600, 610), day=7),
            )
            school.add_file(data_dir, "score_requests", requests[1:])
            while (
                not future.done()
                and not (tmp_path / "out/checkpoint/commits/1").exists()
            ):
                time.sleep(0.05)
        finally:
            for query in spark.streams.active:
                query.stop()
    predictions = future.result().collect()
    assert [
        (row.model_version, round(row.prediction), row.is_final) for row in predictions
    ] == [(1, 3, True)] * 2


def test_forecasts_switch_to_a_new_model_only_after_drift(spark, tmp_path):
    """The grade scale is reversed from week 3 onward."""
    rng = random.Random(0)
    high_scorer = school.record(rng, 0, exam_score=95)
    data_dir = school.write_tables(tmp_path / "data", {})
    for weeks in ((0, 1), (2, 3), (4, 5, 6)):
        for week in weeks:
            records = make_records_for_day(
                rng, range(week * 1000, week * 1000 + 600), day=7 * week
            )
            reverse_coded = [
                row | {"final_grade": 3 - row["final_grade"]} for row in records
            ]
            requests = [
                school.make_score_request(
                    high_scorer, w, received_at=school.START + timedelta(weeks=w)
                )
                for w in range(week + 1)
            ]
            school.add_file(
                data_dir, "student_records", reverse_coded if week >= 3 else records
            )
            school.add_file(data_dir, "score_requests", requests)
        predictions_df = stream_drift_retraining(spark, data_dir, str(tmp_path / "out"))
        delete_last_checkpoint_commit(tmp_path / "out")
    assert_same_rows(predictions_df, stream_drift_retraining(spark, data_dir))
    weekly_predictions = predictions_df.orderBy("request_id").collect()
    assert [row.request_id for row in weekly_predictions] == list(range(7))
    assert [round(row.prediction) for row in weekly_predictions] == [
        0,
        0,
        0,
        0,
        3,
        3,
        3,
    ]
    pre_drift_version = weekly_predictions[1].model_version
    assert [row.model_version for row in weekly_predictions] == [
        0,
        *[pre_drift_version] * 3,
        *[pre_drift_version + 1] * 3,
    ]


def test_noise_does_not_trigger_repeated_model_replacement(spark, medium_dir):
    assert (
        max(
            row.model_version
            for row in stream_drift_retraining(spark, medium_dir).collect()
        )
        <= 2
    )


def test_repeated_grading_drift_triggers_retraining(spark, medium_dir):
    predictions = stream_drift_retraining(
        spark, medium_dir, records_table="drifting_records"
    ).collect()
    assert max(row.model_version for row in predictions) >= 3


def test_falls_back_to_saved_model_without_training_data(spark, tmp_path):
    data_dir = school.write_tables(
        tmp_path, {"score_requests": school.make_edge_case_tables()["score_requests"]}
    )
    expected_sql = f"SELECT request_id, 0 AS model_version, prediction, bad_field FROM ({SCORE_REQUEST_BATCH})"
    assert_same_rows(
        stream_drift_retraining(spark, data_dir).drop("is_final"),
        run_sql(data_dir, expected_sql),
    )


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_adaptive_streams_return_a_result_for_every_input(spark, data_dir):
    flags_df = stream_adaptive_outliers(spark, data_dir)
    predictions_df = stream_drift_retraining(spark, data_dir)
    assert_same_rows(
        flags_df.select("record_id"),
        run_sql(data_dir, "SELECT record_id FROM student_records"),
    )
    assert_same_rows(
        predictions_df.select("request_id"),
        run_sql(data_dir, "SELECT DISTINCT request_id FROM score_requests"),
    )
