"""Integration tests for job outputs, job chaining, idempotent reruns and resuming after a failure."""

import logging
import math
import random
from pathlib import Path

import numpy as np
import pytest

from gradewright import cli
from gradewright.operators.scoring import LinearModel
from gradewright.plans import (
    charts,
    cleaning,
    courses,
    end_to_end,
    features,
    profiling,
    saved_models,
    scaling,
)
from gradewright.plans.changes import refresh_clean_table, resolve_record_versions
from gradewright.plans.charts_sql import BUILD_CHART_TABLES
from gradewright.plans.cleaning_sql import CLEAN_RECORDS_EXACT, CLEANING_FUNNEL
from gradewright.plans.forecasts import forecast, forecast_grades, score_request_batch
from gradewright.plans.inputs_sql import CLEAN_CTES
from gradewright.plans.preprocessing import (
    CLEAN_EXPORT,
    ZSCORED_EXPORT,
    check_export_types,
    preprocess,
    preprocess_records,
)
from gradewright.plans.preprocessing_sql import EXPORT_RECORDS_CSV
from gradewright.plans.training import Z_FEATURES, train, train_grade_models
from gradewright.plans.uploads import (
    explore_upload_folder,
    ingest_uploads,
    preprocess_upload_folder,
    train_from_upload_folder,
)
from gradewright.plans.uploads_sql import PREPROCESS_UPLOADS
from gradewright.schema import FEATURES, LABEL, MEASURES, RECORD_TYPES
from gradewright.session import settings
from gradewright.sources import filesystem
from gradewright.sources.csv_files import read_csv
from gradewright.sources.models import ModelStore, collect_models
from gradewright.sources.tables import read_table, table_path
from gradewright.streaming.records import stream_clean_records
from tests import school
from tests.helpers import (
    as_matrix,
    assert_same_rows,
    get_file_mtimes,
    fit_reference_ridge,
    read_report,
    sorted_rows,
    run_sql,
)


def load_clean_matrix(data_dir: str) -> np.ndarray:
    return as_matrix(
        run_sql(
            data_dir,
            f"WITH {CLEAN_CTES} SELECT {', '.join(FEATURES)}, {LABEL} FROM clean",
        )
    )


@pytest.fixture(scope="module")
def preprocessed(spark, awkward_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("preprocessed")
    return out_dir, preprocess_records(spark, awkward_dir, str(out_dir))


def test_preprocessing_exports_clean_and_zscored_tables(
    spark, awkward_dir, preprocessed
):
    out_dir, zscored_df = preprocessed
    expected_df = zscored_df.replace("", None)
    clean_df = expected_df.select(
        *run_sql(awkward_dir, CLEAN_RECORDS_EXACT).column_names
    )
    for name, df in ((CLEAN_EXPORT, clean_df), (ZSCORED_EXPORT, expected_df)):
        assert_same_rows(read_csv(spark, str(out_dir / name), df.schema), df)
        assert {file.read_bytes()[:13] for file in (out_dir / name).glob("*.csv")} == {
            b"\xef\xbb\xbfrecord_id,"
        }


def test_preprocessing_reports_every_step(awkward_dir, preprocessed):
    out_dir, zscored_df = preprocessed
    funnel = {
        stage["stage"]: stage
        for stage in run_sql(awkward_dir, CLEANING_FUNNEL).to_pylist()
    }
    (coding,), (duplicates,) = read_report(out_dir, "label_coding"), read_report(
        out_dir, "duplicates"
    )
    ranking = read_report(out_dir, "correlations")
    assert [
        row["column_name"] for row in read_report(out_dir, "missing_values")
    ] == list(RECORD_TYPES)
    assert int(duplicates["n_duplicates"]) == funnel["duplicates"]["n_removed"]
    assert float(coding["r_after"]) == -float(coding["r_before"]) > 0.5
    assert (
        sum(int(row["n_outliers"]) for row in read_report(out_dir, "outliers"))
        == funnel["outliers"]["n_removed"]
    )
    assert int(read_report(out_dir, "funnel")[-1]["n_after"]) == zscored_df.count()
    assert (
        sum(int(row["n"]) for row in read_report(out_dir, "classes"))
        == zscored_df.count()
    )
    assert [row["feature"] for row in read_report(out_dir, "top_correlations")] == [
        r["feature"] for r in ranking[:10]
    ]
    assert read_report(out_dir, "selected_features")[0]["features"].startswith(
        "exam_score assignment_completion"
    )
    assert len(read_report(out_dir, "description")) == len(MEASURES) + 2
    assert len(read_report(out_dir, "zscore_preview")) == 5


@pytest.mark.parametrize(
    ("data_dir", "short_ids"),
    [("small", []), ("awkward", ["record_id", "course_id"])],
    indirect=["data_dir"],
)
def test_type_check_detects_schema_inference_changes(spark, data_dir, short_ids):
    rows = check_export_types(spark, data_dir).collect()
    changed_types = {
        "recorded_at": "timestamp",
        "received_at": "timestamp",
        **dict.fromkeys(short_ids, "int"),
    }
    assert {row.column_name: row.stored_type for row in rows} == RECORD_TYPES
    assert {
        row.column_name: row.inferred_type for row in rows
    } == RECORD_TYPES | changed_types
    assert [row.n_missing for row in rows] == [
        column.null_count for column in run_sql(data_dir, EXPORT_RECORDS_CSV)
    ]


def test_charts_and_training_consume_preprocessing_exports(
    spark, awkward_dir, preprocessed, tmp_path
):
    export_dir, zscored_df = preprocessed
    charts_df = charts.explore(spark, str(export_dir / CLEAN_EXPORT), str(tmp_path))
    assert_same_rows(charts_df, run_sql(awkward_dir, BUILD_CHART_TABLES))
    assert {path.name for path in (tmp_path / "charts").iterdir()} == {
        row.chart for row in charts_df.collect()
    }

    train(spark, str(export_dir / ZSCORED_EXPORT), str(tmp_path / "models"))
    assert read_report(tmp_path / "models", "training_rows") == [
        {"n_rows": str(zscored_df.count())}
    ]
    forecasts_df = forecast(
        spark,
        table_path(awkward_dir, "score_requests"),
        str(tmp_path / "models"),
        str(tmp_path),
        run=3,
    )
    assert forecasts_df.where(
        "coalesce(prediction BETWEEN 0 AND 3, false) != isnull(bad_field)"
    ).isEmpty()


def test_training_fits_saves_and_reports_ten_runs(spark, medium_dir, tmp_path):
    results = train_grade_models(spark, medium_dir, str(tmp_path)).collect()
    rows = load_clean_matrix(medium_dir)
    n = len(rows)
    rows[:, :-1] = (rows[:, :-1] - rows[:, :-1].mean(axis=0)) / rows[:, :-1].std(
        axis=0, ddof=1
    )

    def compute_squared_errors(coefficients, intercept) -> np.ndarray:
        return (rows[:, :-1] @ coefficients + intercept - rows[:, -1]) ** 2

    assert [run.run for run in results] == list(range(1, 11)) and len(
        {run.rmse for run in results}
    ) == 10
    for run in results:
        errors = compute_squared_errors(run[3:10], run.intercept)
        assert run.n_train + run.n_test == n and abs(
            run.n_test - 0.2 * n
        ) <= 2 * math.sqrt(n)
        assert abs(run.rmse**2 - errors.mean()) <= 6 * errors.std() / math.sqrt(
            run.n_test
        )
        assert (
            errors.mean()
            <= (1 + 2 / math.sqrt(n))
            * compute_squared_errors(*fit_reference_ridge(rows)).mean()
        )

    stored_models = collect_models(ModelStore(spark, str(tmp_path / "models")).load())
    assert stored_models == {
        run.run: LinearModel(dict(zip(Z_FEATURES, run[3:10])), run.intercept)
        for run in results
    }
    assert [
        float(row["rmse"]) for row in read_report(tmp_path / "models", "metrics")
    ] == [run.rmse for run in results]
    summary = read_report(tmp_path / "models", "coefficients")
    assert [row["feature"] for row in summary] == [*Z_FEATURES, "intercept"]
    expected_std = np.std([run[3:11] for run in results], axis=0)
    assert [float(row["coefficient_std"]) for row in summary] == pytest.approx(
        expected_std
    )


@pytest.mark.parametrize(
    ("data_dir", "n"), [("one_row", 1), ("empty", 0)], indirect=["data_dir"]
)
def test_training_on_too_few_rows_overwrites_models_and_returns_null_metrics(
    spark, data_dir, n, tmp_path
):
    saved_models.store_models(spark, data_dir, str(tmp_path))
    results = train_grade_models(spark, data_dir, str(tmp_path)).collect()
    assert [(run.n_train + run.n_test, run.rmse, run.r2) for run in results] == [
        (n, None, None)
    ] * 10
    assert ModelStore(spark, str(tmp_path / "models")).runs() == [
        run.run for run in results if run.n_train
    ]


def test_end_to_end_forecasts_match_reference_fit_on_all_clean_rows(spark, medium_dir):
    rows = load_clean_matrix(medium_dir)
    coefficients, intercept = fit_reference_ridge(rows)
    model = LinearModel(dict(zip(FEATURES, coefficients)), intercept)
    expected = (
        forecast_grades(read_table(spark, medium_dir, "score_requests"), model)
        .distinct()
        .toPandas()
    )
    actual = end_to_end.records_to_forecasts(spark, medium_dir).toPandas()
    expected, actual = (
        pdf.set_index("request_id").sort_index() for pdf in (expected, actual)
    )
    assert actual.bad_field.equals(
        expected.bad_field
    ) and actual.prediction.isna().equals(actual.bad_field.notna())
    assert (
        actual.prediction - expected.prediction
    ).abs().median() <= 0.01 + 2 / math.sqrt(len(rows))


def test_end_to_end_raises_on_empty_training_set(spark, empty_dir):
    with pytest.raises(ValueError, match="no record is left"):
        end_to_end.records_to_forecasts(spark, empty_dir)


def test_end_to_end_resume_skips_completed_stages_and_runs(
    spark, small_dir, tmp_path, monkeypatch
):
    mark_complete = filesystem.mark_complete

    def run_with_failure_at(path_suffix: str) -> None:
        def mark_complete_or_raise(session, path):
            if path.endswith(path_suffix):
                raise InterruptedError
            mark_complete(session, path)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "mark_complete", mark_complete_or_raise)
            end_to_end.records_to_forecasts(spark, small_dir, str(tmp_path))

    run_with_failure_at("prepared")
    incomplete_mtimes = get_file_mtimes(tmp_path)
    run_with_failure_at("run=4")
    assert not incomplete_mtimes.items() & get_file_mtimes(tmp_path).items()
    assert ModelStore(spark, str(tmp_path / "models")).runs() == [1, 2, 3]
    completed_mtimes = get_file_mtimes(tmp_path / "prepared") | get_file_mtimes(
        tmp_path / "models/runs/run=1"
    )

    forecasts = end_to_end.records_to_forecasts(
        spark, small_dir, str(tmp_path)
    ).toArrow()
    final_mtimes = get_file_mtimes(tmp_path)
    assert completed_mtimes.items() <= final_mtimes.items()
    assert [
        int(row["run"]) for row in read_report(tmp_path / "models", "metrics")
    ] == list(range(1, 11))
    assert_same_rows(
        end_to_end.records_to_forecasts(spark, small_dir, str(tmp_path)), forecasts
    )
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_preprocessing_upload_folder_matches_upload_lines_table(
    spark, awkward_dir, tmp_path
):
    files_sql = "SELECT file_id, string_agg(raw_line, chr(10) ORDER BY line_no) AS text FROM upload_lines"
    (tmp_path / "uploads").mkdir()
    for file in run_sql(
        awkward_dir, f"{files_sql} GROUP BY 1 HAVING min(line_no) = 1"
    ).to_pylist():
        (tmp_path / "uploads" / f"class {file['file_id']}.csv").write_bytes(
            file["text"].encode()
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        zscored_df = preprocess_upload_folder(
            spark, str(tmp_path / "uploads"), str(tmp_path / "out")
        )
    assert_same_rows(zscored_df, run_sql(awkward_dir, PREPROCESS_UPLOADS))
    statuses = {row["status"] for row in read_report(tmp_path / "out", "line_statuses")}
    assert statuses == {"ok", "bad_header", "malformed", "bad_value"}


def test_ingestion_is_idempotent_and_preserves_raw_lines(spark, awkward_dir, tmp_path):
    first_result = ingest_uploads(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(ingest_uploads(spark, awkward_dir, str(tmp_path)), first_result)
    quarantined_df = spark.read.parquet(str(tmp_path / "uploads/outcome=quarantined"))
    lines_df = read_table(spark, awkward_dir, "upload_lines")
    n_invalid = sum(status != "ok" for status in first_result["status"].to_pylist())
    assert (
        quarantined_df.join(lines_df, ["file_id", "line_no", "raw_line"]).count()
        == n_invalid
    )


def test_rejected_requests_preserve_raw_fields(spark, awkward_dir, tmp_path):
    rejected_df = score_request_batch(spark, awkward_dir, str(tmp_path)).where(
        "bad_field IS NOT NULL"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "forecasts/outcome=quarantined"))
    raw_df = read_table(spark, awkward_dir, "score_requests").join(
        rejected_df, "request_id", "semi"
    )
    assert_same_rows(
        quarantined_df.select("request_id", "raw_fields.*"),
        raw_df.select("request_id", *FEATURES).distinct(),
    )


@pytest.mark.parametrize("table", ["saved_models", "saved_scaler"])
def test_forecasting_raises_on_missing_feature(spark, tmp_path, table):
    subset = [feature for feature in FEATURES if feature != "motivation"]
    incomplete_tables = {
        "saved_models": [
            {
                "run": 1,
                "features": [f"{f}_z" for f in subset],
                "coefficients": [1] * 6,
                "intercept": 0,
            }
        ],
        "saved_scaler": [
            {"feature": feature, "mean": 0, "std": 1} for feature in subset
        ],
    }
    data_dir = school.write_tables(tmp_path / "data", {table: incomplete_tables[table]})
    with pytest.raises(ValueError, match="motivation"):
        score_request_batch(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rejected_and_clean_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    cleaning.rejected_records(spark, awkward_dir, str(tmp_path))
    cleaning.clean_records_exact(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).selectExpr(
        "*", "explode(sequence(1, n_rows))"
    )
    clean_df = (
        spark.read.parquet(str(tmp_path / "clean"))
        .drop(LABEL)
        .withColumnRenamed("final_grade_original", LABEL)
    )
    combined_df = rejected_df.select(*RECORD_TYPES).union(
        clean_df.select(*RECORD_TYPES)
    )
    assert_same_rows(combined_df, read_table(spark, awkward_dir, "student_records"))


def test_out_of_range_rows_are_quarantined_with_offending_columns(
    spark, awkward_dir, tmp_path
):
    counts = profiling.domain_violations(spark, awkward_dir, str(tmp_path)).collect()
    quarantined_rows = spark.read.parquet(str(tmp_path / "out_of_range")).collect()
    flagged_columns = [
        name for row in quarantined_rows for name in row.offending_columns.split(",")
    ]
    assert sorted(flagged_columns) == sorted(
        row.column_name for row in counts for _ in range(row.n_below + row.n_above)
    )


def test_trimming_writes_remaining_rows(spark, awkward_dir, tmp_path):
    last_iteration = cleaning.trim_until_stable(
        spark, awkward_dir, str(tmp_path)
    ).collect()[-1]
    trimmed_df = spark.read.parquet(str(tmp_path / "trimmed"))
    assert (trimmed_df.count(), trimmed_df.columns) == (
        last_iteration.n_before,
        list(RECORD_TYPES),
    )


def test_vectors_contain_zscores_in_feature_order(spark, awkward_dir, tmp_path):
    n_vectors = scaling.feature_vectors(spark, awkward_dir, str(tmp_path)).count()
    for row in spark.read.parquet(str(tmp_path / "vectors")).collect():
        assert list(row.features) == [row[name] for name in Z_FEATURES]
    (report,) = read_report(tmp_path, "left_out")
    assert int(report["n_rows"]) - n_vectors == int(report["n_left_out"]) > 0


def test_course_repair_stores_decisions_and_original_grades(
    spark, awkward_dir, tmp_path
):
    courses.course_label_repair(spark, awkward_dir, str(tmp_path))
    decisions = {
        row.course_id: row
        for row in spark.read.parquet(str(tmp_path / "course_decisions")).collect()
    }
    assert decisions[1].reversed and decisions[100].course_r is None
    assert (decisions[102].course_r, decisions[102].reversed) == (-0.5, False)
    repaired_df = spark.read.parquet(str(tmp_path / "repaired_records"))
    assert repaired_df.where(
        "NOT final_grade_original <=> IF(reversed, 3 - final_grade, NULL)"
    ).isEmpty()


def test_selected_model_is_saved_with_scaler(spark, small_dir, tmp_path):
    fitted_params = dict(
        features.selected_feature_fit(spark, small_dir, str(tmp_path)).collect()
    )
    model = ModelStore(spark, str(tmp_path / "selected_model")).load_model(1)
    assert {**model.coefficients, "intercept": model.intercept} == fitted_params
    assert list(model.scaler) == model.features


def test_intercept_only_model_overwrites_previous_model(spark, small_dir, tmp_path):
    features.selected_feature_fit(spark, small_dir, str(tmp_path / "out"))
    data_dir = school.write_tables(
        tmp_path / "data", {"student_records": school.constant_grade_records()}
    )
    ((_, intercept),) = features.selected_feature_fit(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert ModelStore(spark, str(tmp_path / "out/selected_model")).load_model(
        1
    ) == LinearModel({}, intercept, {})


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (saved_models.coefficient_summary, "coefficients"),
        (saved_models.evaluate_saved_models, "metrics"),
    ],
)
def test_written_report_matches_returned_rows(spark, small_dir, tmp_path, query, name):
    rows = query(spark, small_dir, str(tmp_path)).collect()
    assert read_report(tmp_path, name) == [
        {key: str(value) for key, value in row.asDict().items()} for row in rows
    ]


@pytest.mark.parametrize(
    ("query", "name"),
    [(scaling.fit_scaler, "scaler"), (courses.course_ridge_models, "course_models")],
)
def test_written_table_matches_returned_rows(spark, small_dir, tmp_path, query, name):
    result_df = query(spark, small_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path / name)), result_df)


def test_selected_features_are_reported(spark, small_dir, tmp_path):
    ranking = features.select_clean_features(spark, small_dir, str(tmp_path)).collect()
    names = [row.feature for row in ranking if row.selected]
    assert read_report(tmp_path, "selected_features") == [
        {"n_selected": str(len(names)), "features": " ".join(names)}
    ]


def test_rows_with_colliding_hashes_are_not_deduplicated(spark, tmp_path):
    records = [
        school.record(random.Random(0), 1, remark=remark)
        for remark in school.HASH_COLLISION_STRINGS
    ]
    data_dir = school.write_tables(tmp_path, {"student_records": records})
    assert profiling.duplicate_report(spark, data_dir).first().n_distinct == 2
    assert cleaning.cleaning_funnel(spark, data_dir).collect()[-1].n_after == 2
    assert stream_clean_records(spark, data_dir).count() == 2


def test_resolved_and_quarantined_versions_reconcile_with_distinct_input(
    spark, awkward_dir, tmp_path
):
    resolved_df = resolve_record_versions(spark, awkward_dir, str(tmp_path))
    combined_df = resolved_df.union(
        spark.read.parquet(str(tmp_path / "resolved/outcome=quarantined"))
    )
    assert_same_rows(
        combined_df.drop("n_versions"),
        read_table(spark, awkward_dir, "student_records").distinct(),
    )


def test_clean_table_refresh_applies_changes_idempotently(spark, awkward_dir, tmp_path):
    diff_df = refresh_clean_table(spark, awkward_dir, str(tmp_path))
    old_df, new_df = (
        spark.read.parquet(str(tmp_path / f"clean/version={version}"))
        for version in (0, 1)
    )
    added_df, removed_df = (
        diff_df.where(diff_df.change == change).select(old_df.columns)
        for change in ("added", "removed")
    )
    assert_same_rows(old_df.exceptAll(removed_df).union(added_df), new_df)
    mtimes_before = get_file_mtimes(tmp_path / "clean")
    refresh_clean_table(spark, awkward_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path / "clean") == mtimes_before


def test_explore_and_train_accept_csv_with_raw_headers_and_fractional_scores(
    spark, tmp_path
):
    rng = random.Random(5)
    row_overrides = [
        {"exam_score": 40 + n / 2, "attendance": 80, "assignment_completion": n}
        for n in range(100)
    ]
    lines = [
        school.to_csv_line(school.record(rng, 0, **overrides))
        for overrides in row_overrides
    ]
    (csv_path := tmp_path / "students.csv").write_text(
        "\n".join([school.HEADER, *lines])
    )
    for explore, fit in (
        (charts.explore, train),
        (explore_upload_folder, train_from_upload_folder),
    ):
        charts_df = explore(
            spark, str(csv_path), str(out_dir := tmp_path / explore.__name__)
        )
        assert (
            sum(
                row.amount
                for row in charts_df.where(
                    "chart = 'histogram' AND series = 'exam_score'"
                ).collect()
            )
            == 100
        )
        assert [row["exam_score"] for row in read_report(out_dir, "preview")] == [
            "40.0",
            "40.5",
            "41.0",
            "41.5",
            "42.0",
        ]
        fit(spark, str(csv_path), str(out_dir / "models"))
        assert read_report(out_dir / "models", "training_rows") == [{"n_rows": "100"}]
        assert ModelStore(spark, str(out_dir / "models")).load_model(1).scaler[
            "exam_score"
        ].mean == pytest.approx(64.75)


@pytest.mark.parametrize("input_format", ["csv", "multiline-csv"])
def test_request_line_with_wrong_field_count_is_quarantined(
    spark, awkward_dir, tmp_path, input_format
):
    header = school.HEADER.replace("StudentId", "RequestId").removesuffix(",FinalGrade")
    lines = [
        "1,1,5,95,40,75,1,1,1",
        "2,1.5,95,40",
        "3,1.5,95,40,75,1,1,1",
        '4,"1,5",95,40,75,1,1,1',
    ]
    (tmp_path / "asked.csv").write_text("\n".join([header, *lines]))
    forecasts_df = forecast(
        spark,
        str(tmp_path / "asked.csv"),
        awkward_dir,
        str(tmp_path),
        input_format=input_format,
    )
    outcomes = [
        (prediction is None, bad_field)
        for _, prediction, bad_field in sorted_rows(forecasts_df)
    ]
    assert outcomes == [
        (True, "malformed_line"),
        (True, "malformed_line"),
        (False, None),
        (True, "study_hours"),
    ]
    malformed_df = spark.read.parquet(
        str(tmp_path / "forecasts/outcome=quarantined")
    ).where("malformed_line IS NOT NULL")
    assert sorted(row.malformed_line for row in malformed_df.collect()) == lines[:2]


def test_preprocessing_warns_when_feature_is_inferred_as_string(
    spark, tmp_path, caplog
):
    (tmp_path / "students.csv").write_text(
        f"{school.HEADER}\n1,many,80,70,75,1,1,1,2\n"
    )
    zscored_df = preprocess(
        spark, str(tmp_path / "students.csv"), str(tmp_path), input_format="csv"
    )
    assert (
        "study_hours_z" not in zscored_df.columns
        and "training will need study_hours," in caplog.text
    )


def test_cli_runs_pipeline_from_raw_csv_to_forecasts(
    spark, tmp_path: Path, caplog, capsys
):
    rng = random.Random(5)
    records = [school.record(rng, 0) for _ in range(400)]
    records[0]["exam_score"] += 0.5
    lines = [
        school.to_csv_line(row)
        for i, row in enumerate(records)
        if row[LABEL] or i % 4 == 0
    ]
    (tmp_path / "students.csv").write_text(
        "\r\n".join([school.HEADER, *lines]), encoding="utf-8-sig"
    )
    with caplog.at_level(logging.INFO, logger="gradewright"):
        cli.main(
            [
                "preprocess",
                str(tmp_path / "students.csv"),
                str(tmp_path),
                "--input-format",
                "csv",
            ]
        )
    assert "exam_score_z" in capsys.readouterr().out
    assert "has been reversed" in caplog.text and "grades are imbalanced" in caplog.text

    cli.main(["explore", str(tmp_path / CLEAN_EXPORT), str(tmp_path)])
    assert "histogram" in capsys.readouterr().out

    cli.main(
        [
            "train",
            str(tmp_path / ZSCORED_EXPORT),
            str(tmp_path / "models"),
            "--save",
            str(tmp_path / "runs"),
        ]
    )
    runs = spark.read.parquet(str(tmp_path / "runs")).collect()
    assert len(runs) == 10 and all(run.b_exam_score > 0.5 for run in runs)

    header = school.HEADER.replace("StudentId", "RequestId").removesuffix(",FinalGrade")
    (tmp_path / "asked.csv").write_text(
        f"{header}\n1,20,80,120,75,1,1,1\n2,20,80%,70,75,1,1,1\n"
    )
    paths = [str(tmp_path / name) for name in ("asked.csv", "models", "out")]
    cli.main(
        [
            "forecast",
            *paths,
            "--input-format",
            "csv",
            "--run",
            "2",
            "--save",
            str(tmp_path / "answers"),
        ]
    )
    assert sorted_rows(spark.read.parquet(str(tmp_path / "answers"))) == [
        (1, 3.0, None),
        (2, None, "attendance"),
    ]
