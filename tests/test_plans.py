"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re
from collections.abc import Callable
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gradewright.operators.holdouts import repeated_holdouts
from gradewright.operators.outliers import sequential_fences
from gradewright.operators.profile import describe
from gradewright.plans import (
    charts,
    cleaning,
    courses,
    forecasts,
    profiling,
    saved_models,
    scaling,
    subjects,
)
from gradewright.plans.preprocessing import preprocess, preprocess_records
from gradewright.plans.training import train_grade_models
from gradewright.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, settings
from tests.helpers import assert_same_rows, matrix_to_df


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (saved_models.predict_records, 0),
        (scaling.standardise_any_table, 0),
        (cleaning.repair_label, 0),
        (cleaning.filter_value_outliers, 0),
        (cleaning.distinct_complete_records, 1),
        (profiling.missing_profile, 1),
        (scaling.scaler_drift, 1),
        (charts.histograms, 1),
        (charts.scatter_points, 1),
        (courses.course_zscores, 1),
        (courses.course_top_features, 1),
        (courses.course_quartiles_approx, 1),
        (forecasts.ensemble_forecasts, 1),
        (courses.course_outlier_removal, 2),
        (profiling.estimate_distinct_counts, 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, small_dir, query, shuffles
):
    plan = get_executed_plan(query(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Python|Arrow|Join|Cartesian", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    filtered_df = cleaning.filter_value_outliers(spark, small_dir)
    class_balance_df = courses.course_class_balance(spark, small_dir)
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(value", get_executed_plan(filtered_df)
    )
    assert "ReadSchema: struct<course_id:bigint,final_grade:int>" in get_executed_plan(
        class_balance_df
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(saved_models.largest_residuals(spark, small_dir)),
    )


def test_duplicates_are_partially_aggregated_before_shuffle(spark, small_dir):
    plan = get_executed_plan(profiling.duplicate_report(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(record_id.*\n.*HashAggregate.*partial_count", plan
    )


def test_preprocess_large_table_stages_mostly_duplicate_rows(spark, tmp_path):
    ids_df = spark.range(10_200).selectExpr("id % 10000 AS record_id")
    records_df = ids_df.selectExpr(
        "*",
        "int(record_id % 100) AS exam_score",
        "int(record_id % 100 DIV 25) AS final_grade",
    )
    records_df.write.parquet(source_path := str(tmp_path / "records"))
    with settings(spark, {BROADCAST_BYTES_KEY: "10000"}):
        zscored_df = preprocess(spark, source_path, str(tmp_path / "out"))
    staged_files = [
        urlparse(file).path
        for file in zscored_df.inputFiles()
        if source_path not in file
    ]
    assert 200 <= sum(pq.read_metadata(file).num_rows for file in staged_files) < 400
    assert "Exchange hashpartitioning" not in get_executed_plan(zscored_df)
    assert_same_rows(zscored_df.select(*records_df.columns), records_df.distinct())


@pytest.mark.parametrize(
    ("query", "ceiling"),
    [
        (preprocess_records, 30),
        (train_grade_models, 26),
        (charts.build_chart_tables, 46),
    ],
)
def test_pipeline_job_count_stays_within_limit(spark, medium_dir, query, ceiling):
    assert count_jobs(spark, lambda: query(spark, medium_dir)) <= ceiling


def test_skewed_course_adds_few_jobs_and_returns_same_rows(spark, medium_dir):
    results = []
    with settings(spark, {ROWS_PER_TASK_KEY: "1500"}):
        n_jobs = count_jobs(
            spark,
            lambda: results.append(
                courses.course_outlier_removal(spark, medium_dir).toArrow()
            ),
        )
    assert 10 < n_jobs <= 25
    assert_same_rows(*results, courses.course_outlier_removal(spark, medium_dir))


def test_each_form_field_is_parsed_once(spark, small_dir):
    assert (
        get_executed_plan(forecasts.ensemble_forecasts(spark, small_dir)).count("RLIKE")
        == 7
    )


def test_catalogue_is_broadcast_only_when_small(spark, small_dir, request):
    assert "SortMergeJoin" not in get_executed_plan(
        subjects.subject_model_errors(spark, small_dir)
    )
    request.getfixturevalue("at_scale")
    assert re.search(
        r"SortMergeJoin .*_salt",
        get_executed_plan(subjects.subject_model_errors(spark, small_dir)),
    )


@pytest.mark.parametrize("operator", [describe, sequential_fences])
def test_job_count_is_independent_of_column_count(spark, operator):
    names = [f"c{i}" for i in range(12)]
    df = matrix_to_df(spark, np.random.default_rng(0).integers(0, 3, (3000, 12)), names)
    assert count_jobs(spark, lambda: operator(df, names)) == count_jobs(
        spark, lambda: operator(df, names[:2])
    )


def test_job_count_is_independent_of_holdout_count(spark):
    df = matrix_to_df(spark, np.random.default_rng(0).normal(size=(100, 2)), ["x", "y"])
    one_run_jobs, ten_run_jobs = (
        count_jobs(spark, lambda: repeated_holdouts(df, ["x"], "y", range(n), key="x"))
        for n in (1, 10)
    )
    assert one_run_jobs == ten_run_jobs
