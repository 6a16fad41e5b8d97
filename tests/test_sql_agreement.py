"""Tests that every query with a SQL equivalent returns the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gradewright.catalogue import QUERIES
from gradewright.plans import (
    changes,
    charts,
    cleaning,
    courses,
    features,
    forecasts,
    saved_models,
    subjects,
    uploads,
)
from gradewright.plans.course_forecasts import course_forecasts
from gradewright.plans.preprocessing import preprocess_records
from gradewright.streaming.uploads import stream_ingest_uploads
from tests import school
from tests.helpers import assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = [query for query in QUERIES if get_reference_sql(query)]

# These queries choose a plan based on per-key row counts and lookup table sizes.
SIZE_AWARE_QUERIES = [
    changes.merge_record_changes,
    changes.refresh_scaler_after_changes,
    changes.resolve_record_versions,
    course_forecasts,
    charts.box_stats,
    charts.box_fliers,
    cleaning.clean_records_exact,
    cleaning.cleaning_funnel,
    cleaning.outlier_report,
    cleaning.rejected_records,
    courses.course_label_repair,
    courses.course_outlier_removal,
    courses.course_zscores,
    courses.course_top_features,
    courses.course_ridge_models,
    features.spearman_correlations,
    forecasts.forecast_accuracy,
    preprocess_records,
    saved_models.largest_residuals,
    subjects.subject_term_summary,
    subjects.subject_model_errors,
    uploads.ingest_uploads,
    uploads.infer_upload_schemas,
    stream_ingest_uploads,
]


@pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "one_row", "empty"], indirect=True
)
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query, data_dir):
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, get_reference_sql(query))
    )


@pytest.mark.parametrize(
    "records", [school.constant_grade_records, school.upright_extreme_records]
)
def test_concurrent_queries_match_reference_sql_on_degenerate_records(
    spark, records, tmp_path, subtests
):
    data_dir = school.write_tables(
        tmp_path, school.make_edge_case_tables() | {"student_records": records()}
    )
    queries = [
        query
        for query in QUERIES_WITH_SQL
        if "student_records" in get_reference_sql(query)
    ]
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(lambda query: query(spark, data_dir).toArrow(), queries)
        )
    for query, result in zip(queries, results):
        with subtests.test(query.__name__):
            assert_same_rows(result, run_sql(data_dir, get_reference_sql(query)))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("query", SIZE_AWARE_QUERIES)
def test_large_table_plans_match_reference_sql(spark, query, awkward_dir):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(query))
    )
