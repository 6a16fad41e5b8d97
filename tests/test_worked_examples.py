"""Tests that compare job output with hand-computed results on small or uniform datasets.

If the grade is an exact linear function of the only non-constant feature, ridge regression shrinks every prediction
towards the mean by the factor 1 / (1 + penalty / standard deviation of the grade).
"""

import hashlib
import math
import random
from datetime import timedelta

import pytest

from gradewright.plans import charts, diagnostics, features, forecasts, validation
from gradewright.schema import FEATURES
from tests import school
from tests.helpers import sorted_rows


def make_graded_record(exam_score: int, final_grade: int, **overrides: object) -> dict:
    """Build a record with the given score, grade and overrides, using fixed values for all other fields."""
    return school.record(
        random.Random(0), 1, exam_score=exam_score, final_grade=final_grade, **overrides
    )


def assert_rows_approx_equal(actual, expected: list[tuple]) -> None:
    assert sorted_rows(actual) == [pytest.approx(row, abs=1e-7) for row in expected]


def test_spearman_gives_tied_values_their_mean_rank(spark, tmp_path):
    records = [
        make_graded_record(10, 0),
        make_graded_record(20, 2),
        make_graded_record(20, 1),
        make_graded_record(900, 3),
    ]
    result_df = features.spearman_correlations(
        spark, school.write_tables(tmp_path, {"student_records": records})
    )
    # The centred ranks are (-1.5, 0, 0, 1.5) and (-1.5, 0.5, -0.5, 1.5).
    assert_rows_approx_equal(
        result_df.filter("rho IS NOT NULL"),
        [("exam_score", 4, 4.5 / math.sqrt(4.5 * 5))],
    )


def test_scatter_grid_bins_nearby_points_and_includes_max_in_last_cell(spark, tmp_path):
    records = [
        make_graded_record(0, 0),
        make_graded_record(1, 0),
        make_graded_record(2, 0),
        make_graded_record(50, 1),
        make_graded_record(100, 3),
    ]
    grid_df = charts.scatter_grid(
        spark, school.write_tables(tmp_path, {"student_records": records})
    )
    expected_cells = [
        (0, 0, 2, 0.5, 0),
        (1, 0, 1, 2, 0),
        (25, 16, 1, 50, 1),
        (49, 49, 1, 100, 3),
    ]
    assert_rows_approx_equal(
        grid_df.filter("x_column = 'exam_score'").drop("x_column", "y_column"),
        expected_cells,
    )


def test_penalty_search_selects_smallest_penalty_for_linear_data(spark, tmp_path):
    records = [
        make_graded_record(50 + grade, grade, term=term)
        for term in "ab"
        for grade in (0, 2)
    ]
    result_df = validation.penalty_search(
        spark, school.write_tables(tmp_path, {"student_records": records})
    )
    assert_rows_approx_equal(
        result_df,
        [
            (penalty, 4, penalty / (1 + penalty), penalty == 0.001)
            for penalty in (1, 0.1, 0.01, 0.001)
        ],
    )


def test_backtest_reports_high_error_for_term_with_reversed_grade_scale(
    spark, tmp_path
):
    records = [
        make_graded_record(50 + grade, grade, term=term)
        for term in "ab"
        for grade in (0, 2)
    ]
    records += [
        make_graded_record(50, 2, term="c"),
        make_graded_record(52, 0, term="c"),
    ]
    result_df = validation.term_backtest(
        spark, school.write_tables(tmp_path, {"student_records": records})
    )
    low_rmse, high_rmse = 1 - 1 / 1.01, 1 + 1 / 1.01
    assert_rows_approx_equal(
        result_df,
        [
            ("b", 2, 2, low_rmse, 1 - low_rmse**2),
            ("c", 4, 2, high_rmse, 1 - high_rmse**2),
        ],
    )


def get_sampled_student_ids(fraction: float, seed: int) -> set[int]:
    def hash_to_unit_interval(student_id: int) -> float:
        return (
            int(hashlib.md5(f"{seed}:{student_id}".encode()).hexdigest()[:8], 16)
            / 2**32
        )

    return {
        student_id
        for student_id in range(200)
        if hash_to_unit_interval(student_id) >= 1 - fraction
    }


def test_learning_curve_is_flat_for_identical_students(spark, tmp_path):
    records = [
        make_graded_record(50 + grade, grade, student_id=student_id)
        for student_id in range(200)
        for grade in (0, 2)
    ]
    curve_df = diagnostics.learning_curve(
        spark, school.write_tables(tmp_path, {"student_records": records})
    )
    test_ids = get_sampled_student_ids(0.2, 42)
    rmse = 0.01 / 1.01
    train_sizes = {
        fraction: 2 * len(get_sampled_student_ids(fraction, 43) - test_ids)
        for fraction in (0.0625, 0.125, 0.25, 0.5, 1)
    }
    assert_rows_approx_equal(
        curve_df,
        [
            (fraction, size, 2 * len(test_ids), rmse, rmse)
            for fraction, size in train_sizes.items()
        ],
    )


def test_course_repair_restores_accuracy_with_opposite_grade_scales(spark, tmp_path):
    course_results = [(1, 40, 0), (1, 90, 3), (2, 40, 3), (2, 90, 0)]
    records = [
        make_graded_record(*score_and_grade, course_id=course_id, student_id=n)
        for n in range(200)
        for course_id, *score_and_grade in course_results
    ]
    result_df = diagnostics.course_repair_gain(
        spark, school.write_tables(tmp_path, {"student_records": records})
    )
    n_test = 4 * len(get_sampled_student_ids(0.2, 42))
    shrinkage = 0.01 / 1.51
    split_sizes = 800 - n_test, n_test
    assert_rows_approx_equal(
        result_df,
        [
            ("as_stored", *split_sizes, 1.5, 0),
            ("repaired_by_course", *split_sizes, 1.5 * shrinkage, 1 - shrinkage**2),
        ],
    )


def test_forecast_accuracy_uses_latest_valid_forecast_as_of_grading_time(
    spark, tmp_path
):
    records = [
        make_graded_record(70, grade, student_id=grade, term="a") for grade in (0, 1, 2)
    ]
    graded_at = records[0]["recorded_at"]
    # Each tuple is (student ID, raw exam score, hours after grading). The model predicts exam_score / 10.
    request_specs = [
        (0, "5", -2),
        (0, "15", 0),
        (0, "10", 0),
        (0, "1,5", 0),
        (0, "25", 1),
        (1, "99", -1),
        (2, "20", 1),
    ]
    requests = [
        school.make_score_request(
            records[student_id],
            n,
            exam_score=raw_score,
            submitted_at=graded_at + timedelta(hours=offset_hours),
        )
        for n, (student_id, raw_score, offset_hours) in enumerate(request_specs)
    ]
    weights = {f"{feature}_z": float(feature == "exam_score") for feature in FEATURES}
    tables = {
        "student_records": records,
        "score_requests": requests,
        "saved_models": [
            {
                "run": 1,
                "features": [*weights],
                "coefficients": [*weights.values()],
                "intercept": 0,
            }
        ],
        "saved_scaler": [
            {"feature": feature, "mean": 0, "std": 10} for feature in FEATURES
        ],
    }
    # The errors are 1 - 0 and, after clamping, 3 - 1.
    assert_rows_approx_equal(
        forecasts.forecast_accuracy(spark, school.write_tables(tmp_path, tables)),
        [("a", 3, 2, 1.5, 2.5**0.5)],
    )
