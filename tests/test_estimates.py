"""Tests that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pytest

from gradewright.plans import charts, courses, profiling
from gradewright.schema import LABEL, MEASURES, RECORD_TYPES
from tests.helpers import run_sql

pytestmark = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "one_row", "empty"], indirect=True
)


def load_sorted_values(data_dir: str, column: str) -> np.ndarray:
    sql = f"SELECT {column}::DOUBLE FROM student_records WHERE isfinite({column}) ORDER BY 1"
    return run_sql(data_dir, sql)[0].to_numpy()


def get_values_within_rank_error(
    values: np.ndarray, p: float, rank_error: float
) -> np.ndarray:
    index = math.ceil(p * len(values)) - 1
    tolerance = int(rank_error * len(values) + 1)
    return values[max(0, index - tolerance) : index + tolerance + 1]


def test_describe_columns_is_exact_except_for_quartile_rank_error(spark, data_dir):
    rows = profiling.describe_columns(spark, data_dir).collect()
    assert [row.column_name for row in rows] == [*MEASURES, LABEL]
    for row in rows:
        values = load_sorted_values(data_dir, row.column_name)
        assert row.n == len(values)
        if not row.n:
            assert set(row[2:]) == {None}
            continue
        dispersion = (
            (values.var(ddof=1), values.std(ddof=1)) if row.n > 1 else (None, None)
        )
        assert row[2:7] == pytest.approx(
            (values[0], values[-1], values.mean(), *dispersion), abs=0.00501
        )
        for p, quartile in zip((0.25, 0.5, 0.75), row[7:]):
            assert (
                abs(get_values_within_rank_error(values, p, 1e-4) - quartile).min()
                <= 0.00501
            )


def test_iqr_fences_use_quartiles_within_rank_error(spark, data_dir):
    rows = profiling.quartile_fences(spark, data_dir).collect()
    assert [row.feature for row in rows] == list(MEASURES)
    for row in rows:
        values = load_sorted_values(data_dir, row.feature)
        assert row.n == len(values)
        if not row.n:
            assert set(row[2:]) == {None}
            continue
        assert row.q1 in get_values_within_rank_error(
            values, 0.25, 0.01
        ) and row.q3 in get_values_within_rank_error(values, 0.75, 0.01)
        assert (row.iqr, row.lo, row.hi) == (
            row.q3 - row.q1,
            row.q1 - 1.5 * row.iqr,
            row.q3 + 1.5 * row.iqr,
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = profiling.estimate_distinct_counts(spark, data_dir).collect()
    assert [row.column_name for row in rows] == [*RECORD_TYPES, "*"]
    for row in rows:
        expr = "record" if row.column_name == "*" else row.column_name
        sql = f"SELECT count({expr}) AS n, count(DISTINCT {expr}) AS different FROM student_records AS record"
        (exact,) = run_sql(data_dir, sql).to_pylist()
        assert row.n_values == exact["n"]
        assert row.n_distinct == pytest.approx(exact["different"], rel=0.05)
        assert row.n_distinct <= row.n_values


def test_approx_density_error_is_within_one_percent_of_peak(spark, data_dir):
    curve = charts.density_curve_approx(spark, data_dir).orderBy("point").toArrow()
    values = load_sorted_values(data_dir, "platform_minutes")
    if len(values) < 2:
        assert curve.num_rows == 0
        return
    grid = np.linspace(values[0], values[-1], 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / math.sqrt(math.tau)
    )
    assert curve["x"].to_numpy() == pytest.approx(grid)
    assert curve["density"].to_numpy() == pytest.approx(exact, abs=0.01 * exact.max())


def test_approx_course_quartiles_are_within_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT course_id, feature, list(v ORDER BY v) AS values
        FROM student_records
            UNPIVOT (v FOR feature IN (study_hours, attendance, exam_score, assignment_completion, platform_minutes))
        WHERE isfinite(v) AND course_id IS NOT NULL GROUP BY ALL""",
    )
    expected = {
        (group["course_id"], group["feature"]): np.array(group["values"])
        for group in groups.to_pylist()
    }
    rows = courses.course_quartiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        values = expected[row[:2]]
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        assert row.q1 <= row.median <= row.q3
        for p, quartile in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert quartile in get_values_within_rank_error(values, p, 0.01)
