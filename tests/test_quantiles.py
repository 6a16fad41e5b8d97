"""Tests comparing exact quantiles and outlier fences with an in-memory sort on edge-case columns."""

import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewright.operators.outliers import (
    Fence,
    apply_fences,
    remove_outliers,
    sequential_fences,
    remove_outliers_iteratively,
)
from gradewright.operators.quantiles import QUARTILES, column_quantiles
from tests.helpers import matrix_to_df


def make_edge_case_columns(n: int = 3001) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "smooth": rng.normal(size=n),
        "far from zero": 1e12 + rng.normal(size=n),
        "adjacent doubles": 1 + rng.integers(0, 50, n) * sys.float_info.epsilon,
        "subnormal": rng.integers(-5000, 5000, n) * 5e-324,
        "every magnitude": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n),
        "huge": rng.uniform(-1, 1, n) * sys.float_info.max,
        "mostly `one` value": np.where(
            rng.random(n) < 0.6, 7.25, rng.normal(7.25, 1e-6, n)
        ),
        "two.clumps": rng.choice([-1e9, 1e9], n) + rng.normal(size=n),
    }


def compute_exact_quartiles(values: np.ndarray) -> list[float]:
    return [
        float(np.sort(values)[math.ceil(p * len(values)) - 1]) for p in (0.25, 0.75)
    ]


def compute_reference_fences(matrix: np.ndarray, names: list[str]) -> list[Fence]:
    fences = []
    for i, name in enumerate(names):
        if len(matrix):
            fences.append(Fence(name, *compute_exact_quartiles(matrix[:, i])))
            matrix = matrix[
                (matrix[:, i] >= fences[-1].lo) & (matrix[:, i] <= fences[-1].hi)
            ]
    return fences


@pytest.mark.parametrize("partitions", [1, 7])
def test_quantiles_are_exact_for_edge_cases_regardless_of_partitioning(
    spark, partitions
):
    columns = make_edge_case_columns()
    df = matrix_to_df(
        spark, np.column_stack(list(columns.values())), columns, partitions
    )
    for name, actual in column_quantiles(df, list(columns)).items():
        values = columns[name]
        assert (actual.n, actual.minimum, actual.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert actual.observed == tuple(
            np.quantile(values, QUARTILES, method="inverted_cdf")
        ), name
        assert actual.interpolated == pytest.approx(
            tuple(np.quantile(values, QUARTILES)), rel=1e-15
        ), name


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=30
    )
)
def test_observed_quantiles_of_arbitrary_doubles(spark, values):
    actual = column_quantiles(
        matrix_to_df(spark, np.array([values]).T, ["x"]), ["x"], (0.0, 0.25, 0.75, 1.0)
    )["x"]
    assert list(actual.observed) == [
        min(values),
        *compute_exact_quartiles(np.array(values)),
        max(values),
    ]


@pytest.mark.parametrize("seed", range(8))
def test_sequential_fences_match_column_by_column_reference(spark, seed):
    """Columns share a heavy-tailed component, so filtering one shifts the quartiles of later columns."""
    rng = np.random.default_rng(seed)
    n = int(rng.choice([9, 60, 2000]))
    matrix = rng.standard_cauchy((n, 1)) + rng.standard_t(2, (n, 6))
    matrix = np.column_stack(
        [column.round(rng.choice([-1, 0, 0, 1, 9])) for column in matrix.T]
    )
    matrix[rng.random(matrix.shape) < 0.02] = np.inf
    names = list("abcdef")
    assert sequential_fences(
        matrix_to_df(spark, matrix, names), names
    ) == compute_reference_fences(matrix, names)


def test_sequential_fences_on_wide_table(spark):
    matrix = np.random.default_rng(1).poisson(3, (500, 40)).astype(float)
    names = [f"c{i}" for i in range(40)]
    assert sequential_fences(
        matrix_to_df(spark, matrix, names), names
    ) == compute_reference_fences(matrix, names)


@pytest.mark.parametrize(
    "first",
    [[1, 2, math.inf, math.inf], [-math.inf, -math.inf, 0, math.inf], [math.inf] * 4],
)
def test_sequential_fences_with_infinite_quartiles(spark, first):
    matrix = np.array([first, [1, 2, 3, 50], [4, 4, 4, 4]]).T
    assert sequential_fences(
        matrix_to_df(spark, matrix, "abc"), list("abc")
    ) == compute_reference_fences(matrix, list("abc"))


def test_outlier_removal_depends_on_column_order(spark):
    df = matrix_to_df(
        spark,
        np.array([[1, 2, 3, 4, 5, 6, 7, 100], [1, 4, 4, 5, 5, 5, 6, 0]]).T,
        ["a", "b"],
    )

    def collect_inliers(column_order: list[str]) -> list[int]:
        return sorted(
            row.a
            for row in apply_fences(df, sequential_fences(df, column_order)).collect()
        )

    assert collect_inliers(["a", "b"]) == [2, 3, 4, 5, 6, 7]
    assert collect_inliers(["b", "a"]) == [1, 2, 3, 4, 5, 6, 7]


def test_fences_are_inclusive_and_apply_with_zero_iqr(spark):
    df = matrix_to_df(
        spark,
        np.array([[-1, 2, 2, 3, 4, 4, 7, 7.5], [0, 1, 1, 1, 1, 1, 1, 1]]).T,
        ["edge", "flag"],
    )
    assert sorted(row.edge for row in remove_outliers(df, "edge").collect()) == [
        -1,
        2,
        2,
        3,
        4,
        4,
        7,
    ]
    assert {row.flag for row in remove_outliers(df, "flag").collect()} == {1}


def test_iterative_outlier_removal_runs_until_convergence(spark):
    values = 3.0 ** np.arange(200)
    remaining_df, iteration_counts = remove_outliers_iteratively(
        matrix_to_df(spark, values[:, None], ["x"]), ["x"]
    )
    for n_before, n_removed in iteration_counts:
        inliers = values[values <= Fence("x", *compute_exact_quartiles(values)).hi]
        assert (n_before, n_removed) == (len(values), len(values) - len(inliers))
        values = inliers
    assert len(iteration_counts) > 12 and iteration_counts[-1][1] == 0
    assert remaining_df.count() == len(values)
