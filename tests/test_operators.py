"""Edge-case tests for operators, using tables small enough to verify by hand."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from gradewright.frames import create_local_dataframe, count_values
from gradewright.functions.rows import row_digest
from gradewright.operators import forms
from gradewright.operators.boxes import box_plots
from gradewright.operators.cleaning import clean
from gradewright.operators.columns import numeric_columns, snake_case_columns
from gradewright.operators.correlation import (
    all_correlations,
    pair_correlations,
    rank_features,
)
from gradewright.operators.distributions import choose_bins, density, histogram
from gradewright.operators.duplicates import (
    count_copies,
    count_stored_copies,
    drop_missing,
    duplicate_counts,
)
from gradewright.operators.labels import class_report, repair_coding
from gradewright.operators.profile import missing_counts
from gradewright.operators.scaling import Scale, standardise
from gradewright.operators.scoring import LinearModel
from gradewright.session import settings
from tests.helpers import assert_same_rows, matrix_to_df, sorted_rows


def column(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


def test_nan_is_not_counted_as_missing_but_is_dropped(spark):
    df = column(spark, 1, math.nan, None, math.inf)
    assert sorted_rows(missing_counts(df)) == [("x", "double", 1)]
    assert sorted_rows(drop_missing(df)) == [(1,), (math.inf,)]
    assert sorted_rows(drop_missing(df, infinite_too=True)) == [(1,)]


@pytest.mark.parametrize("keep", [None, ()])
def test_duplicate_counts_and_digests_match_column_equality(spark, keep):
    duplicate_rows = [
        (0.0, "a", "b"),
        (-0.0, "a", "b"),
        (math.nan, None, None),
        (-math.nan, None, None),
    ]
    unique_rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", ""),
        (1, "", "a"),
        (1, "A", ""),
        (None, None, None),
    ]
    df = create_local_dataframe(
        spark, duplicate_rows + unique_rows, "x double, first string, second string"
    )
    assert sorted_rows(duplicate_counts(count_copies(df, keep))) == [(10, 8, 2)]
    assert df.selectExpr(row_digest(df.dtypes)).distinct().count() == 8


@pytest.mark.parametrize("crowded", [False, True])
def test_count_stored_copies_is_exact_regardless_of_filter_saturation(
    spark, request, crowded
):
    if crowded:
        request.getfixturevalue("at_scale")
    duplicate_rows = [
        (0.0, "a", "b"),
        (-0.0, "a", "b"),
        (math.nan, None, None),
        (-math.nan, None, None),
    ]
    hash_collisions = [(1, "a", None), (1, None, "a"), (1, None, "a")]
    unique_rows = [(-0.0, "alone", ""), (None, None, None), (math.inf, "", "")]
    bulk_rows = [(n % 700, "many", None) for n in range(1000)]
    df = create_local_dataframe(
        spark,
        duplicate_rows + hash_collisions + unique_rows + bulk_rows,
        "`x.y` double, first string, second string",
    )
    for keep in (None, ["first"], ()):
        actual, expected = (
            count_fn(df, keep).collect()
            for count_fn in (count_stored_copies, count_copies)
        )
        assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert count_stored_copies(df.limit(0)).collect() == []
    unhashable_df = spark.range(3).selectExpr(
        "map(1, 2) AS pairs", "IF(id = 0, 'a', 'A') COLLATE UTF8_LCASE AS text"
    )
    assert sorted_rows(count_stored_copies(unhashable_df, ())) == [(3,)]


def test_numeric_columns_supports_custom_types_and_snake_cased_names(spark):
    schema = "StudentId bigint, ExamScore int, `Sleep Hours` float, GPA decimal(3, 2), term_weeks double"
    df = snake_case_columns(
        create_local_dataframe(spark, [(1, 1, 1.0, Decimal(1), 1.0)], schema)
    )
    assert numeric_columns(df) == ["exam_score", "term_weeks"]
    assert numeric_columns(df, types=("bigint", "float", "decimal")) == [
        "student_id",
        "sleep_hours",
        "gpa",
    ]


@pytest.mark.parametrize(
    ("grades", "repaired"),
    [((3, 1, 0), (0, 2, 3)), ((2, 0, 1), None), ((0, 1, 3), None), ((2, 2, 2), None)],
)
def test_label_is_reversed_only_strictly_below_threshold(spark, grades, repaired):
    scores = (60, 70, 80)
    df = repair_coding(
        create_local_dataframe(spark, zip(scores, grades), "score int, grade int"),
        "grade",
        "score",
        top=3,
    )
    assert sorted_rows(df) == list(
        zip(scores, repaired, grades) if repaired else zip(scores, grades, [None] * 3)
    )


def test_clean_handles_special_characters_in_column_names(spark):
    rows = [
        (1.0, 1, 0),
        (1.0, 1, 0),
        (2.0, 2, 1),
        (3.0, 3, 1),
        (4.0, 4, 2),
        (99.0, 5, 2),
        (None, 3, 1),
    ]
    result = clean(
        create_local_dataframe(
            spark, rows, "`hours.per week` double, `it's` int, `a``b` int"
        ),
        "a`b",
        "it's",
        top=2,
    )
    assert sorted_rows(result.rows) == [(*row, None) for row in rows[1:5]]
    assert [stage.n_removed for stage in result.funnel().collect()] == [1, 1, 1]
    assert (
        standardise(result.rows, ["hours.per week"]).columns[-1] == "hours.per week_z"
    )


def test_clean_error_lists_invalid_columns(spark):
    with pytest.raises(ValueError, match="grade.*score"):
        clean(
            create_local_dataframe(spark, [("A",)], "grade string"),
            "grade",
            "score",
            top=3,
        )


@pytest.mark.parametrize(("largest", "flagged"), [(3, False), (4, True)])
def test_class_imbalance_is_flagged_only_when_ratio_exceeds_three(
    spark, largest, flagged
):
    report = class_report(column(spark, *[0] * largest, 1, None), "x")
    assert sorted_rows(report) == [
        (1, 1, largest, flagged),
        (0, largest, largest, flagged),
    ]


def test_correlation_skips_incomplete_pairs_and_is_null_for_constant_column(spark):
    df = create_local_dataframe(
        spark,
        zip([1, 2, None, 4], [1, 3, 9, 4], [0.1] * 4),
        "a double, b double, k double",
    )
    assert pair_correlations(df, [("a", "b"), ("k", "b")]) == [
        (3, pytest.approx(13 / 14)),
        (4, None),
    ]


@pytest.mark.parametrize("width", [4, 12])
def test_correlation_matrix_matches_pandas_for_narrow_and_wide_tables(spark, width):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((300, width)) < 0.2, np.nan, rng.normal(1e6, 1, (300, width))
    )
    names = [f"c{i}" for i in range(width)]
    actual = (
        all_correlations(matrix_to_df(spark, values, names), names)
        .toPandas()
        .r.to_numpy()
        .reshape(width, width)
    )
    assert actual == pytest.approx(pd.DataFrame(values).corr().to_numpy(), abs=1e-8)
    assert set(actual.diagonal()) == {1}


def test_rank_features_preserves_tie_order_and_selects_strictly_above_threshold(spark):
    df = matrix_to_df(
        spark,
        np.array([[5, 5, 5], [1, 3, 2], [0.3, 0.2, 0.1], [2, 4, 6], [1, 2, 3]]).T,
        "khndy",
    )
    ranking = rank_features(df, list("khnd"), "y", threshold=0.5).collect()
    assert [(row.feature, row.selected) for row in ranking] == [
        ("n", True),
        ("d", True),
        ("h", False),
        ("k", False),
    ]


def test_constant_column_zscores_are_exactly_zero(spark):
    assert {
        row.x_z for row in standardise(column(spark, *[0.1] * 1000), ["x"]).collect()
    } == {0}


@pytest.mark.parametrize("kind", ["normal", "long tail", "codes", "no spread"])
def test_histogram_matches_numpy(spark, kind):
    rng = np.random.default_rng(0)
    values = {
        "normal": rng.normal(size=5000),
        "long tail": rng.lognormal(0, 3, 500),
        "codes": rng.integers(0, 6, 5000),
        "no spread": np.array([1.0] * 50 + [9.0]),
    }[kind]
    df = matrix_to_df(spark, values[:, None], ["x"])
    bins = histogram(df, choose_bins(df, ["x"])).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins="auto")
    assert [row.n for row in bins] == list(counts)
    assert [row.lo for row in bins] == pytest.approx(edges[:-1])


def test_charts_with_single_outlier(spark):
    df = column(spark, 1, 2, 3, 4, 5, 6, 7, 100).selectExpr("*", "'all' AS group")
    assert [
        row.n
        for row in histogram(df, choose_bins(df, ["x"], count=3))
        .orderBy("bin")
        .collect()
    ] == [7, 0, 1]
    curve = density(df, ["x"]).orderBy("point").collect()
    assert (curve[0].density, curve[199].density) == pytest.approx(
        (0.015363, 0.002225), abs=1e-6
    )
    plots = box_plots(df, ["x"], "group")
    assert sorted_rows(plots.boxes) == [("x", "all", 8, 2.75, 4.5, 6.25, 1, 7)]
    assert sorted_rows(plots.fliers) == [("x", "all", 100, 1)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_forecasts_are_clamped_and_null_for_invalid_fields(spark, ansi):
    expected = {"70": 1.5, " 70\t": 1.5, "7e1": 1.5, "+71.": 1.43, "1e308": 0, "-5": 3}
    expected |= dict.fromkeys([None, "", "abc", "1,5", "nan", "1d", "1e999", "\u0667"])
    model = LinearModel({"score_z": -1.0}, 1.5).on_raw_values(
        {"score": Scale(70.0, 15.0)}
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        requests_df = create_local_dataframe(
            spark, zip(expected, expected), "typed string, score string"
        )
        predictions = forms.score_requests(
            requests_df, ["score"], model, low=0, high=3
        ).collect()
    assert {row.typed: row.prediction for row in predictions} == expected
    assert all(
        (row.prediction is None) == (row.bad_field == "score") for row in predictions
    )


@pytest.mark.parametrize("offset", [0, 10**9])
def test_density_from_value_counts_matches_raw_rows(spark, offset):
    df = spark.range(500).selectExpr(
        f"double({offset} + id * id % 23) AS x", "double(NULL) AS y", "id % 3 AS grade"
    )
    assert_same_rows(
        density(count_values(df, ["x", "y"], "grade"), ["y", "x"]),
        density(df, ["y", "x"]),
    )
