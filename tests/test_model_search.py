"""Tests for splits, samples and models with no SQL equivalent, using brute force, invariants or held-out data."""

import math
from collections import Counter

import numpy as np
import pytest

from gradewright.operators.classifier import BandClassifier
from gradewright.plans import diagnostics, features, fitting, validation
from gradewright.plans.cleaning_sql import DISTINCT_COMPLETE_RECORDS
from gradewright.plans.inputs_sql import NUMERIC_COLUMNS, USABLE_CTE, all_finite
from gradewright.schema import MEASURES
from gradewright.sources.tables import read_records
from tests import school
from tests.helpers import (
    as_matrix,
    assert_same_rows,
    fit_reference_ridge,
    sorted_rows,
    run_sql,
)

parametrize_populated_datasets = pytest.mark.parametrize(
    "data_dir", ["small", "medium", "awkward"], indirect=True
)


def load_numeric_matrix(data_dir: str) -> np.ndarray:
    return as_matrix(
        run_sql(
            data_dir,
            f"SELECT {', '.join(NUMERIC_COLUMNS)} FROM student_records WHERE {all_finite(NUMERIC_COLUMNS)}",
        )
    )


@parametrize_populated_datasets
def test_elastic_net_weights_are_optimal(spark, data_dir):
    rows = load_numeric_matrix(data_dir)
    x, y = rows[:, :-1], rows[:, -1]
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    fitted_params = dict(fitting.elastic_net_fit(spark, data_dir).collect())
    weights = np.array([fitted_params[measure] for measure in MEASURES])
    errors = z @ weights + fitted_params["intercept"] - y
    gradient = 2 * z.T @ errors / len(y) + 0.01 / y.std() * weights
    assert errors.mean() == pytest.approx(0, abs=1e-10)
    assert gradient[weights != 0] == pytest.approx(
        -0.01 * np.sign(weights[weights != 0]), abs=1e-10
    )
    assert (abs(gradient[weights == 0]) <= 0.01).all()
    assert fitted_params["term_weeks"] == 0


@parametrize_populated_datasets
def test_forward_selection_matches_brute_force_refit(spark, data_dir):
    rows = load_numeric_matrix(data_dir)

    def compute_rmse(indices: list[int]) -> float:
        coefficients, intercept = fit_reference_ridge(rows[:, [*indices, -1]])
        return math.sqrt(
            np.mean((rows[:, indices] @ coefficients + intercept - rows[:, -1]) ** 2)
        )

    selected, best_rmse = [], rows[:, -1].std()
    for step in features.forward_selection(spark, data_dir).collect():
        selected.append(
            min(
                set(range(len(MEASURES))) - set(selected),
                key=lambda i: compute_rmse([*selected, i]),
            )
        )
        assert (step.step, step.feature, step.rmse) == (
            len(selected),
            MEASURES[selected[-1]],
            pytest.approx(compute_rmse(selected)),
        )
        assert step.rmse < best_rmse * 0.9999
        best_rmse = step.rmse
    assert all(
        compute_rmse([*selected, i]) >= best_rmse * 0.9999
        for i in range(len(MEASURES))
        if i not in selected
    )


@parametrize_populated_datasets
def test_variance_inflation_matches_inverse_correlation_diagonal(spark, data_dir):
    *varying, constant = diagnostics.variance_inflation(spark, data_dir).collect()
    correlations = np.corrcoef(load_numeric_matrix(data_dir)[:, : len(varying)].T)
    assert [row.inflation for row in varying] == pytest.approx(
        np.diag(np.linalg.inv(correlations))
    )
    assert tuple(constant) == ("term_weeks", None, None)


@parametrize_populated_datasets
def test_random_split_is_complete_proportional_and_deterministic(spark, data_dir):
    split_df = validation.random_holdout_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("side"),
        run_sql(data_dir, "SELECT record_id, term, final_grade FROM student_records"),
    )
    assert_same_rows(split_df, validation.random_holdout_split(spark, data_dir))
    pdf = split_df.toPandas().assign(table=0)
    assert set(pdf.side) == {"train", "test"}
    for column in ("table", "term", "final_grade"):
        for _, group in pdf.groupby(column, dropna=False):
            assert (
                abs((group.side == "test").sum() - 0.2 * len(group))
                <= 2 * math.sqrt(len(group)) + 1
            )


@parametrize_populated_datasets
def test_resample_balances_grade_classes(spark, data_dir):
    source = run_sql(data_dir, DISTINCT_COMPLETE_RECORDS)
    sample = fitting.balanced_resample(spark, data_dir).toArrow()
    class_sizes = Counter(source["final_grade"].to_pylist())
    min_size = min(class_sizes.values())
    assert Counter(sample["final_grade"].to_pylist()) == dict.fromkeys(
        class_sizes, min_size
    )
    assert len(set(sorted_rows(sample))) == sample.num_rows and set(
        sorted_rows(sample)
    ) <= set(sorted_rows(source))
    source_counts, sample_counts = (
        Counter(sorted_rows(table.select(["final_grade", "term"])))
        for table in (source, sample)
    )
    for (grade, term), n in source_counts.items():
        assert abs(
            sample_counts[grade, term] - min_size * n / class_sizes[grade]
        ) <= 2.5 * math.sqrt(min_size)


def test_resample_is_independent_of_execution_plan(spark, small_dir, request):
    expected = fitting.balanced_resample(spark, small_dir).toArrow()
    request.getfixturevalue("at_scale")
    assert_same_rows(fitting.balanced_resample(spark, small_dir), expected)


@parametrize_populated_datasets
def test_classifier_accuracy_is_comparable_to_linear_exam_score_baseline(
    spark, data_dir
):
    def load_split(comparison: str, columns: str):
        sql = f"WITH {USABLE_CTE} SELECT {columns} FROM usable WHERE term {comparison} (SELECT max(term) FROM usable)"
        return run_sql(data_dir, sql)

    train, test = (
        as_matrix(load_split(comparison, "exam_score, final_grade"))
        for comparison in "<="
    )
    baseline = np.floor(
        np.polyval(np.polyfit(*train.T, deg=1), test[:, 0]).clip(0, 3) + 0.5
    )
    predictions_df = fitting.grade_classifier(spark, data_dir)
    assert_same_rows(
        predictions_df.select("record_id", "final_grade"),
        load_split("=", "record_id, final_grade"),
    )
    pdf = predictions_df.toPandas()
    assert (pdf.predicted_grade == pdf.final_grade).mean() >= (
        baseline == test[:, 1]
    ).mean() - len(test) ** -0.5
    assert (
        set(pdf.predicted_grade) <= set(train[:, 1])
        and pdf.probability.between(0, 1).all()
    )


def test_classifier_is_calibrated_and_can_be_loaded(spark, medium_dir, tmp_path):
    predictions_df = fitting.grade_classifier(spark, medium_dir, str(tmp_path))
    pdf = predictions_df.toPandas()
    assert pdf.probability.mean() == pytest.approx(
        (pdf.predicted_grade == pdf.final_grade).mean(), abs=0.03
    )
    model = BandClassifier.from_table(spark.read.parquet(str(tmp_path / "classifier")))
    rescored_df = model.classify(
        read_records(spark, medium_dir), "predicted_grade"
    ).select(*predictions_df.columns)
    assert predictions_df.exceptAll(rescored_df).isEmpty()


def test_classifier_has_no_test_label_leakage(spark, tmp_path):
    records = [
        row
        for row in school.make_edge_case_tables()["student_records"]
        if row["term"] and row["term"][-2] == "T"
    ]
    corrupted = [
        (
            row | {"final_grade": 9}
            if row["term"] == "2025-T1" and row["final_grade"]
            else row
        )
        for row in records
    ]
    baseline_df, corrupted_df = (
        fitting.grade_classifier(
            spark, school.write_tables(tmp_path / name, {"student_records": rows})
        )
        for name, rows in (("honest", records), ("tempted", corrupted))
    )
    assert_same_rows(baseline_df.drop("final_grade"), corrupted_df.drop("final_grade"))


@pytest.mark.parametrize(
    ("query", "rows_from_one"),
    [
        (fitting.elastic_net_fit, 13),
        (features.forward_selection, 0),
        (diagnostics.variance_inflation, 12),
        (fitting.balanced_resample, 1),
        (fitting.grade_classifier, 0),
        (validation.random_holdout_split, 1),
    ],
)
def test_handles_empty_and_single_row_input(
    spark, empty_dir, one_row_dir, query, rows_from_one
):
    assert query(spark, empty_dir).count() == 0
    assert query(spark, one_row_dir).count() == rows_from_one
