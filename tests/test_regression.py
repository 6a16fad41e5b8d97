"""Tests comparing moments and moment-based models with MLlib and with NumPy on the raw rows."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression

from gradewright.operators.holdouts import repeated_holdouts, with_train_test_split
from gradewright.operators.moments import (
    moments_by_group,
    moments_from_table,
    moments_to_table,
    pool,
    table_moments,
)
from gradewright.operators.regression import (
    evaluate,
    fit_elastic_net,
    fit_ridge,
    fit_ridge_per_key,
)
from gradewright.operators.scaling import (
    assemble_features,
    collect_scaler,
    fit_scales,
    scaler_from_moments,
)
from gradewright.operators.scoring import (
    LinearModel,
    predict,
    predict_labelled,
    regression_metrics,
)
from gradewright.session import settings
from tests.helpers import assert_same_rows, matrix_to_df, fit_reference_ridge

FEATURES = ["a", "b", "noise", "constant"]
COLUMNS = [*FEATURES, "y"]


def make_rows(n: int = 600) -> np.ndarray:
    rng = np.random.default_rng(0)
    a = rng.normal(50, 10, n)
    noise = rng.normal(size=n)
    b = a / 100 + rng.normal(0, 0.1, n)
    return np.column_stack(
        [a, b, noise, np.full(n, 0.1), 0.05 * a - 2 * b + rng.normal(0, 0.1, n)]
    )


@pytest.fixture(scope="module")
def df(spark):
    return matrix_to_df(spark, make_rows(), COLUMNS)


@pytest.mark.parametrize("l1_share", [0.0, 0.5])
def test_fit_and_metrics_match_mllib(df, l1_share):
    assembled_df = assemble_features(df, FEATURES)
    mllib_model = LinearRegression(
        labelCol="y", regParam=0.01, elasticNetParam=l1_share, tol=1e-14
    ).fit(assembled_df)
    moments = table_moments(df, COLUMNS)
    fit = fit_elastic_net(moments, 0.01, l1_share) if l1_share else fit_ridge(moments)
    assert [*fit.coefficients, fit.intercept] == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-6
    )
    assert list(fit.coefficients == 0) == [False, False, bool(l1_share), True]

    predictions_df = mllib_model.transform(assembled_df)
    expected = [
        RegressionEvaluator(labelCol="y", metricName=name).evaluate(predictions_df)
        for name in ("rmse", "r2")
    ]
    metrics_from_rows = regression_metrics(
        predict_labelled(df, LinearModel.from_fit(fit, FEATURES), "y"), "y"
    ).first()
    assert list(evaluate(fit, moments)) == pytest.approx(expected)
    assert [metrics_from_rows.rmse, metrics_from_rows.r2] == pytest.approx(expected)


def test_fit_is_numerically_stable_with_extreme_offsets_and_scales(spark):
    rows = make_rows()
    transformed_rows = rows * [1, 1e-12, 1e12, 1, 1] + [1e9, 0, 0, 1e9, 0]
    fit = fit_ridge(
        table_moments(matrix_to_df(spark, transformed_rows, COLUMNS), COLUMNS)
    )
    assert fit.coefficients * [1, 1e-12, 1e12, 1] == pytest.approx(
        fit_reference_ridge(rows)[0], rel=1e-6, abs=1e-9
    )
    assert fit.coefficients[3] == 0


def test_fit_is_numerically_stable_with_per_group_offsets(spark):
    rows = make_rows()
    offsets = np.resize([0, 1e9, -1e7], len(rows))
    df = matrix_to_df(
        spark, np.column_stack([offsets, rows + offsets[:, None]]), ["offset", *COLUMNS]
    )
    coefficients_by_offset = {
        offset: fit_ridge(moments).coefficients
        for offset, moments in moments_by_group(df, COLUMNS, "offset").items()
    }
    for model in fit_ridge_per_key(df, "offset", FEATURES, "y").collect():
        expected = pytest.approx(
            fit_reference_ridge(rows[offsets == model.offset])[0], abs=1e-6
        )
        assert (
            coefficients_by_offset[model.offset] == expected
            and np.array(model[2:6]) == expected
        )


@pytest.mark.parametrize("width", [1, 10, 25])
def test_moments_match_numpy_for_any_column_count(spark, width):
    rows = np.random.default_rng(0).normal(3, 2, (50, width))
    names = [f"c{i}" for i in range(width)]
    moments = table_moments(matrix_to_df(spark, rows, names), names)
    assert moments.covariance == pytest.approx(np.atleast_2d(np.cov(rows.T, ddof=0)))
    assert [list(moments.low), list(moments.high)] == [
        list(rows.min(axis=0)),
        list(rows.max(axis=0)),
    ]


def test_identical_features_get_equal_coefficients_without_penalty(spark):
    x = np.arange(10.0)
    moments = table_moments(
        matrix_to_df(spark, np.column_stack([x, x, 2 * x + 1]), "aby"), list("aby")
    )
    fit = fit_ridge(moments, penalty=0)
    assert [*fit.coefficients, fit.intercept] == pytest.approx([1, 1, 1])


def test_pooled_group_moments_match_full_table_after_round_trip(spark, df):
    group_moments = moments_by_group(df, COLUMNS, "IF(a > 50, string(b > 0.5), NULL)")
    assert set(group_moments) == {None, "true", "false"}
    pooled_moments = moments_from_table(
        moments_to_table(spark, pool(group_moments.values()))
    )
    rows = make_rows()
    assert pooled_moments.n == len(rows)
    assert pooled_moments.covariance == pytest.approx(np.cov(rows.T, ddof=0))
    for feature, scale in collect_scaler(fit_scales(df, FEATURES)).items():
        assert scaler_from_moments(pooled_moments, FEATURES)[feature] == pytest.approx(
            scale
        )


@pytest.mark.usefixtures("at_scale")
def test_fits_one_model_per_key_across_arrow_batches(spark):
    rows = make_rows(15_000)
    keys = np.where(
        np.arange(len(rows)) % 3 == 0,
        -1,
        np.random.default_rng(1).integers(0, 6000, len(rows)),
    )
    keyed_df = matrix_to_df(
        spark, np.column_stack([keys, rows]), ["key", *COLUMNS], partitions=5
    )
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        models = sorted(fit_ridge_per_key(keyed_df, "key", FEATURES, "y").collect())
    assert [(model.key, model.n) for model in models] == list(
        zip(*np.unique(keys, return_counts=True))
    )
    for model in models:
        coefficients, intercept = fit_reference_ridge(rows[keys == model.key])
        assert model[2:7] == pytest.approx((*coefficients, intercept), abs=1e-7)


def test_single_pass_holdouts_match_separate_splits(df):
    holdouts = repeated_holdouts(df, FEATURES, "y", runs=range(1, 13), key="noise")
    for run in (1, 10, 12):
        split_pdf = with_train_test_split(df, seed=42 * run, key="noise").toPandas()
        train, test = (
            split_pdf[split_pdf.side == split][COLUMNS].to_numpy()
            for split in ("train", "test")
        )
        coefficients, intercept = fit_reference_ridge(train)
        rmse = np.sqrt(
            np.mean((test[:, :-1] @ coefficients + intercept - test[:, -1]) ** 2)
        )
        assert (holdouts[run].n_train, holdouts[run].n_test) == (len(train), len(test))
        assert holdouts[run].metrics.rmse == pytest.approx(rmse)


def test_model_predictions_are_unchanged_by_zscore_round_trip(df):
    moments = table_moments(df, COLUMNS)
    scaler = scaler_from_moments(moments, FEATURES)
    raw_model = LinearModel.from_fit(fit_ridge(moments), FEATURES)
    assert_same_rows(
        predict(df, raw_model.on_zscores(scaler).on_raw_values(scaler)),
        predict(df, raw_model),
    )
