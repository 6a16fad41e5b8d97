"""Scoring and evaluation of linear models. Models compile to SQL expressions, so no joins are needed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from gradewright.frames import (
    aggregate,
    aggregate_columns,
    filter_finite,
    with_expressions,
)
from gradewright.functions import statistics
from gradewright.functions.numbers import clamp, equal_width_bin, is_finite
from gradewright.functions.sql import all_of, literal, quote
from gradewright.operators.regression import LinearFit
from gradewright.operators.scaling import Z_SUFFIX, Scale, Scaler, select_scales, z_name

_IDENTITY_SCALE = Scale(0.0, 1.0)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with coefficients by input column, in feature order. ``scaler``, if set, standardises inputs."""

    coefficients: Mapping[str, float]
    intercept: float
    scaler: Scaler | None = None

    @classmethod
    def from_fit(cls, fit: LinearFit, features: Sequence[str]) -> "LinearModel":
        return cls(
            dict(zip(features, fit.coefficients.tolist(), strict=True)),
            float(fit.intercept),
        )

    @property
    def features(self) -> list[str]:
        return list(self.coefficients)

    @property
    def prediction(self) -> str:
        """SQL expression for the raw prediction. Terms are sorted by name so feature order cannot affect rounding."""
        terms = [literal(self.intercept)]
        for feature, coefficient in sorted(self.coefficients.items()):
            mean, std = map(literal, _get_feature_scale(self.scaler, feature))
            terms.append(
                f"{literal(coefficient)} * ({quote(feature)} - {mean}) / {std}"
            )
        return f"({' + '.join(terms)})"

    def on_raw_values(self, scaler: Scaler) -> "LinearModel":
        """Convert a model on ``<column>_z`` features to an equivalent model on the raw columns."""
        coefficients = {
            feature.removesuffix(Z_SUFFIX): value
            for feature, value in self.coefficients.items()
        }
        return replace(
            self,
            coefficients=coefficients,
            scaler=select_scales(scaler, list(coefficients)),
        )

    def on_zscores(self, scaler: Scaler) -> "LinearModel":
        """Convert a model on raw columns to an equivalent model on ``<column>_z`` features."""
        coefficients, intercept = self.to_fit(self.features)
        means, stds = _means_and_stds(scaler, self.features)
        fit = LinearFit(coefficients * stds, intercept + coefficients @ means)
        return LinearModel.from_fit(fit, [z_name(feature) for feature in self.features])

    def to_fit(self, features: Sequence[str]) -> LinearFit:
        """Return the equivalent fit in unscaled units. ``features`` must be the model's features, in any order."""
        means, stds = _means_and_stds(self.scaler, features)
        coefficients = (
            np.array([self.coefficients[feature] for feature in features]) / stds
        )
        return LinearFit(coefficients, self.intercept - coefficients @ means)


def _get_feature_scale(scaler: Scaler | None, feature: str) -> Scale:
    mean, std = scaler[feature] if scaler else _IDENTITY_SCALE
    # A scaler fitted on one row has no standard deviation. Using 1 is safe because that fit's coefficients are all 0.
    return Scale(mean, std or 1.0)


def _means_and_stds(scaler: Scaler | None, features: Sequence[str]) -> np.ndarray:
    return np.reshape(
        [_get_feature_scale(scaler, feature) for feature in features], (-1, 2)
    ).T


def predict(df: DataFrame, model: LinearModel) -> DataFrame:
    """Append the unclamped ``prediction``; null unless all features are finite."""
    all_finite = all_of(is_finite(quote(feature)) for feature in model.features)
    return df.selectExpr(
        "*", f"IF({all_finite}, {model.prediction}, NULL) AS prediction"
    )


def predict_labelled(df: DataFrame, model: LinearModel, label: str) -> DataFrame:
    """Filter to rows with finite features and label, and append ``prediction``."""
    return filter_finite(df, [*model.features, label]).selectExpr(
        "*", f"{model.prediction} AS prediction"
    )


def _error_metric_exprs(prediction: str, label: str) -> dict[str, str]:
    return {
        "n": "count(*)",
        "bias": statistics.bias(prediction, label),
        "rmse": statistics.rmse(prediction, label),
        "r2": statistics.r_squared(prediction, label),
    }


def regression_metrics(
    predictions_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, n, bias, rmse, r2)`` for ``predict_labelled`` output. R-squared uses the evaluated rows' mean."""
    return aggregate(
        predictions_df, by, **_error_metric_exprs("prediction", quote(label))
    )


def compare_models(
    df: DataFrame, models: Mapping[int, LinearModel], label: str
) -> DataFrame:
    """Return ``(run, n, bias, rmse, r2)`` per model, in a single pass over the rows that every model can score."""
    features = sorted(
        {feature for model in models.values() for feature in model.features}
    )
    prediction_exprs = {
        f"_run_{run}": model.prediction for run, model in models.items()
    }
    predictions_df = with_expressions(
        filter_finite(df, [*features, label]), prediction_exprs
    )
    metrics_df = aggregate_columns(
        predictions_df,
        models,
        lambda run: _error_metric_exprs(f"_run_{run}", quote(label)),
        name="run",
    )
    return with_expressions(metrics_df, {"run": "bigint(run)"})


def compute_confusion_matrix(
    predictions_df: DataFrame,
    label: str,
    low: int,
    high: int,
    output_column: str = "predicted",
) -> DataFrame:
    """Return ``(label, output_column, n, share)``: per-label counts of predictions rounded into ``[low, high]``."""
    class_expr = (
        f"int(floor({clamp('prediction', low, high)} + 0.5D)) AS {quote(output_column)}"
    )
    counts_df = aggregate(
        predictions_df.selectExpr(quote(label), class_expr),
        [label, output_column],
        n="count(*)",
    )
    return counts_df.selectExpr(
        "*", f"n / sum(n) OVER (PARTITION BY {quote(label)}) AS share"
    )


def compute_calibration(
    predictions_df: DataFrame, label: str, low: float, high: float, n_bins: int
) -> DataFrame:
    """Return ``(band, n, mean_prediction, mean_actual)`` per equal-width bin of predictions clamped to label range."""
    clamped_df = predictions_df.selectExpr(
        quote(label), f"{clamp('prediction', low, high)} AS prediction"
    )
    binned_df = clamped_df.selectExpr(
        "*",
        f"{equal_width_bin('prediction', literal(low), literal(high), n_bins)} AS band",
    )
    return aggregate(
        binned_df,
        ["band"],
        n="count(*)",
        mean_prediction="avg(prediction)",
        mean_actual=f"avg({quote(label)})",
    )


def predict_ensemble(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Append the models' mean ``prediction``, ``lowest``, ``highest`` and population standard deviation ``spread``."""
    prediction_exprs = {
        f"_vote_{i}": model.prediction for i, model in enumerate(models)
    }
    summary_exprs = {
        "prediction": " + ".join(
            f"{column} / {len(prediction_exprs)}" for column in prediction_exprs
        ),
        "lowest": f"least({', '.join(prediction_exprs)}, NULL)",
        "highest": f"greatest({', '.join(prediction_exprs)}, NULL)",
    }
    # Normalise deviations by the range before squaring to avoid overflow on extreme inputs.
    scaled_deviations = [
        f"try_divide({column} - prediction, highest - lowest)"
        for column in prediction_exprs
    ]
    sum_of_squares = " + ".join(
        f"{deviation} * {deviation}" for deviation in scaled_deviations
    )
    spread_expr = f"coalesce((highest - lowest) * sqrt(({sum_of_squares}) / {len(prediction_exprs)}), 0D) AS spread"
    return (
        with_expressions(with_expressions(df, prediction_exprs), summary_exprs)
        .selectExpr("*", spread_expr)
        .drop(*prediction_exprs)
    )
