"""An ordinal classifier that trains in two passes.

A linear model reduces the features to a single score. Scores are binned into narrow bands, and each band predicts the
most frequent class after kernel smoothing. Class boundaries are learned from the data with no assumptions about their
shape, which makes them robust to a minority of reverse-coded rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import (
    aggregate,
    collect_summary,
    create_local_dataframe,
    filter_finite,
)
from gradewright.functions.numbers import clamp, equal_width_bin
from gradewright.functions.sql import literal, lookup_by_index, quote
from gradewright.operators.moments import Moments
from gradewright.operators.regression import fit_ridge
from gradewright.operators.scoring import LinearModel

CLASSIFIER_SCHEMA = (
    "features array<string>, coefficients array<double>, intercept double, low double, high double,"
    "classes array<int>, probabilities array<double>"
)

_N_BANDS = 256

# Bands cover this many standard deviations on each side of the mean. Other scores are clamped to the outermost bands.
_SCORE_RANGE_STDS = 4

# Weight of the class prior in each band, as a pseudocount. The prior dominates where there is no nearby training data.
_PRIOR_ROWS = 1e-6


@dataclass(frozen=True)
class BandClassifier:
    """Bins ``score`` into equal-width bands from ``low`` to ``high``, each with a predicted class and probability."""

    score: LinearModel
    low: float
    high: float
    classes: list[int]
    probabilities: list[float]

    def classify(self, df: DataFrame, output_column: str = "predicted") -> DataFrame:
        """Add the predicted class and its ``probability``, keeping only rows whose features are all finite."""
        return _with_band(df, self.score, self.low, self.high).selectExpr(
            "* EXCEPT (_band)",
            f"int({lookup_by_index(self.classes, '_band')}) AS {quote(output_column)}",
            f"{lookup_by_index(self.probabilities, '_band')} AS probability",
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        params = (
            self.score.features,
            list(self.score.coefficients.values()),
            self.score.intercept,
        )
        return create_local_dataframe(
            spark,
            [(*params, self.low, self.high, self.classes, self.probabilities)],
            CLASSIFIER_SCHEMA,
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "BandClassifier":
        features, coefficients, intercept, *band_params = df.first()
        return cls(
            LinearModel(dict(zip(features, coefficients)), intercept), *band_params
        )


def fit_classifier(
    df: DataFrame, features: Sequence[str], label: str, moments: Moments
) -> BandClassifier:
    """Fit a classifier for an integer label on ``df``, using precomputed ``moments`` of the features and label."""
    fit = fit_ridge(moments)
    model = LinearModel.from_fit(fit, features)
    score_std = np.sqrt(
        max(fit.coefficients @ moments.covariance[:-1, :-1] @ fit.coefficients, 0)
    )
    low, high = (
        float(moments.mean[-1] + sign * _SCORE_RANGE_STDS * score_std)
        for sign in (-1, 1)
    )

    banded_df = _with_band(filter_finite(df, [label]), model, low, high)
    bands, labels, row_counts = zip(
        *collect_summary(aggregate(banded_df, ["_band", label], n="count(*)"))
    )
    classes, class_indices = np.unique(labels, return_inverse=True)
    counts = np.zeros((_N_BANDS, len(classes)))
    counts[bands, class_indices] = row_counts

    bandwidth = _N_BANDS / (2 * _SCORE_RANGE_STDS) * float(moments.n) ** -0.2 / 2
    distances = np.subtract.outer(np.arange(_N_BANDS), np.arange(_N_BANDS)) / bandwidth
    smoothed_counts = (
        np.exp(-(distances**2) / 2) @ counts
        + _PRIOR_ROWS * counts.sum(axis=0) / counts.sum()
    )
    probabilities = smoothed_counts.max(axis=1) / smoothed_counts.sum(axis=1)
    return BandClassifier(
        model,
        low,
        high,
        classes[smoothed_counts.argmax(axis=1)].tolist(),
        probabilities.tolist(),
    )


def _with_band(df: DataFrame, model: LinearModel, low: float, high: float) -> DataFrame:
    scored_df = filter_finite(df, model.features).selectExpr(
        "*", f"{model.prediction} AS _score"
    )
    band_expr = equal_width_bin(
        clamp("_score", low, high), literal(low), literal(high), _N_BANDS
    )
    return scored_df.selectExpr("* EXCEPT (_score)", f"{band_expr} AS _band")
