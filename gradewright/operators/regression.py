"""Regularised least squares computed from ``Moments`` whose last column is the label.

The objective matches MLlib's ``LinearRegression``. With weights w = std(x) * coefficient and an unpenalised intercept:

    MSE + 2 * penalty * l1_ratio * sum(|w|) + penalty * (1 - l1_ratio) / std(y) * sum(w^2)

Here std is the population standard deviation. A constant feature gets coefficient 0, and all coefficients are 0 if
the label is constant.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gradewright.functions.sql import to_ddl_schema
from gradewright.operators.moments import Moments, map_group_moments

# Regularisation strength for standardised features.
DEFAULT_PENALTY = 0.01

_CONVERGENCE_TOLERANCE = 1e-14
_MAX_ITERATIONS = 100_000


class LinearFit(NamedTuple):
    """Coefficients in the original feature units and an intercept, for one model or a batch of models."""

    coefficients: np.ndarray
    intercept: np.ndarray


class Metrics(NamedTuple):
    rmse: float | None
    r2: float | None


def fit_ridge(moments: Moments, penalty: float = DEFAULT_PENALTY) -> LinearFit:
    """Fit ridge regression by solving the normal equations, for one set of moments or a batch."""
    gram, rhs = _build_normal_equations(moments, penalty)
    weights = (
        np.linalg.solve(gram, rhs[..., None])
        if penalty
        else np.linalg.pinv(gram) @ rhs[..., None]
    )
    return _unscale_weights(moments, weights[..., 0])


def fit_elastic_net(
    moments: Moments, penalty: float = DEFAULT_PENALTY, l1_ratio: float = 0.5
) -> LinearFit:
    """Fit an elastic net by coordinate descent (Friedman, Hastie and Tibshirani, 2010).

    Weights eliminated by the L1 penalty are exactly 0.
    """
    gram, rhs = _build_normal_equations(moments, penalty * (1 - l1_ratio))
    threshold = penalty * l1_ratio
    weights = np.zeros_like(rhs)
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for j, row in enumerate(gram):
            partial_cov = rhs[j] - row @ weights + row[j] * weights[j]
            weights[j] = (
                (partial_cov - np.copysign(threshold, partial_cov)) / row[j]
                if abs(partial_cov) > threshold
                else 0.0
            )
        if np.allclose(
            weights,
            previous_weights,
            rtol=0,
            atol=_CONVERGENCE_TOLERANCE * moments.std[-1],
        ):
            return _unscale_weights(moments, weights)
    raise ArithmeticError(
        "the elastic net did not converge; raise the penalty or drop nearly equal features"
    )


def _build_normal_equations(
    moments: Moments, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regularised feature correlation matrix and the covariances of the feature z-scores with the label."""
    scale = _safe_stds(moments)
    ridge = (l2_penalty / scale[..., -1, None, None]) * np.eye(scale.shape[-1] - 1)
    return (
        moments.correlation[..., :-1, :-1] + ridge,
        moments.covariance[..., :-1, -1] / scale[..., :-1],
    )


def _unscale_weights(moments: Moments, weights: np.ndarray) -> LinearFit:
    coefficients = (
        np.where(
            moments.std[..., :-1] > 0, weights / _safe_stds(moments)[..., :-1], 0.0
        )
        + 0.0
    )
    return LinearFit(
        coefficients,
        moments.mean[..., -1] - (coefficients * moments.mean[..., :-1]).sum(axis=-1),
    )


def _safe_stds(moments: Moments) -> np.ndarray:
    return np.where(moments.std > 0, moments.std, 1.0)


def mean_squared_error(fit: LinearFit, moments: Moments) -> np.ndarray:
    """Compute the MSE of unclamped predictions from ``moments``, as residual variance plus squared mean residual."""
    residual_weights = np.concatenate(
        [fit.coefficients, np.full((*fit.coefficients.shape[:-1], 1), -1.0)], axis=-1
    )
    variance = np.einsum(
        "...i,...ij,...j->...", residual_weights, moments.covariance, residual_weights
    )
    return (
        np.maximum(variance, 0)
        + (fit.intercept + (residual_weights * moments.mean).sum(axis=-1)) ** 2
    )


def evaluate(fit: LinearFit | None, moments: Moments | None) -> Metrics:
    """Compute RMSE and R-squared, using the label mean of the evaluated rows as the baseline.

    Both are None if there is no fit or no data. R-squared is also None if the label is constant.
    """
    if fit is None or moments is None:
        return Metrics(None, None)
    mse = float(mean_squared_error(fit, moments))
    variance = float(moments.covariance[-1, -1])
    return Metrics(mse**0.5, 1 - mse / variance if variance else None)


def select_forward(
    moments: Moments, min_gain: float = 1e-4, penalty: float = DEFAULT_PENALTY
) -> list[tuple[int, float]]:
    """Greedily add the feature that lowers RMSE most, while the relative improvement exceeds ``min_gain``.

    Returns each selected feature's index and the RMSE after adding it. Ties go to the lower index.
    """
    label_idx = len(moments.mean) - 1
    steps: list[tuple[int, float]] = []
    current_rmse = label_std = float(moments.std[label_idx])
    while label_std and len(selected := [i for i, _ in steps]) < label_idx:
        candidates = {
            i: moments.of_columns([*selected, i, label_idx])
            for i in range(label_idx)
            if i not in selected
        }
        rmses = {
            i: evaluate(fit_ridge(subset, penalty), subset).rmse
            for i, subset in candidates.items()
        }
        best_idx = min(rmses, key=lambda i: round(rmses[i] / label_std, 12))
        if current_rmse - rmses[best_idx] <= min_gain * current_rmse:
            break
        current_rmse = rmses[best_idx]
        steps.append((best_idx, current_rmse))
    return steps


def fit_ridge_per_key(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit one ridge model per key, returning ``(key, n, b_<feature>..., intercept, rmse)`` with its training RMSE."""
    coef_names = [f"b_{feature}" for feature in features]

    def fit_batch(moments: Moments) -> dict[str, np.ndarray]:
        fit = fit_ridge(moments, penalty)
        rmse = np.sqrt(mean_squared_error(fit, moments))
        return {
            "n": moments.n,
            **dict(zip(coef_names, fit.coefficients.T)),
            "intercept": fit.intercept,
            "rmse": rmse,
        }

    schema = to_ddl_schema(
        {"n": "bigint", **dict.fromkeys([*coef_names, "intercept", "rmse"], "double")}
    )
    return map_group_moments(df, [*features, label], key, fit_batch, schema)
