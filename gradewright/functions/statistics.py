"""Aggregates that are exact for constant columns.

Merging partial aggregates can give a constant column a variance near 1e-30, and dividing by it produces
meaningless results. Comparing the minimum and maximum detects constant columns reliably.
"""

STABLE_DECIMAL_PLACES = 12


def is_constant(value: str) -> str:
    return f"min({value}) = max({value})"


def mean(value: str) -> str:
    return f"IF({is_constant(value)}, double(min({value})), try_divide(sum(double({value})), count({value})))"


def sample_variance(value: str) -> str:
    """Compute the sample variance, or null for fewer than two values."""
    return f"IF(count({value}) > 1 AND {is_constant(value)}, 0D, var_samp({value}))"


def sample_std(value: str) -> str:
    return f"sqrt({sample_variance(value)})"


def pearson(x: str, y: str) -> str:
    """Compute Pearson correlation on complete pairs. Return null if either is constant, where ``corr`` would raise."""
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return (
        f"IF({is_constant(x)} OR {is_constant(y)}, NULL, {r} / greatest(abs({r}), 1D))"
    )


def rounded_pearson(x: str, y: str) -> str:
    """Round ``pearson`` to nine decimal places.

    Small groups often tie or hit a threshold exactly, and floating-point error must not affect the outcome.
    """
    return f"round({pearson(x, y)}, 9)"


def round_for_comparison(statistic: str) -> str:
    """Round a statistic so that ties and threshold checks do not depend on summation order."""
    return f"round({statistic}, {STABLE_DECIMAL_PLACES})"


def bias(prediction: str, label: str) -> str:
    return f"avg({prediction} - {label})"


def mean_squared_error(prediction: str, label: str) -> str:
    return f"avg(({prediction} - {label}) * ({prediction} - {label}))"


def rmse(prediction: str, label: str) -> str:
    return f"sqrt({mean_squared_error(prediction, label)})"


def r_squared(prediction: str, label: str) -> str:
    """Compute the coefficient of determination, or null for a constant label."""
    return f"IF({is_constant(label)}, NULL, 1 - try_divide({mean_squared_error(prediction, label)}, var_pop({label})))"
