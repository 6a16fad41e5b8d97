"""Z-score scaling: fit column means and standard deviations, then apply them to the same or new data."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from gradewright.frames import collect_summary, with_expressions
from gradewright.functions.numbers import finite
from gradewright.functions.sql import array_of, literal, quote
from gradewright.operators.moments import Moments
from gradewright.operators.profile import column_statistics
from gradewright.operators.skew import with_group_aggregates

Z_SUFFIX = "_z"

# Z-scores of smaller magnitude are treated as floating-point error on a value equal to its group mean.
_NOISE_TOLERANCE = 1e-9


class Scale(NamedTuple):
    mean: float | None
    std: float | None


Scaler = Mapping[str, Scale]


def z_name(column: str) -> str:
    return column + Z_SUFFIX


def fit_scales(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, feature, n, mean, std)`` computed over finite values.

    ``std`` is the sample standard deviation. It is null for fewer than two values, and 1 for a constant column, whose
    z-scores are then 0.
    """
    stats_df = column_statistics(df, columns, by)
    return stats_df.selectExpr(
        *map(quote, by), "feature", "n", "mean", "IF(std = 0, 1D, std) AS std"
    )


def collect_scaler(scales_df: DataFrame) -> Scaler:
    return {row.feature: Scale(row.mean, row.std) for row in collect_summary(scales_df)}


def scaler_from_statistics(column_stats: Mapping[str, Row]) -> Scaler:
    """Build a scaler from ``collect_statistics`` output, with the same values as ``fit_scales``."""
    return {
        column: Scale(stats.mean, 1.0 if stats.std == 0 else stats.std)
        for column, stats in column_stats.items()
    }


def scaler_from_moments(moments: Moments, columns: Sequence[str]) -> Scaler:
    """Build a scaler from the leading columns of ``moments``, with the same values as ``fit_scales``."""
    n = int(moments.n)
    stds = [
        (float(std) * math.sqrt(n / (n - 1)) or 1.0) if n > 1 else None
        for std in moments.std
    ]
    return {
        column: Scale(float(mean), std)
        for column, mean, std in zip(columns, moments.mean, stds)
    }


def select_scales(scaler: Scaler, columns: Sequence[str]) -> Scaler:
    """Return the scales for ``columns``, in the given order."""
    if missing_columns := [column for column in columns if column not in scaler]:
        raise ValueError(f"the scaler lacks the features {missing_columns}")
    return {column: scaler[column] for column in columns}


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Append ``<column>_z`` for every column of the scaler; null where the value is not finite."""
    return with_expressions(
        df,
        {
            z_name(
                column
            ): f"({finite(quote(column))} - {literal(mean)}) / {literal(std)}"
            for column, (mean, std) in scaler.items()
        },
    )


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append z-scores for ``columns`` using means and standard deviations fitted on ``df``."""
    return apply_scaler(df, collect_scaler(fit_scales(df, columns))) if columns else df


def standardise_by_group(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Append z-scores for ``columns`` using per-group means and standard deviations."""
    aggregates, z_exprs = {}, {}
    for i, column in enumerate(columns):
        value = finite(quote(column))
        aggregates |= {
            f"_{name}_{i}": f"{name}({value})" for name in ("min", "max", "avg", "std")
        }
        z = f"try_divide({value} - _avg_{i}, _std_{i})"
        z_exprs[z_name(column)] = f"""CASE
            WHEN {value} IS NULL OR _std_{i} IS NULL THEN NULL
            WHEN _min_{i} = _max_{i} OR abs({z}) < {_NOISE_TOLERANCE} THEN 0D
            ELSE {z}
        END"""
    return with_expressions(
        with_group_aggregates(df, keys, **aggregates), z_exprs
    ).drop(*aggregates)


def compute_scaler_drift(df: DataFrame, scaler: Scaler, by: Sequence[str]) -> DataFrame:
    """Compare each group's mean and standard deviation with the scaler's, in units of the scaler's ``std``."""

    def baseline_expr(statistic: str) -> str:
        entries = (
            f"{literal(column)}, {literal(getattr(scale, statistic))}"
            for column, scale in scaler.items()
        )
        return f"map({', '.join(entries)})[feature]"

    stats_df = column_statistics(df, list(scaler), by).filter("n > 0")
    return stats_df.selectExpr(
        *map(quote, by),
        "feature",
        "n",
        "mean",
        "std",
        f"(mean - {baseline_expr('mean')}) / {baseline_expr('std')} AS mean_shift",
        f"std / {baseline_expr('std')} AS std_ratio",
    )


def assemble_features(
    df: DataFrame, columns: Sequence[str], output_column: str = "features"
) -> DataFrame:
    """Assemble non-null columns into a dense MLlib vector, in the given order."""
    return df.withColumn(
        output_column,
        array_to_vector(expr(array_of(f"double({quote(name)})" for name in columns))),
    )
