"""Aggregations for scatter plots. Each column pair uses only the rows where both values are finite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradewright.frames import aggregate, collect_summary, unpivot_finite_pairs
from gradewright.functions.numbers import equal_width_bin
from gradewright.functions.sql import lookup_by_index

GRID_CELLS = 50


def _axis_name_exprs(pairs: Sequence[tuple[str, str]]) -> list[str]:
    return [
        f"{lookup_by_index(x for x, _ in pairs)} AS x_column",
        f"{lookup_by_index(y for _, y in pairs)} AS y_column",
    ]


def point_counts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``(x_column, y_column, x, y, n)``, the row count for each distinct point."""
    counts_df = aggregate(
        unpivot_finite_pairs(df, pairs), ["position", "x", "y"], n="count(*)"
    )
    return counts_df.selectExpr(*_axis_name_exprs(pairs), "x", "y", "n")


def grid_counts(
    df: DataFrame, pairs: Sequence[tuple[str, str]], n_bins: int = GRID_CELLS
) -> DataFrame:
    """Bin each column pair into a grid over its own range and return the row count and centroid per non-empty cell."""
    points_df = unpivot_finite_pairs(df, pairs)
    bound_exprs = {
        f"{axis}_{bound}": f"{bound}({axis})"
        for axis in "xy"
        for bound in ("min", "max")
    }
    ranges = {
        row.position: row
        for row in collect_summary(aggregate(points_df, ["position"], **bound_exprs))
    }

    def bin_expr(axis: str) -> str:
        low, high = (
            lookup_by_index(
                ranges[i][f"{axis}_{bound}"] if i in ranges else 0.0
                for i in range(len(pairs))
            )
            for bound in ("min", "max")
        )
        return f"{equal_width_bin(axis, low, high, n_bins)} AS {axis}_cell"

    binned_df = points_df.selectExpr("*", bin_expr("x"), bin_expr("y"))
    counts_df = aggregate(
        binned_df,
        ["position", "x_cell", "y_cell"],
        n="count(*)",
        x_mean="avg(x)",
        y_mean="avg(y)",
    )
    return counts_df.selectExpr(*_axis_name_exprs(pairs), "* EXCEPT (position)")
