"""Data for the exploratory charts. Nothing is rendered: each result is a table that any plotting tool can use."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import TOTAL_WEIGHT, aggregate, count_values
from gradewright.operators.boxes import box_plots
from gradewright.operators.columns import preview
from gradewright.operators.correlation import all_correlations
from gradewright.operators.distributions import (
    Bins,
    choose_bins,
    density,
    histogram,
    scale_to_counts,
    whole_number_columns,
)
from gradewright.operators.scatter import grid_counts, point_counts
from gradewright.plans.inputs import clean_records
from gradewright.schema import LABEL, RECORD_TYPES
from gradewright.session import run_concurrently
from gradewright.sources.csv_files import read_csv_columns, write_csv
from gradewright.sources.reports import write_report
from gradewright.sources.scratch import resolve_output_folder, scratch_scope, stage
from gradewright.sources.tables import read_records, write_table

# Columns plotted by each chart type.
HISTOGRAM_COLUMNS = ("study_hours", "attendance", "exam_score")
SCATTER_PAIRS = (
    ("study_hours", LABEL),
    ("attendance", LABEL),
    ("exam_score", LABEL),
    ("study_hours", "exam_score"),
)
BOX_COLUMNS = ("study_hours", "attendance", "assignment_completion", "exam_score")
HEATMAP_COLUMNS = (*BOX_COLUMNS, "motivation", "stress_level", LABEL)

_BOX_STATISTICS = ["q1", "median", "q3", "whisker_lo", "whisker_hi"]

# SQL expressions that map each chart table to (series, x, y, amount).
_COMMON_LAYOUT = {
    "histogram": ("feature", "lo", "hi", "n"),
    "density": ("feature", "x", "NULL", "scaled"),
    "bar": (f"'{LABEL}'", LABEL, "NULL", "n"),
    "scatter": ("x_column || '~' || y_column", "x", "y", "n"),
    "box": ("feature || '~' || statistic", LABEL, "NULL", "value"),
    "flier": ("feature", LABEL, "flier", "n"),
    "heatmap": ("column_a || '~' || column_b", "NULL", "NULL", "r"),
}


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of study hours, attendance and exam score with automatic equal-width bins.

    Returns one row per feature and bin, including empty bins, over all finite values in the raw records.
    """
    records = read_records(spark, data_dir)
    return histogram(records, choose_bins(records, HISTOGRAM_COLUMNS))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Gaussian kernel density estimates, also scaled to overlay the histograms.

    Returns 200 points from each feature's minimum to its maximum. ``scaled`` is in rows per bin.
    """
    records = read_records(spark, data_dir)
    curves, bins = run_concurrently(
        spark,
        lambda: density(records, HISTOGRAM_COLUMNS),
        lambda: choose_bins(records, HISTOGRAM_COLUMNS),
    )
    return scale_to_counts(curves, bins)


def density_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density of ``platform_minutes``, whose cardinality is too high for the exact method.

    Returns 200 points from the minimum to the maximum, each with an error well below 1% of the curve's peak.
    """
    return density(
        read_records(spark, data_dir), ["platform_minutes"], exact=False
    ).drop("feature")


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records at each point of the four scatter plots to avoid overplotting.

    Returns one row per plot and distinct point. For continuous columns, ``scatter_grid`` is much smaller.
    """
    return point_counts(read_records(spark, data_dir), SCATTER_PAIRS)


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the four scatter plots into grids of counts whose size is independent of the record count.

    Returns one row per non-empty cell of a 50 by 50 grid, with the mean position of its records.
    """
    return grid_counts(read_records(spark, data_dir), SCATTER_PAIRS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers of four features for each grade.

    Quartiles are exact and interpolated. Whiskers end at the most extreme value within 1.5 IQR of the box.
    """
    return box_plots(read_records(spark, data_dir), BOX_COLUMNS, LABEL).boxes


def box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers beyond the whiskers of each grade's box plots.

    Returns one row per feature, grade and distinct value, to be plotted with ``box_stats``.
    """
    return box_plots(read_records(spark, data_dir), BOX_COLUMNS, LABEL).fliers


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heatmap's Pearson correlation matrix, using the rows where both columns of a pair are finite.

    Returns one row per ordered pair of six features and the grade. ``r`` is null if either column is constant.
    """
    return all_correlations(read_records(spark, data_dir), HEATMAP_COLUMNS)


def explore(spark: SparkSession, clean_export: str, output_dir: str) -> DataFrame:
    """Read the clean CSV export, write a preview report, and overwrite one table per chart type under ``charts``.

    Accepts any CSV containing the charted columns, with headers such as ``study_hours`` or ``StudyHours`` and
    integer or decimal values. Returns the union of all tables with the schema ``(chart, series, x, y, amount)``.
    """
    return _explore_export(spark, clean_export, output_dir)


def _explore_export(
    spark: SparkSession,
    path: str,
    output_dir: str,
    integer_columns: Collection[str] | None = None,
) -> DataFrame:
    with scratch_scope():
        df = stage(
            read_csv_columns(spark, path, dict.fromkeys(HEATMAP_COLUMNS, "double"))
        )
        charts_df, _ = run_concurrently(
            spark,
            lambda: write_charts(df, output_dir, integer_columns),
            lambda: write_report(preview(df), output_dir, "preview"),
        )
    return charts_df


def write_charts(
    df: DataFrame, output_dir: str, integer_columns: Collection[str] | None = None
) -> DataFrame:
    """Overwrite the chart tables from a materialized DataFrame and return them in the same schema as ``explore``.

    ``integer_columns`` have a minimum bin width of 1. If not given, they are inferred from the values.
    """
    with scratch_scope():
        tables = _build_chart_tables(df, integer_columns)
        write_tasks = (
            partial(write_table, table, f"{output_dir}/charts/{chart}")
            for chart, table in tables.items()
        )
        written = dict(zip(tables, run_concurrently(df.sparkSession, *write_tasks)))
    written["box"] = written["box"].unpivot(
        ["feature", LABEL], _BOX_STATISTICS, "statistic", "value"
    )
    return reduce(
        DataFrame.union,
        (_to_common_layout(chart, table) for chart, table in written.items()),
    )


def _build_chart_tables(
    df: DataFrame, integer_columns: Collection[str] | None
) -> dict[str, DataFrame]:
    """Build one table per chart type. Only the scatter plots and heatmap rescan ``df``; the rest share value counts."""
    value_counts, correlations = run_concurrently(
        df.sparkSession,
        lambda: stage(count_values(df, BOX_COLUMNS, LABEL)),
        lambda: all_correlations(df, HEATMAP_COLUMNS),
    )

    def compute_bins() -> dict[str, Bins]:
        int_cols = (
            whole_number_columns(value_counts, HISTOGRAM_COLUMNS)
            if integer_columns is None
            else integer_columns
        )
        return choose_bins(value_counts, HISTOGRAM_COLUMNS, whole_numbers=int_cols)

    bins, curves, plots = run_concurrently(
        df.sparkSession,
        compute_bins,
        lambda: density(value_counts, HISTOGRAM_COLUMNS),
        lambda: box_plots(value_counts, BOX_COLUMNS, LABEL),
    )
    return {
        "histogram": histogram(value_counts, bins),
        "density": scale_to_counts(curves, bins),
        "bar": aggregate(
            value_counts.dropna(subset=[LABEL]),
            [LABEL],
            n=f"{TOTAL_WEIGHT} DIV {len(BOX_COLUMNS)}",
        ),
        "scatter": point_counts(df, SCATTER_PAIRS),
        "box": plots.boxes,
        "flier": plots.fliers,
        "heatmap": correlations.coalesce(1),
    }


def _to_common_layout(chart: str, table: DataFrame) -> DataFrame:
    series, x, y, amount = _COMMON_LAYOUT[chart]
    numeric_exprs = (
        f"double({x}) AS x",
        f"double({y}) AS y",
        f"double({amount}) AS amount",
    )
    return table.selectExpr(
        f"'{chart}' AS chart", f"{series} AS series", *numeric_exprs
    )


def build_chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploration job: clean the records, export the charted columns and build every chart table.

    Returns the same output as ``explore``. Two-part series names are joined with a tilde.
    """
    folder = resolve_output_folder(spark, output_dir)
    with scratch_scope():
        write_csv(
            clean_records(spark, data_dir, keep=()).select(*HEATMAP_COLUMNS),
            f"{folder}/chart_input",
        )
    integer_columns = [
        column for column in HISTOGRAM_COLUMNS if RECORD_TYPES[column] == "int"
    ]
    return _explore_export(spark, f"{folder}/chart_input", folder, integer_columns)
