"""DuckDB SQL equivalents of the chart plans."""

from collections.abc import Iterable
from itertools import product

from gradewright.plans.charts import (
    BOX_COLUMNS,
    HEATMAP_COLUMNS,
    HISTOGRAM_COLUMNS,
    SCATTER_PAIRS,
)
from gradewright.plans.inputs_sql import CLEAN_CTES, unpivot_ctes, pearson

_IS_INTEGER = "feature = 'exam_score'"


def _bin_ctes(source: str, is_integer_expr: str) -> str:
    return f"""
        {unpivot_ctes(HISTOGRAM_COLUMNS, source)},
        shapes AS (
            SELECT feature, count(*) AS total, min(v) AS low, max(v) - min(v) AS extent,
                quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr, stddev_samp(v) * pow(total, -0.2) AS h,
                least(if(iqr > 0, extent * pow(total, 1 / 3) / (2 * iqr), NULL), 2 * sqrt(total)) AS by_spread,
                ceil(greatest(1 + log2(total), by_spread)) AS wanted, {is_integer_expr} AS is_whole
            FROM cells GROUP BY feature),
        bins AS (
            SELECT *, if(extent = 0, 1, if(is_whole, least(wanted, extent), wanted))::INT AS k
            FROM shapes)"""


def _histograms_sql(source: str, is_integer_expr: str = _IS_INTEGER) -> str:
    return f"""
        WITH {_bin_ctes(source, is_integer_expr)}, filled AS (
            SELECT feature, if(extent = 0, 0, least(floor((v - low) * k / extent), k - 1)) AS bin, count(*) AS n
            FROM cells JOIN bins USING (feature) GROUP BY ALL)
        SELECT feature, bin::INT AS bin, if(extent = 0, low - 0.5, low + bin * extent / k) AS lo,
            if(extent = 0, low + 0.5, low + (bin + 1) * extent / k) AS hi, coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range(k)) AS bin FROM bins) LEFT JOIN filled USING (feature, bin)"""


def _density_curves_sql(source: str, is_integer_expr: str = _IS_INTEGER) -> str:
    return f"""
        WITH {_bin_ctes(source, is_integer_expr)},
        grid AS (SELECT *, low + point * extent / 199 AS x FROM (SELECT *, unnest(range(200)) AS point FROM bins)),
        heights AS (
            SELECT feature, point::INT AS point, x, total * extent / k AS rows_per_bin,
                avg(exp(-pow((x - v) / h, 2) / 2) / sqrt(2 * pi()) / h) AS height
            FROM grid JOIN cells USING (feature) WHERE extent > 0 GROUP BY ALL)
        SELECT feature, point, x, if(height < 1e-12, 0, height) AS density, density * rows_per_bin AS scaled
        FROM heights"""


def _points_sql(source: str, pairs: Iterable[tuple[str, str]] = SCATTER_PAIRS) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{x}' AS x_column, '{y}' AS y_column, {x}::DOUBLE AS x, {y}::DOUBLE AS y
        FROM {source} WHERE isfinite({x}) AND isfinite({y})"""
        for x, y in pairs
    )


def _scatter_points_sql(source: str) -> str:
    return f"SELECT *, count(*) AS n FROM ({_points_sql(source)}) GROUP BY ALL"


def _box_plot_ctes(source: str) -> str:
    return f"""
        WITH {unpivot_ctes(BOX_COLUMNS, source)}, boxed AS (
            SELECT feature, final_grade, v, quantile_cont(v, 0.25) OVER box AS q1, median(v) OVER box AS median,
                quantile_cont(v, 0.75) OVER box AS q3,
                v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
            FROM cells WHERE final_grade IS NOT NULL WINDOW box AS (PARTITION BY feature, final_grade))"""


def _box_stats_sql(source: str) -> str:
    return f"""{_box_plot_ctes(source)}
        SELECT feature, final_grade, count(*) AS n, q1, median, q3, least(min(v) FILTER (inside), q1) AS whisker_lo,
            greatest(max(v) FILTER (inside), q3) AS whisker_hi
        FROM boxed GROUP BY feature, final_grade, q1, median, q3"""


def _box_fliers_sql(source: str) -> str:
    return f"""{_box_plot_ctes(source)}
        SELECT feature, final_grade, v AS flier, count(*) AS n FROM boxed WHERE NOT inside GROUP BY ALL"""


def _correlation_matrix_sql(source: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, {pearson("x", "y")} AS r
        FROM ({_points_sql(source, [(a, b)])})"""
        for a, b in product(HEATMAP_COLUMNS, repeat=2)
    )


def all_charts_sql(source: str, is_integer_expr: str = _IS_INTEGER) -> str:
    return f"""
        SELECT 'histogram' AS chart, feature AS series, lo AS x, hi AS y, n::DOUBLE AS amount
            FROM ({_histograms_sql(source, is_integer_expr)})
        UNION ALL SELECT 'density', feature, x, NULL, scaled FROM ({_density_curves_sql(source, is_integer_expr)})
        UNION ALL SELECT 'bar', 'final_grade', final_grade, NULL, count(*)
            FROM {source} WHERE final_grade IS NOT NULL GROUP BY final_grade
        UNION ALL SELECT 'scatter', x_column || '~' || y_column, x, y, n FROM ({_scatter_points_sql(source)})
        UNION ALL SELECT 'box', feature || '~' || statistic, final_grade, NULL, amount
            FROM ({_box_stats_sql(source)}) UNPIVOT (amount FOR statistic IN (q1, median, q3, whisker_lo, whisker_hi))
        UNION ALL SELECT 'flier', feature, final_grade, flier, n FROM ({_box_fliers_sql(source)})
        UNION ALL SELECT 'heatmap', column_a || '~' || column_b, NULL, NULL, r FROM ({_correlation_matrix_sql(source)})"""


HISTOGRAMS = _histograms_sql("student_records")
DENSITY_CURVES = _density_curves_sql("student_records")
SCATTER_POINTS = _scatter_points_sql("student_records")
BOX_STATS = _box_stats_sql("student_records")
BOX_FLIERS = _box_fliers_sql("student_records")
CORRELATION_MATRIX = _correlation_matrix_sql("student_records")

SCATTER_GRID = f"""
    WITH ranged AS (
        SELECT *, min(x) OVER plot AS x0, max(x) OVER plot AS x1, min(y) OVER plot AS y0, max(y) OVER plot AS y1
        FROM ({_points_sql("student_records")}) WINDOW plot AS (PARTITION BY x_column, y_column))
    SELECT x_column, y_column, if(x0 = x1, 0, least(floor((x - x0) * 50 / (x1 - x0)), 49))::INT AS x_cell,
        if(y0 = y1, 0, least(floor((y - y0) * 50 / (y1 - y0)), 49))::INT AS y_cell,
        count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean
    FROM ranged GROUP BY ALL"""

BUILD_CHART_TABLES = f"WITH {CLEAN_CTES} {all_charts_sql('clean')}"
