"""DuckDB SQL for the feature rankings and the models built on them."""

from gradewright.plans.inputs_sql import (
    CLEAN_CTES,
    RIDGE_PREDICTION,
    DEFAULT_WEIGHT_AND_PENALTY,
    USABLE_CTE,
    unpivot_ctes,
    format_per_column,
    error_metrics_sql,
    pearson,
    ridge_ctes,
    union,
    zscores_sql,
)
from gradewright.schema import FEATURES, MEASURES


def _ranking_ctes(source: str) -> str:
    return f"""
        {unpivot_ctes(MEASURES, source)}, ranking AS (
            SELECT row_number() OVER (ORDER BY round(abs(r), 12) DESC, place)::INT AS place, feature, r,
                abs(r) > 0.1 AS selected
            FROM (
                SELECT place, feature, coalesce({pearson("v", "final_grade")}, 0) AS r
                FROM names LEFT JOIN cells USING (place, feature) GROUP BY ALL))"""


TOP_CORRELATIONS = f"WITH {_ranking_ctes('student_records')} SELECT place, feature, r FROM ranking WHERE place <= 10"

SELECT_CLEAN_FEATURES = (
    f"WITH {CLEAN_CTES}, {_ranking_ctes('clean')} SELECT * FROM ranking"
)

_MEAN_RANK = "rank() OVER (PARTITION BY feature ORDER BY {c}) + (count(*) OVER (PARTITION BY feature, {c}) - 1) / 2"

SPEARMAN_CORRELATIONS = f"""
    WITH {unpivot_ctes(MEASURES)},
    ranks (feature, x, y) AS (
        SELECT feature, {format_per_column(_MEAN_RANK, ["v", "final_grade"])} FROM cells WHERE final_grade IS NOT NULL)
    SELECT feature, count(x) AS n, {pearson("x", "y")} AS rho FROM names LEFT JOIN ranks USING (feature) GROUP BY 1"""

_SELECTED_ZSCORE_TEMPLATE = (
    "if((SELECT selected FROM ranking WHERE feature = '{c}'), {c}_z, 0) AS {c}"
)

SELECTED_FEATURE_FIT = f"""
    WITH {CLEAN_CTES}, {_ranking_ctes("clean")},
    training AS MATERIALIZED (
        SELECT 1 AS model, {DEFAULT_WEIGHT_AND_PENALTY}, final_grade, {format_per_column(_SELECTED_ZSCORE_TEMPLATE, MEASURES)}
        FROM (SELECT final_grade, {zscores_sql(MEASURES)} FROM clean)),
    {ridge_ctes(MEASURES)}
    SELECT * FROM ({union("SELECT '{c}' AS feature, b_{c} AS coefficient FROM ridge", MEASURES)})
    WHERE feature IN (SELECT feature FROM ranking WHERE selected)
    UNION ALL SELECT 'intercept', intercept FROM ridge"""

FEATURE_ABLATION = f"""
    WITH {USABLE_CTE},
    variants AS (
        SELECT * REPLACE ({format_per_column("if(model = '{c}', 0, {c}) AS {c}", FEATURES)}), term = max(term) OVER () AS is_last
        FROM (SELECT *, unnest(['none', {format_per_column("'{c}'", FEATURES)}]) AS model FROM usable)),
    training AS (SELECT *, {DEFAULT_WEIGHT_AND_PENALTY} FROM variants WHERE NOT is_last), {ridge_ctes()}
    SELECT model AS left_out, {error_metrics_sql(RIDGE_PREDICTION)}
    FROM variants JOIN ridge USING (model) WHERE is_last GROUP BY 1"""
