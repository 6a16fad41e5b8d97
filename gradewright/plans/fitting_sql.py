"""DuckDB SQL for the ridge models fitted on all usable records."""

from gradewright.plans.inputs_sql import USABLE_CTE, ridge_ctes, union
from gradewright.schema import FEATURES


def _ridge_coefficients_sql(weight: str) -> str:
    return f"""
        WITH {USABLE_CTE}, training AS (SELECT *, 1 AS model, {weight} AS weight, 0.01::DOUBLE AS penalty FROM usable),
        {ridge_ctes()}
        {union("SELECT '{c}' AS feature, b_{c} AS coefficient, n AS n_rows FROM ridge", FEATURES)}
        UNION ALL SELECT 'intercept', intercept, n FROM ridge"""


RIDGE_FIT = _ridge_coefficients_sql("1::DOUBLE")

CLASS_WEIGHTED_RIDGE = _ridge_coefficients_sql(
    "1 / count(*) OVER (PARTITION BY final_grade)"
)
