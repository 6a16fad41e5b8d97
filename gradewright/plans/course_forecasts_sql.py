"""DuckDB SQL equivalent of the per-course forecast plan."""

from gradewright.plans.inputs_sql import (
    REQUEST_CTES,
    RIDGE_PREDICTION,
    DEFAULT_WEIGHT_AND_PENALTY,
    USABLE_CTE,
    clamp_prediction_sql,
    ridge_ctes,
)

COURSE_FORECASTS = f"""
    WITH {USABLE_CTE}, {REQUEST_CTES},
    large AS (SELECT course_id, course_id::TEXT AS model FROM usable GROUP BY ALL HAVING count(course_id) >= 100),
    training AS (
        SELECT *, {DEFAULT_WEIGHT_AND_PENALTY} FROM usable JOIN large USING (course_id)
        UNION ALL BY NAME SELECT *, 'pooled' AS model, {DEFAULT_WEIGHT_AND_PENALTY} FROM usable),
    {ridge_ctes()}
    SELECT request_id, if(large.model IS NULL, 'pooled', 'course') AS model, coalesce(n, 0) AS n_train,
        round({clamp_prediction_sql(RIDGE_PREDICTION)}, 2) AS prediction, bad_field
    FROM requests LEFT JOIN large USING (course_id) LEFT JOIN ridge ON ridge.model = coalesce(large.model, 'pooled')"""
