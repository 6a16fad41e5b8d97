"""DuckDB SQL equivalents of the model diagnostics."""

from gradewright.plans.inputs_sql import (
    CLEAN_CTES,
    RIDGE_PREDICTION,
    DEFAULT_WEIGHT_AND_PENALTY,
    USABLE_CTE,
    clamp_prediction_sql,
    format_per_column,
    error_metrics_sql,
    pearson,
    ridge_ctes,
    scored,
    student_hash_sql,
    is_train_sql,
    union,
    zscores_sql,
)
from gradewright.schema import FEATURES

COEFFICIENT_STABILITY = f"""
    WITH {CLEAN_CTES},
    standardised AS (
        SELECT student_id, final_grade, {format_per_column("coalesce({c}_z, 0) AS {c}", FEATURES)}, unnest(range(1, 11)) AS model
        FROM (SELECT *, {zscores_sql(FEATURES)} FROM clean)),
    training AS (SELECT *, {DEFAULT_WEIGHT_AND_PENALTY} FROM standardised WHERE {is_train_sql("42 * model")}), {ridge_ctes()}
    SELECT feature, avg(b) AS coefficient_mean, stddev_pop(b) AS coefficient_std
    FROM (
        SELECT 'intercept' AS feature, intercept AS b FROM ridge
        UNION ALL {union("SELECT '{c}_z', b_{c} FROM ridge", FEATURES)})
    GROUP BY 1"""

PREDICTION_CALIBRATION = f"""
    WITH {USABLE_CTE}, {scored("usable")}
    SELECT least(floor({clamp_prediction_sql()} * 12 / 3), 11)::INT AS band, count(*) AS n, avg({clamp_prediction_sql()}) AS mean_prediction,
        avg(final_grade) AS mean_actual
    FROM scored GROUP BY 1"""

_SQUARED_ERROR = f"pow({RIDGE_PREDICTION} - final_grade, 2)"

LEARNING_CURVE = f"""
    WITH {USABLE_CTE}, shares AS (SELECT unnest([0.0625, 0.125, 0.25, 0.5, 1]::DOUBLE[]) AS model),
    sides AS (
        SELECT *, {is_train_sql("42")} AS trains
        FROM usable JOIN shares ON NOT {is_train_sql("42")} OR {student_hash_sql("43")} >= (1 - model) * pow(2, 32)),
    training AS (SELECT *, {DEFAULT_WEIGHT_AND_PENALTY} FROM sides WHERE trains), {ridge_ctes()}
    SELECT model AS share, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
        sqrt(avg({_SQUARED_ERROR}) FILTER (trains)) AS train_rmse,
        sqrt(avg({_SQUARED_ERROR}) FILTER (NOT trains)) AS test_rmse
    FROM shares LEFT JOIN sides USING (model) LEFT JOIN ridge USING (model) GROUP BY 1"""

COURSE_REPAIR_GAIN = f"""
    WITH {USABLE_CTE}, kinds AS (SELECT unnest(['as_stored', 'repaired_by_course']) AS model),
    decisions AS (
        SELECT course_id AS course, round({pearson("exam_score", "final_grade")}, 9) < -0.5 AS reversed
        FROM student_records WHERE {is_train_sql("42")} AND exam_score IS NOT NULL AND final_grade IS NOT NULL GROUP BY 1),
    sides AS (
        SELECT * REPLACE (if(reversed AND model != 'as_stored', 3 - final_grade, final_grade) AS final_grade),
            {is_train_sql("42")} AS trains
        FROM (SELECT *, unnest((SELECT list(model) FROM kinds)) AS model FROM usable)
        LEFT JOIN decisions ON course IS NOT DISTINCT FROM course_id),
    training AS (SELECT *, {DEFAULT_WEIGHT_AND_PENALTY} FROM sides WHERE trains), {ridge_ctes()}
    SELECT model AS grades, coalesce(max(n), 0) AS n_train, count(final_grade) AS n_test, {error_metrics_sql(RIDGE_PREDICTION)}
    FROM kinds LEFT JOIN ridge USING (model) LEFT JOIN (FROM sides WHERE NOT trains) USING (model) GROUP BY 1"""
