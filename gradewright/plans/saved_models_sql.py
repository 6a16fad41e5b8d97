"""DuckDB SQL equivalents of the plans that store and evaluate saved models."""

from gradewright.plans.inputs_sql import (
    USABLE_CTE,
    all_finite,
    clamp_prediction_sql,
    error_metrics_sql,
    scored,
)
from gradewright.schema import FEATURES

STORE_MODELS = """
    SELECT run, generate_subscripts(features, 1)::INT AS position, unnest(features) AS feature,
        unnest(coefficients) AS coefficient, intercept
    FROM saved_models"""

COEFFICIENT_SUMMARY = """
    SELECT feature, avg(coefficient) AS coefficient_mean, stddev_pop(coefficient) AS coefficient_std
    FROM (
        SELECT unnest(features || ['intercept']) AS feature, unnest(coefficients || [intercept]) AS coefficient
        FROM saved_models)
    GROUP BY 1"""

PREDICT_RECORDS = f"""
    WITH {scored("student_records")}
    SELECT record_id, final_grade, if({all_finite(FEATURES)}, prediction, NULL) AS prediction FROM scored"""

EVALUATE_SAVED_MODELS = f"""
    WITH {USABLE_CTE}, {scored("usable", runs="true")}
    SELECT run, count(prediction) AS n, {error_metrics_sql()} FROM saved_models LEFT JOIN scored USING (run) GROUP BY 1"""

GRADE_CONFUSION = f"""
    WITH {USABLE_CTE}, {scored("usable")}
    SELECT final_grade, round({clamp_prediction_sql()})::INT AS predicted_grade, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY final_grade) AS share
    FROM scored GROUP BY 1, 2"""

LARGEST_RESIDUALS = f"""
    WITH {USABLE_CTE}, {scored("(SELECT DISTINCT * FROM usable WHERE course_id IS NOT NULL)")}
    SELECT course_id, row_number() OVER worst_first::INT AS place, record_id, final_grade, prediction,
        final_grade - prediction AS residual
    FROM scored
    WINDOW worst_first AS (
        PARTITION BY course_id ORDER BY abs(final_grade - prediction) DESC, record_id, final_grade, prediction)
    QUALIFY place <= 3"""
