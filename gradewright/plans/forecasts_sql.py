"""DuckDB SQL for forecasts, request validation and forecast accuracy."""

from gradewright.plans.inputs_sql import (
    REQUEST_CTES,
    TRIM_TEMPLATE,
    unpivot_ctes,
    clamp_prediction_sql,
    number,
    scored,
    union,
)
from gradewright.schema import FEATURES

SCORE_REQUEST_BATCH = f"""
    WITH {REQUEST_CTES}, {scored("requests")}
    SELECT request_id, round({clamp_prediction_sql()}, 2) AS prediction, bad_field FROM scored"""

REQUEST_FIELD_ERRORS = union(
    f"""
    SELECT '{{c}}' AS field, count({number(TRIM_TEMPLATE)}) AS n_valid, count(*) - count(nullif({TRIM_TEMPLATE}, '')) AS n_blank,
        count(*) - n_valid - n_blank AS n_malformed
    FROM (SELECT DISTINCT * FROM score_requests)""",
    FEATURES,
)

ENSEMBLE_FORECASTS = f"""
    WITH {REQUEST_CTES}, {scored("valid", runs="true")},
    sized AS (SELECT *, greatest(1, max(abs(prediction)) OVER (PARTITION BY request_id)) AS unit FROM scored)
    SELECT request_id, {clamp_prediction_sql("avg(prediction)")} AS prediction, min(prediction) AS lowest,
        max(prediction) AS highest, stddev_pop(prediction / unit) * max(unit) AS spread
    FROM sized GROUP BY 1"""

REQUESTS_OUTSIDE_FENCES = f"""
    WITH {REQUEST_CTES}, {unpivot_ctes(FEATURES)},
    quartiles AS (SELECT feature, quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.75) AS q3 FROM cells GROUP BY 1),
    entries AS ({union("SELECT request_id, '{c}' AS feature, {c} AS entered FROM valid", FEATURES)})
    SELECT entries.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM entries JOIN quartiles USING (feature) WHERE entered < lo OR entered > hi"""

FORECAST_ACCURACY = f"""
    WITH {REQUEST_CTES}, {scored("valid")},
    graded AS (
        FROM (SELECT DISTINCT record_id, student_id, course_id, term, recorded_at, final_grade FROM student_records)
        WHERE COLUMNS(*) IS NOT NULL),
    last_tries AS (
        FROM scored
        QUALIFY row_number() OVER (PARTITION BY student_id, course_id, submitted_at ORDER BY request_id DESC) = 1)
    SELECT term, count(*) AS n_records, count(request_id) AS n_matched, avg({clamp_prediction_sql()} - final_grade) AS bias,
        sqrt(avg(pow({clamp_prediction_sql()} - final_grade, 2))) AS rmse
    FROM graded ASOF LEFT JOIN last_tries AS try
        ON graded.student_id = try.student_id AND graded.course_id = try.course_id AND recorded_at >= submitted_at
    GROUP BY 1"""
