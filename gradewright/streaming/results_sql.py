"""DuckDB reference queries for the expected streaming results once all input has been processed."""

from gradewright.plans.fitting_sql import RIDGE_FIT
from gradewright.plans.forecasts_sql import SCORE_REQUEST_BATCH
from gradewright.plans.inputs_sql import (
    COMPLETE_CTE,
    IS_INCOMPLETE,
    REQUEST_CTES,
    USABLE_CTE,
    all_finite,
    clamp_prediction_sql,
    format_per_column,
    pearson,
    sample_std,
    scored,
)
from gradewright.plans.scaling_sql import SAVED_ZSCORES
from gradewright.plans.uploads_sql import INGEST_UPLOADS
from gradewright.schema import MEASURES, RECORD_TYPES

STREAM_SCORE_REQUESTS = SCORE_REQUEST_BATCH

STREAM_RIDGE_REFRESH = RIDGE_FIT

STREAM_LATEST_FORECASTS = f"""
    WITH {REQUEST_CTES}, {scored("valid")}
    SELECT student_id, course_id, request_id, round({clamp_prediction_sql()}, 2) AS prediction
    FROM scored WHERE student_id IS NOT NULL AND course_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY submitted_at DESC, request_id DESC) = 1"""

STREAM_INGEST_UPLOADS = f"""
    SELECT file_id, {format_per_column("count(*) FILTER (status = '{c}') AS n_{c}", ["ok", "bad_header", "malformed", "bad_value"])}
    FROM (SELECT DISTINCT file_id FROM upload_lines) LEFT JOIN ({INGEST_UPLOADS}) USING (file_id) GROUP BY 1"""

STREAM_CLEAN_RECORDS = f"""
    WITH {COMPLETE_CTE}
    SELECT record_id, student_id, {SAVED_ZSCORES}, final_grade FROM complete WHERE {all_finite(MEASURES)}"""

STREAM_DAILY_QUALITY = f"""
    SELECT recorded_at::DATE AS recorded_on, count(*) AS n_rows, count(*) FILTER ({IS_INCOMPLETE}) AS n_incomplete,
        {format_per_column("count(*) - count({c})", RECORD_TYPES, " + ")} AS n_null_cells,
        count(*) FILTER (received_at - recorded_at > INTERVAL 24 HOURS) AS n_late
    FROM student_records GROUP BY 1"""

STREAM_COURSE_STATISTICS = f"""
    SELECT course_id, count(*) AS n, avg(exam_score) AS exam_mean, {sample_std("exam_score")} AS exam_std,
        round({pearson("exam_score", "final_grade")}, 9) AS r, coalesce(r < -0.5, false) AS looks_reversed
    FROM student_records WHERE course_id IS NOT NULL AND exam_score IS NOT NULL AND final_grade IS NOT NULL
    GROUP BY 1"""

STREAM_MODEL_ERRORS = f"""
    WITH {USABLE_CTE}, {scored("usable WHERE recorded_at IS NOT NULL")}
    SELECT recorded_at::DATE - days_back::INT AS window_start, count(*) AS n, avg(prediction - final_grade) AS bias,
        sqrt(avg(pow(prediction - final_grade, 2))) AS rmse
    FROM (SELECT *, unnest(range(7)) AS days_back FROM scored) GROUP BY 1"""
