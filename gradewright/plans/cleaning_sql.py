"""DuckDB SQL equivalents of the cleaning plans."""

from gradewright.plans.inputs_sql import (
    CLEAN_CTES,
    COMPLETE_CTE,
    IS_INCOMPLETE,
    all_finite,
    format_per_column,
    fenced,
    inside,
    is_missing,
    pearson,
    repaired,
    union,
)
from gradewright.schema import MEASURES, RECORD_TYPES

DISTINCT_COMPLETE_RECORDS = f"WITH {COMPLETE_CTE} SELECT * FROM complete"

LABEL_CODING_CHECK = f"""
    WITH {COMPLETE_CTE}
    SELECT count(*) AS n, {pearson("exam_score", "final_grade")} AS r_before,
        coalesce(r_before < -0.5, false) AS reversed, if(reversed, -r_before, r_before) AS r_after
    FROM complete"""

REPAIR_LABEL = f"""
    WITH {repaired("student_records", "student_records WHERE exam_score IS NOT NULL AND final_grade IS NOT NULL")}
    SELECT record_id, exam_score, final_grade, final_grade_original FROM repaired"""

FILTER_VALUE_OUTLIERS = f"""
    SELECT event_id, user_id, event_type, value FROM events WHERE isfinite(value) QUALIFY {inside("value")}"""

_OUTLIER_STEP_TEMPLATE = f"""
    SELECT {{i}} AS step, '{{c}}' AS feature, count(*) AS n_before, quantile_disc({{c}}::DOUBLE, 0.25) AS q1,
        quantile_disc({{c}}::DOUBLE, 0.75) AS q3, count(*) FILTER (NOT kept) AS n_outliers
    FROM (SELECT {{c}}, {inside("{c}")} AS kept FROM before_{{c}})"""

OUTLIER_REPORT = f"""
    WITH {COMPLETE_CTE}, {fenced("complete")}
    SELECT step, feature, n_before, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lo, q3 + 1.5 * iqr AS hi, n_outliers,
        100 * n_outliers / max(n_before) OVER () AS pct
    FROM ({union(_OUTLIER_STEP_TEMPLATE, MEASURES)}) WHERE n_before > 0"""

CLEAN_RECORDS_EXACT = f"WITH {CLEAN_CTES} SELECT * FROM clean"

CLEANING_FUNNEL = f"""
    WITH {CLEAN_CTES}, sizes (place, stage, n_after) AS (
        SELECT 0, NULL, count(*) FROM student_records
        UNION ALL SELECT 1, 'duplicates', count(*) FROM (SELECT DISTINCT * FROM student_records)
        UNION ALL SELECT 2, 'missing', count(*) FROM complete
        UNION ALL SELECT 3, 'outliers', count(*) FROM clean)
    SELECT stage, lag(n_after) OVER (ORDER BY place) AS n_before, n_after, n_before - n_after AS n_removed,
        100 * n_removed / nullif(n_before, 0) AS pct
    FROM sizes QUALIFY place > 0"""

_OUTLIER_ROWS_TEMPLATE = f"SELECT record_id, 'outlier', '{{c}}', 1 FROM before_{{c}} QUALIFY NOT ({inside('{c}')})"

REJECTED_RECORDS = f"""
    WITH {COMPLETE_CTE}, {fenced("complete")},
    different AS (SELECT *, count(*) AS copies FROM student_records GROUP BY ALL),
    dropped (record_id, reason, column_name, n) AS (
        SELECT record_id, 'duplicate', '*', copies - 1 FROM different WHERE copies > 1
        UNION ALL
        SELECT record_id, 'missing', CASE {" ".join(f"WHEN {is_missing(c)} THEN '{c}'" for c in RECORD_TYPES)} END, 1
        FROM different WHERE {IS_INCOMPLETE}
        UNION ALL {union(_OUTLIER_ROWS_TEMPLATE, MEASURES)})
    SELECT record_id, reason, column_name, sum(n)::BIGINT AS n_rows FROM dropped GROUP BY ALL"""

_ALL_WITHIN_FENCES = " AND ".join(map(inside, MEASURES))

TRIM_UNTIL_STABLE = f"""
    WITH RECURSIVE {COMPLETE_CTE}, judged AS (
        SELECT 1 AS round_no, {format_per_column("{c}", MEASURES)}, {_ALL_WITHIN_FENCES} AS kept FROM complete WHERE {all_finite(MEASURES)}
        UNION ALL
        SELECT round_no + 1, {format_per_column("{c}", MEASURES)}, {_ALL_WITHIN_FENCES}
        FROM (SELECT * FROM judged QUALIFY kept AND NOT bool_and(kept) OVER ()))
    SELECT round_no, count(*) AS n_before, count(*) FILTER (NOT kept) AS n_removed FROM judged GROUP BY 1"""
