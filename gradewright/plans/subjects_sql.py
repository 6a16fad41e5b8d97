"""DuckDB SQL equivalents of the per-subject aggregation plans."""

from gradewright.plans.inputs_sql import (
    COMPLETE_CTE,
    USABLE_CTE,
    error_metrics_sql,
    pearson,
    sample_std,
    scored,
)


def _with_subject(source: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(nullif(lower(trim(subject, ' ')), ''), 'unknown') AS subject)
        FROM {source} LEFT JOIN courses USING (course_id))"""


SUBJECT_TERM_SUMMARY = f"""
    WITH {COMPLETE_CTE}
    SELECT subject, term, count(*) AS n_records, count(DISTINCT student_id) AS n_students, avg(exam_score) AS exam_mean,
        {sample_std("exam_score")} AS exam_std, {pearson("exam_score", "final_grade")} AS r
    FROM {_with_subject("complete")} GROUP BY ROLLUP (subject, term) HAVING count(*) > 0"""

SUBJECT_MODEL_ERRORS = f"""
    WITH {USABLE_CTE}, {scored("usable")}
    SELECT subject, count(*) AS n, avg(prediction - final_grade) AS bias, {error_metrics_sql()}
    FROM {_with_subject("scored")} GROUP BY 1"""
