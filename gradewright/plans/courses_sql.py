"""DuckDB SQL equivalents of the per-course plans."""

from gradewright.plans.courses import RESULT_COLUMNS
from gradewright.plans.inputs_sql import (
    COMPLETE_CTE,
    IS_INCOMPLETE,
    RIDGE_PREDICTION,
    DEFAULT_WEIGHT_AND_PENALTY,
    USABLE_CTE,
    all_finite,
    unpivot_ctes,
    format_per_column,
    fenced,
    pearson,
    ridge_ctes,
    zscores_sql,
)
from gradewright.schema import FEATURES, MEASURES

COURSE_QUALITY_REPORT = f"""
    WITH different AS (SELECT *, count(*) AS copies FROM student_records GROUP BY ALL)
    SELECT course_id, count(courses.course_id) > 0 AS is_listed, coalesce(sum(copies), 0)::BIGINT AS n_rows,
        n_rows - count(copies) AS n_duplicates, count(copies) FILTER ({IS_INCOMPLETE}) AS n_incomplete,
        count(copies) - n_incomplete AS n_usable
    FROM different FULL JOIN courses USING (course_id) GROUP BY 1"""

COURSE_LABEL_REPAIR = f"""
    WITH decisions AS (
        SELECT course_id AS course, round({pearson("exam_score", "final_grade")}, 9) AS course_r
        FROM student_records WHERE exam_score IS NOT NULL AND final_grade IS NOT NULL GROUP BY 1)
    SELECT record_id, course_id, if(course_r < -0.5, 3 - final_grade, final_grade) AS final_grade,
        coalesce(course_r < -0.5, false) AS reversed, course_r
    FROM student_records LEFT JOIN decisions ON course IS NOT DISTINCT FROM course_id"""

COURSE_OUTLIER_REMOVAL = f"""
    WITH {COMPLETE_CTE}, {fenced(f"complete WHERE {all_finite(MEASURES)}", FEATURES, "PARTITION BY course_id")}
    SELECT record_id, course_id, {format_per_column("{c}", FEATURES)}, final_grade FROM fenced"""

COURSE_ZSCORES = f"""
    SELECT record_id, course_id, term, {format_per_column("if(abs({c}_z) < 1e-9, 0, {c}_z) AS {c}_z", RESULT_COLUMNS)}
    FROM (SELECT *, {zscores_sql(RESULT_COLUMNS, "PARTITION BY course_id, term")} FROM student_records)"""

COURSE_TOP_FEATURES = f"""
    WITH {unpivot_ctes(MEASURES)}, measured AS (
        SELECT course_id, place AS column_no, feature, count(*) AS n, round({pearson("v", "final_grade")}, 9) AS r
        FROM cells WHERE course_id IS NOT NULL AND final_grade IS NOT NULL GROUP BY ALL)
    SELECT course_id, row_number() OVER (PARTITION BY course_id ORDER BY abs(r) DESC, column_no)::INT AS place,
        feature, n, r
    FROM measured WHERE abs(r) > 0.1 QUALIFY place <= 3"""

COURSE_CLASS_BALANCE = """
    SELECT course_id, count(*) AS n_classes, max(n) AS max_n, min(n) AS min_n, max_n / min_n AS imbalance_ratio,
        imbalance_ratio > 3 AS imbalanced
    FROM (SELECT course_id, final_grade, count(*) AS n FROM student_records WHERE final_grade IS NOT NULL GROUP BY ALL)
    GROUP BY 1"""

COURSE_RIDGE_MODELS = f"""
    WITH {USABLE_CTE}, training AS (SELECT *, course_id AS model, {DEFAULT_WEIGHT_AND_PENALTY} FROM usable), {ridge_ctes()}
    SELECT course_id, n, {format_per_column("b_{c}", FEATURES)}, intercept,
        sqrt(avg(pow({RIDGE_PREDICTION} - final_grade, 2))) AS rmse
    FROM training JOIN ridge USING (model) GROUP BY ALL"""
