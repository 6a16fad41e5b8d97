"""DuckDB SQL for the exported tables."""

from gradewright.plans.inputs_sql import CLEAN_CTES, NUMERIC_COLUMNS, zscores_sql

PREPROCESS_RECORDS = f"WITH {CLEAN_CTES} SELECT *, {zscores_sql([*NUMERIC_COLUMNS, 'final_grade_original'])} FROM clean"

EXPORT_RECORDS_CSV = "SELECT * REPLACE (nullif(term, '') AS term, nullif(remark, '') AS remark) FROM student_records"
