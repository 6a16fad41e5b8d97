"""DuckDB reference queries for the tables after all changes are applied."""

from gradewright.plans.inputs_sql import (
    CLEAN_CTES,
    unpivot_ctes,
    format_per_column,
    is_missing,
    sample_std,
)
from gradewright.schema import FEATURES, RECORD_TYPES

MERGE_RECORD_CHANGES = """
    SELECT * FROM student_records WHERE record_id NOT IN (SELECT record_id FROM record_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, is_removal) FROM record_changes
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT is_removal"""

REFRESH_SCALER_AFTER_CHANGES = f"""
    WITH merged AS ({MERGE_RECORD_CHANGES}), {unpivot_ctes(FEATURES, "merged")}
    SELECT course_id, feature, count(*) AS n, avg(v) AS mean, {sample_std("v", if_constant=1)} AS std
    FROM cells WHERE course_id IS NOT NULL GROUP BY ALL"""

REFRESH_CLEAN_TABLE = f"""
    WITH earlier AS MATERIALIZED (WITH {CLEAN_CTES} FROM clean),
    merged AS ({MERGE_RECORD_CHANGES}),
    later AS MATERIALIZED (WITH {CLEAN_CTES.replace("student_records", "merged")} FROM clean),
    moved AS (
        SELECT 'added' AS change, * FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later))
    SELECT change, record_id IN (SELECT record_id FROM record_changes) AS is_direct, * EXCLUDE (change) FROM moved"""

_N_MISSING = " + ".join(f"{is_missing(column)}::INT" for column in RECORD_TYPES)

RESOLVE_RECORD_VERSIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY record_id) AS n_versions FROM (SELECT DISTINCT * FROM student_records)
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY received_at DESC, {_N_MISSING}, {format_per_column("{c} DESC NULLS LAST", RECORD_TYPES)}
    ) = 1"""
