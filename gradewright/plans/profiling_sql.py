"""DuckDB SQL equivalents of the data profiling plans."""

from gradewright.plans.inputs_sql import (
    IS_INCOMPLETE,
    NUMERIC_COLUMNS,
    unpivot_ctes,
    format_per_column,
    is_missing,
    sample_std,
)
from gradewright.schema import RECORD_TYPES, VALID_RANGES

MISSING_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{dtype}' AS data_type, count(*) - count({name}) AS n_missing FROM student_records"
    for name, dtype in RECORD_TYPES.items()
)

MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {", ".join(f"if({is_missing(name)}, '{name}', NULL)" for name in RECORD_TYPES)})
        AS missing_columns, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
    FROM student_records GROUP BY 1"""

MISSINGNESS_BIAS = f"""
    WITH {unpivot_ctes(NUMERIC_COLUMNS)},
    sides AS (SELECT feature, if({IS_INCOMPLETE}, NULL, v) AS kept, if({IS_INCOMPLETE}, v, NULL) AS dropped FROM cells)
    SELECT feature, count(kept) AS n_kept, count(dropped) AS n_dropped, avg(kept) AS mean_kept,
        avg(dropped) AS mean_dropped, (mean_dropped - mean_kept) / nullif({sample_std("kept")}, 0) AS shift
    FROM names LEFT JOIN sides USING (feature) WHERE EXISTS (FROM student_records) GROUP BY 1"""

CONFLICTING_RECORDS = f"""
    SELECT record_id, count(*) AS n_versions,
        concat_ws(',', {format_per_column("if(count(DISTINCT [{c}]) > 1, '{c}', NULL)", RECORD_TYPES)}) AS differing_columns
    FROM (SELECT DISTINCT * FROM student_records) GROUP BY 1 HAVING n_versions > 1"""

DUPLICATE_REPORT = """
    SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM student_records)) AS n_distinct,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_records)) AS n_duplicates
    FROM student_records"""

DOMAIN_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(v) AS n_missing, count(*) FILTER (v < {low}) AS n_below,
        count(*) FILTER (v > {high}) AS n_above, count(*) FILTER (v BETWEEN {low} AND {high}) AS n_valid
    FROM (SELECT if(isnan({name}), NULL, {name}) AS v FROM student_records)"""
    for name, (low, high) in VALID_RANGES.items()
)

EXACT_QUARTILES = f"WITH {unpivot_ctes(NUMERIC_COLUMNS)}" + " UNION ALL ".join(
    f"""
    SELECT feature AS column_name, {percent} AS percent, count(v) AS n, quantile_disc(v, {percent / 100}) AS observed,
        quantile_cont(v, {percent / 100}) AS interpolated
    FROM names LEFT JOIN cells USING (feature) GROUP BY feature"""
    for percent in (25, 50, 75)
)

CLASS_BALANCE = """
    SELECT *, max(n) OVER () / min(n) OVER () AS imbalance_ratio, imbalance_ratio > 3 AS imbalanced
    FROM (SELECT final_grade, count(*) AS n FROM student_records WHERE final_grade IS NOT NULL GROUP BY 1)"""

PREVIEW_NUMERIC_COLUMNS = f"""
    SELECT row_number() OVER (ORDER BY record_id, {format_per_column("{c} NULLS FIRST", NUMERIC_COLUMNS)})::INT AS position,
        record_id, {format_per_column("{c}", NUMERIC_COLUMNS)}
    FROM student_records QUALIFY position <= 5"""
