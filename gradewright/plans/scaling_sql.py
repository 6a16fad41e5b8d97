"""DuckDB SQL equivalents of the feature scaling plans."""

from gradewright.plans.inputs_sql import (
    NUMERIC_COLUMNS,
    all_finite,
    unpivot_ctes,
    format_per_column,
    sample_std,
    zscores_sql,
)
from gradewright.schema import FEATURES

FIT_SCALER = f"""
    WITH {unpivot_ctes(NUMERIC_COLUMNS)}
    SELECT feature, count(v) AS n, avg(v) AS mean, {sample_std("v", if_constant=1)} AS std
    FROM names LEFT JOIN cells USING (feature) GROUP BY feature"""

STANDARDISE_ANY_TABLE = f"""
    SELECT *, {zscores_sql(["l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax"])} FROM lineitem"""

_FROM_SAVED_SCALER = "FROM saved_scaler WHERE feature = '{c}'"

SAVED_ZSCORES = format_per_column(
    f"({{c}} - (SELECT mean {_FROM_SAVED_SCALER})) / (SELECT std {_FROM_SAVED_SCALER}) AS {{c}}_z",
    FEATURES,
)

FEATURE_VECTORS = f"SELECT record_id, {SAVED_ZSCORES}, final_grade FROM student_records WHERE {all_finite(FEATURES)}"

SCALER_DRIFT = f"""
    WITH {unpivot_ctes(FEATURES)}, terms AS (
        SELECT term, feature, count(*) AS n, avg(v) AS mean, {sample_std("v")} AS std
        FROM cells WHERE term IS NOT NULL GROUP BY ALL)
    SELECT terms.*, (terms.mean - saved.mean) / saved.std AS mean_shift, terms.std / saved.std AS std_ratio
    FROM terms JOIN saved_scaler AS saved USING (feature)"""
