"""DuckDB SQL equivalents of the CSV upload plans."""

from collections.abc import Iterable, Mapping

from gradewright.plans.charts import HEATMAP_COLUMNS
from gradewright.plans.charts_sql import all_charts_sql
from gradewright.plans.inputs_sql import (
    RIDGE_PREDICTION,
    DEFAULT_WEIGHT_AND_PENALTY,
    format_per_column,
    error_metrics_sql,
    fenced,
    number,
    repaired,
    ridge_ctes,
    is_train_sql,
    union,
    zscores_sql,
)
from gradewright.schema import FEATURES, UPLOAD_TYPES, VALID_RANGES

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_SPLIT_FIELDS_CTES = f"""
    stripped AS (
        SELECT file_id, line_no, if(line_no = 1, regexp_replace(raw_line, '^' || chr(65279), ''), raw_line) AS unmarked,
            regexp_replace(unmarked, '\\r$', '') AS line
        FROM upload_lines),
    split AS MATERIALIZED (
        SELECT file_id, line_no, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
        FROM stripped WHERE line != ''),
    headers AS (
        SELECT file_id, fields AS header, [lower(name) FOR name IN fields] AS names FROM split WHERE line_no = 1),
    data AS (FROM split LEFT JOIN headers USING (file_id) WHERE line_no != 1)"""

_HEADER_NAME_TEMPLATE = "replace('{c}', '_', '')"


def _parse_uploads_sql(column_types: Mapping[str, str]) -> str:
    cast_exprs = ", ".join(
        f"{number(f'{column}_text', dtype)} AS {column}"
        for column, dtype in column_types.items()
    )
    return f"""
        WITH {_SPLIT_FIELDS_CTES},
        texts AS (
            SELECT *, {format_per_column(f"trim(fields[list_position(names, {_HEADER_NAME_TEMPLATE})], ' ') AS {{c}}_text", column_types)} FROM data),
        numbers AS (SELECT *, {cast_exprs} FROM texts),
        judged AS (
            SELECT *, CASE
                WHEN names IS NULL OR {format_per_column(f"len([1 FOR name IN names IF name = {_HEADER_NAME_TEMPLATE}]) != 1", column_types, " OR ")}
                    THEN 'bad_header'
                WHEN fields IS NULL OR len(fields) != len(names) THEN 'malformed'
                WHEN {format_per_column("({c}_text != '' AND {c} IS NULL)", column_types, " OR ")} THEN 'bad_value'
                ELSE 'ok' END AS status
            FROM numbers)
        SELECT file_id, line_no, status, {format_per_column("if(status = 'ok', {c}, NULL) AS {c}", column_types)} FROM judged"""


def _valid_lines_cte(columns: Iterable[str]) -> str:
    column_types = {
        column: "double" if column in FEATURES else UPLOAD_TYPES[column]
        for column in columns
    }
    range_checks = (
        f"coalesce({c} BETWEEN {low} AND {high}, true)"
        for c, (low, high) in VALID_RANGES.items()
        if c in column_types
    )
    return f"used AS MATERIALIZED (FROM ({_parse_uploads_sql(column_types)}) WHERE status = 'ok' AND {' AND '.join(range_checks)})"


INGEST_UPLOADS = _parse_uploads_sql(UPLOAD_TYPES)

EXPLORE_UPLOADS = f"""
    WITH {_valid_lines_cte(HEATMAP_COLUMNS)},
    shown AS (SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS place FROM used QUALIFY place <= 5)
    {all_charts_sql("used", "bool_and(v = floor(v))")}
    UNION ALL {union("SELECT 'preview', '{c}', place, NULL, {c} FROM shown", HEATMAP_COLUMNS)}"""

_IMPUTED_ZSCORES = format_per_column("coalesce({c}_z, 0) AS {c}", FEATURES)

TRAIN_FROM_UPLOADS = f"""
    WITH {_valid_lines_cte(UPLOAD_TYPES)},
    scaled AS (SELECT student_id, final_grade, {zscores_sql(FEATURES)} FROM used WHERE COLUMNS(*) IS NOT NULL),
    sides AS (
        SELECT model, final_grade, {_IMPUTED_ZSCORES}, {is_train_sql("42 * model")} AS trains
        FROM (SELECT *, unnest(range(1, 11)) AS model FROM scaled)),
    training AS (SELECT *, {DEFAULT_WEIGHT_AND_PENALTY} FROM sides WHERE trains), {ridge_ctes()}
    SELECT model::INT AS run, coalesce(max(n), 0) AS n_train, count(final_grade) AS n_test,
        {format_per_column("max(b_{c}) AS b_{c}", FEATURES)}, max(intercept) AS intercept, {error_metrics_sql(RIDGE_PREDICTION)}
    FROM range(1, 11) AS runs (model) LEFT JOIN ridge USING (model)
        LEFT JOIN (FROM sides WHERE NOT trains) USING (model)
    GROUP BY 1"""

INFER_UPLOAD_SCHEMAS = f"""
    WITH {_SPLIT_FIELDS_CTES},
    named AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name FROM headers),
    entries AS (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS position, trim(unnest(fields), ' ') AS entry
        FROM data WHERE len(fields) = len(header))
    SELECT file_id, position, column_name,
        CASE count(*) FILTER (entry != '')
            WHEN 0 THEN 'string'
            WHEN count({number("entry", "int")}) THEN 'int'
            WHEN count({number("entry", "bigint")}) THEN 'bigint'
            WHEN count({number("entry")}) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(*) FILTER (entry != '') AS n_values, count(*) FILTER (entry = '') AS n_missing
    FROM named LEFT JOIN entries USING (file_id, position) GROUP BY 1, 2, 3"""

PREPROCESS_UPLOADS = f"""
    WITH complete AS MATERIALIZED (
        FROM (SELECT DISTINCT {format_per_column("{c}", UPLOAD_TYPES)} FROM ({INGEST_UPLOADS})) WHERE COLUMNS(*) IS NOT NULL),
    {repaired("complete", "complete")}, {fenced("repaired", FEATURES)}
    SELECT *, {zscores_sql([*FEATURES, "final_grade", "final_grade_original"])} FROM fenced"""
