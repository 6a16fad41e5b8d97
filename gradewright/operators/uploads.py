"""Parse CSV files with per-file headers, given as ``(file_id, line_no, raw_line)`` rows.

Spark's CSV reader applies one header to all files and tolerates invalid quoting. Here each header is reduced to a field
count and column positions that are joined to the file's lines, so a large file never has to fit in a single task.
A header's byte-order mark, one trailing carriage return per line and empty data lines are ignored.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from gradewright.frames import aggregate, select_columns, with_expressions
from gradewright.functions.sql import (
    all_of,
    any_of,
    first_name_where,
    literal,
    lookup_by_index,
    quote,
)
from gradewright.functions.text import (
    BYTE_ORDER_MARK,
    ascii_lower,
    csv_fields,
    csv_unescape,
    parse_number,
    remove_prefix,
    remove_suffix,
)
from gradewright.operators.skew import lookup_join
from gradewright.sources.scratch import stage

IS_PARSED_OK = "status = 'ok'"

# Ordered from narrowest to widest.
_NUMBER_TYPES = ("int", "bigint", "double")

_LINE = remove_suffix("raw_line", "\r")


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(f"line_no != 1 AND {_LINE} != ''").select(
        "file_id", "line_no", "raw_line"
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first line into ``names``; null if the line is empty or has invalid quoting."""
    header_lines_df = lines_df.filter("line_no = 1").selectExpr(
        "file_id", f"{remove_prefix(_LINE, BYTE_ORDER_MARK)} AS line"
    )
    return header_lines_df.selectExpr(
        "file_id", f"IF(line = '', NULL, {csv_fields('line')}) AS names"
    )


def parse_header_layouts(lines_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return each header's field count (``n_fields``) and the position of each column (``place_<i>``).

    Header fields are matched case-insensitively against the column names with underscores removed. ``n_fields`` is
    null unless every column matches exactly once.
    """
    expected_names = [literal(column.replace("_", "").lower()) for column in columns]
    headers_df = _parse_headers(lines_df).selectExpr(
        "file_id", f"transform(names, name -> {ascii_lower('name')}) AS names"
    )
    position_exprs = {
        f"place_{i}": f"int(array_position(names, {name})) - 1"
        for i, name in enumerate(expected_names)
    }
    n_matches = (
        f"array_size(filter(names, name -> name IN ({', '.join(expected_names)})))"
    )
    is_valid = all_of(
        [
            f"{n_matches} = {len(expected_names)}",
            *(f"{position} >= 0" for position in position_exprs),
        ]
    )
    positions_df = with_expressions(headers_df, position_exprs)
    return positions_df.selectExpr(
        "file_id",
        f"IF({is_valid}, array_size(names), NULL) AS n_fields",
        *position_exprs,
    )


def parse_by_layout(
    lines_df: DataFrame, types: Mapping[str, str], **rejection_rules: str
) -> DataFrame:
    """Append ``status`` and typed values to ``filter_data_lines`` output joined with ``parse_header_layouts``.

    The status is the first match among ``bad_header``, ``malformed`` (invalid quoting or wrong field count),
    ``bad_value`` (non-empty and not parseable as its type), the ``rejection_rules`` (named predicates on the values)
    and ``ok``. Typed values are populated only for ok lines, and ``raw_line`` is kept only for rejected lines.
    """
    position_columns = {column: f"place_{i}" for i, column in enumerate(types)}
    text_columns = {column: f"_text_{i}" for i, column in enumerate(types)}
    has_bad_value = any_of(
        f"{text} != '' AND {quote(column)} IS NULL"
        for column, text in text_columns.items()
    )
    status_expr = f"""CASE
        WHEN n_fields IS NULL THEN 'bad_header'
        WHEN array_size(_fields) IS DISTINCT FROM n_fields THEN 'malformed'
        WHEN {has_bad_value} THEN 'bad_value'
        ELSE coalesce({first_name_where(rejection_rules)}, 'ok')
    END"""
    parsed_df = lines_df
    for step in (
        {"_line": _LINE},
        {"_fields": csv_fields("_line")},
        {
            text: f"trim(get(_fields, {position_columns[column]}))"
            for column, text in text_columns.items()
        },
        {
            column: parse_number(text, types[column])
            for column, text in text_columns.items()
        },
        {"status": status_expr},
        {column: f"IF({IS_PARSED_OK}, {quote(column)}, NULL)" for column in types},
        {"raw_line": f"IF({IS_PARSED_OK}, NULL, raw_line)"},
    ):
        parsed_df = with_expressions(parsed_df, step)
    passthrough_columns = [
        column
        for column in lines_df.columns
        if column not in ("n_fields", *position_columns.values())
    ]
    return select_columns(parsed_df, [*passthrough_columns, "status", *types])


def parse_uploads(
    lines_df: DataFrame, types: Mapping[str, str], **rejection_rules: str
) -> DataFrame:
    """Parse each data line using its file's header and return ``(file_id, line_no, raw_line, status, *types)``."""
    layouts_df = stage(parse_header_layouts(lines_df, types))
    return parse_by_layout(
        lookup_join(filter_data_lines(lines_df), layouts_df, ["file_id"]),
        types,
        **rejection_rules,
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, ignoring malformed lines."""
    headers_df = stage(
        _parse_headers(lines_df)
        .filter("names IS NOT NULL")
        .selectExpr("*", "array_size(names) AS n_fields")
    )
    values_df = (
        lookup_join(
            filter_data_lines(lines_df),
            headers_df.select("file_id", "n_fields"),
            ["file_id"],
            "inner",
        )
        .selectExpr("file_id", "n_fields", f"{_LINE} AS line")
        .selectExpr("file_id", "n_fields", f"{csv_fields('line')} AS fields")
        .selectExpr(
            "file_id",
            "posexplode(IF(array_size(fields) = n_fields, fields, NULL)) AS (place, field)",
        )
        .selectExpr("file_id", "place", "trim(field) AS text")
    )
    when_clauses = (
        f"WHEN {parse_number('text', dtype)} IS NOT NULL THEN {rank}"
        for rank, dtype in enumerate(_NUMBER_TYPES)
    )
    string_rank = len(_NUMBER_TYPES)
    type_ranks_df = values_df.selectExpr(
        "*",
        f"CASE WHEN text = '' THEN NULL {' '.join(when_clauses)} ELSE {string_rank} END AS width",
    )
    stats_df = aggregate(
        type_ranks_df,
        ["file_id", "place"],
        width="max(width)",
        n_values="count(width)",
        n="count(*)",
    )
    column_names_df = headers_df.selectExpr(
        "file_id", "posexplode(names) AS (place, name)"
    )
    return column_names_df.join(stats_df, ["file_id", "place"], "left").selectExpr(
        "file_id",
        "place + 1 AS position",
        f"{csv_unescape('name')} AS column_name",
        f"{lookup_by_index([*_NUMBER_TYPES, 'string'], f'coalesce(width, {string_rank})')} AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n - n_values, 0) AS n_missing",
    )
