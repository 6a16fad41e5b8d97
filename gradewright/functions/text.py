"""Strict parsing of numbers and CSV lines.

All regex quantifiers are possessive, so matching takes linear time and constant stack space on input of any length.
"""

import string

from gradewright.functions.sql import literal

BYTE_ORDER_MARK = "\ufeff"

# ``\s`` matches ASCII whitespace only.
_BLANK = r"\A\s*+\z"
_INTEGER = r"[+-]?+[0-9]++"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# RFC 4180: a field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT = r'[^",]*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?+,'


def is_blank(text: str) -> str:
    return f"({text} IS NULL OR {text} RLIKE {literal(_BLANK)})"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def parse_number(text: str, data_type: str = "double", padded: bool = False) -> str:
    """Parse text as an ``int``, ``bigint`` or finite ``double``, returning null if it is invalid.

    Only ASCII decimal and scientific notation are accepted, whereas a plain cast would also accept ``1d``, ``nan``
    and ``0x1p3``. Set ``padded`` to allow leading and trailing whitespace.
    """
    number_pattern = _INTEGER
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type == "double":
        # Modulo infinity preserves finite values and turns an overflow into NaN, without casting the text twice.
        number_pattern = _DECIMAL
        cast_expr = f"nanvl({cast_expr} % double('inf'), NULL)"
    padding = r"\s*+" if padded else ""
    pattern = rf"\A{padding}{number_pattern}{padding}\z"
    return f"IF({text} RLIKE {literal(pattern)}, {cast_expr}, NULL)"


def remove_prefix(text: str, prefix: str) -> str:
    return f"IF(startswith({text}, {literal(prefix)}), substring({text}, {len(prefix) + 1}), {text})"


def remove_suffix(text: str, suffix: str) -> str:
    return f"IF(endswith({text}, {literal(suffix)}), left({text}, length({text}) - {len(suffix)}), {text})"


def csv_fields(line: str) -> str:
    """Split a CSV line into fields and strip their enclosing quotes. Return null if the quoting is malformed.

    Inner quotes stay escaped, which does not affect numeric parsing. Use ``csv_unescape`` to unescape them.
    """
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {literal(_WELL_QUOTED_LINE)} THEN regexp_extract_all({line} || ',', {literal(_FIELD_CONTENT)})
    END"""


def csv_unescape(field: str) -> str:
    return f"""replace({field}, '""', '"')"""
