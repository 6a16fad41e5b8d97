"""Builders for SQL identifiers, literals and boolean expressions."""

import math
from collections.abc import Iterable, Mapping


def quote(column: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def quote_all(columns: Iterable[str]) -> str:
    return ", ".join(map(quote, columns))


def literal(value: str | float | int | bool | None) -> str:
    """Format a value as a SQL literal. Doubles keep full precision and may be infinite or NaN."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({value}D)" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote(column)} {data_type}" for column, data_type in column_types.items()
    )


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def struct_of(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def lookup_by_index(constants: Iterable, index: str = "position") -> str:
    """Look up a constant by zero-based index in an array literal, avoiding a join."""
    return f"{array_of(map(literal, constants))}[{index}]"


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def first_name_where(conditions: Mapping[str, str]) -> str:
    """Return the name of the first true condition, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} END" if conditions else "string(NULL)"


def names_where(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names of all true conditions, or an empty string if none match."""
    names = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {names})" if conditions else "''"
