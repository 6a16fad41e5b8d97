"""Row-level expressions. ``dtypes`` is a list of (name, type) pairs, as in ``DataFrame.dtypes``."""

from collections.abc import Sequence
from itertools import batched

from gradewright.functions.numbers import is_finite
from gradewright.functions.sql import any_of, quote, quote_all

FLOATING_TYPES = ("float", "double")


def missing_conditions(
    dtypes: Sequence[tuple[str, str]], infinite_too: bool = False
) -> dict[str, str]:
    """Map each column to a predicate that matches null and NaN, plus infinities if ``infinite_too`` is set."""

    def is_missing(value: str, data_type: str) -> str:
        if data_type not in FLOATING_TYPES:
            return f"{value} IS NULL"
        return any_of(
            [
                f"{value} IS NULL",
                f"NOT {is_finite(value)}" if infinite_too else f"isnan({value})",
            ]
        )

    return {
        column: is_missing(quote(column), data_type) for column, data_type in dtypes
    }


def is_complete(dtypes: Sequence[tuple[str, str]], infinite_too: bool = False) -> str:
    return f"(NOT {any_of(missing_conditions(dtypes, infinite_too).values())})"


def row_hash(columns: Sequence[str], seed: int) -> str:
    """Compute a deterministic 64-bit row hash. Null bitmasks are included because ``xxhash64`` skips nulls."""
    null_masks = (
        " + ".join(
            f"IF({quote(column)} IS NULL, {1 << bit}L, 0L)"
            for bit, column in enumerate(column_batch)
        )
        for column_batch in batched(columns, 32)
    )
    return f"xxhash64({seed}, {quote_all(columns)}, {', '.join(null_masks)})"


def row_digest(dtypes: Sequence[tuple[str, str]], seed: int = 0) -> str:
    """Compute a 32-byte SHA-256 digest that identifies a row of scalars when its values cannot be stored.

    Values are length-prefixed, so only duplicate rows produce the same digest input.
    """

    def serialize_value(value: str, data_type: str) -> str:
        # Adding zero normalizes -0.0 to 0.0.
        text = (
            f"string({value} + 0D)"
            if data_type in FLOATING_TYPES
            else f"string({value})"
        )
        return f"coalesce(concat(octet_length({text}), ':', {text}), '-')"

    fields = (serialize_value(quote(column), data_type) for column, data_type in dtypes)
    return f"unhex(sha2(concat('{seed};', {', '.join(fields)}), 256))"
