"""Parsing, validation and scoring of numeric form input.

A field is valid if, after trimming ASCII whitespace, it is a finite number in decimal or scientific notation.
Ranges are not checked. A request is rejected if any field is invalid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradewright.frames import aggregate_columns, with_expressions
from gradewright.functions.numbers import clamp, fast_round
from gradewright.functions.sql import (
    all_of,
    array_of,
    first_name_where,
    lookup_by_index,
    quote,
    quote_all,
)
from gradewright.functions.text import is_blank, parse_number
from gradewright.operators.outliers import Fence
from gradewright.operators.scoring import LinearModel

IS_VALID = "bad_field IS NULL"

FORECAST_PLACES = 2


def parse_fields(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse string fields as numbers, replacing invalid values with null."""
    return with_expressions(
        requests, {field: parse_number(quote(field), padded=True) for field in fields}
    )


def filter_valid_requests(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the fields as numbers and keep only the requests where all of them are valid."""
    is_valid = all_of(f"{quote(field)} IS NOT NULL" for field in fields)
    # Filter by exploding to zero or one row: with a regular filter, predicate pushdown would repeat the parsing.
    return (
        parse_fields(requests, fields)
        .selectExpr("*", f"explode(IF({is_valid}, array(1), NULL)) AS _")
        .drop("_")
    )


def count_field_errors(
    requests: DataFrame, fields: Sequence[str], key: str
) -> DataFrame:
    """Return ``(field, n_valid, n_blank, n_malformed)``, deduplicating on ``key`` and the field statuses."""
    statuses = ("valid", "blank", "malformed")
    status_exprs = (
        f"IF({parse_number(column, padded=True)} IS NOT NULL, 0, IF({is_blank(column)}, 1, 2)) AS {column}"
        for column in map(quote, fields)
    )
    field_statuses = requests.selectExpr(quote(key), *status_exprs).distinct()

    def build_count_exprs(field: str) -> dict[str, str]:
        return {
            f"n_{status}": f"count_if({quote(field)} = {code})"
            for code, status in enumerate(statuses)
        }

    return aggregate_columns(field_statuses, fields, build_count_exprs, name="field")


def format_forecast(prediction: str, low: float, high: float) -> str:
    """Build a SQL expression that clamps a raw prediction to ``[low, high]`` and rounds it for display."""
    return fast_round(clamp(prediction, low, high), FORECAST_PLACES)


def validate_requests(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Apply ``parse_fields`` and add the first ``bad_field`` and the unparsed ``raw_fields`` to rejected requests."""
    parsed = parse_fields(
        requests.selectExpr("*", f"struct({quote_all(fields)}) AS raw_fields"), fields
    )
    bad_field = first_name_where({field: f"{quote(field)} IS NULL" for field in fields})
    validated = parsed.selectExpr("*", f"{bad_field} AS bad_field")
    return validated.selectExpr(
        "* EXCEPT (raw_fields)", f"IF({IS_VALID}, NULL, raw_fields) AS raw_fields"
    )


def score_requests(
    requests: DataFrame,
    fields: Sequence[str],
    model: LinearModel,
    low: float,
    high: float,
) -> DataFrame:
    """Replace the fields with a ``prediction`` clamped to ``[low, high]``, or with the rejection reason."""
    if set(model.features) != set(fields):
        raise ValueError(
            f"the model and the form differ in {sorted(set(model.features) ^ set(fields))}"
        )
    predictions = validate_requests(requests, fields).selectExpr(
        "*", f"{model.prediction} AS prediction"
    )
    return with_expressions(
        predictions, {"prediction": format_forecast("prediction", low, high)}
    ).drop(*fields)


def find_outlier_fields(
    parsed: DataFrame, fences: Sequence[Fence], key: str
) -> DataFrame:
    """Return ``(key, feature, entered, lo, hi)`` for every value strictly outside its column's outlier fence."""
    values_expr = (
        f"cast({array_of(quote(fence.column) for fence in fences)} AS array<double>)"
    )
    unpivoted = parsed.selectExpr(
        quote(key), f"posexplode({values_expr}) AS (position, entered)"
    ).selectExpr(
        quote(key),
        f"string({lookup_by_index(fence.column for fence in fences)}) AS feature",
        "entered",
        f"double({lookup_by_index(fence.lo for fence in fences)}) AS lo",
        f"double({lookup_by_index(fence.hi for fence in fences)}) AS hi",
    )
    return unpivoted.filter("entered < lo OR entered > hi")
