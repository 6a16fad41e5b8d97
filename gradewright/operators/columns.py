"""Helpers for selecting, renaming and previewing columns."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradewright.frames import create_local_dataframe
from gradewright.functions.sql import quote, to_ddl_schema

# IDs are bigint, so omitting that type excludes them from outlier removal and standardisation.
NUMERIC_TYPES = ("int", "double")


def numeric_columns(
    df: DataFrame, exclude: Sequence[str] = (), types: Sequence[str] = NUMERIC_TYPES
) -> list[str]:
    """Return the columns of the given types, in schema order. ``decimal`` matches any precision."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype.partition("(")[0] in types and name not in exclude
    ]


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename headers such as ``StudyHours`` or ``Study Hours`` to ``study_hours``."""
    return df.toDF(
        *(
            re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\s+", "_", name.strip()).lower()
            for name in df.columns
        )
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows, numbered in ``position``. The result is non-deterministic without ``order_by``."""
    ordered = df.orderBy(*map(quote, order_by)) if order_by else df
    rows = [(position, *row) for position, row in enumerate(ordered.take(n), start=1)]
    return create_local_dataframe(
        df.sparkSession, rows, to_ddl_schema({"position": "int", **dict(df.dtypes)})
    )
