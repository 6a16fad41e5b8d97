"""Test helpers for comparing results and reading job output."""

import csv
import math
from collections.abc import Callable, Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect(config={"threads": 2, "temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference DuckDB SQL from its companion module, or None if it has none."""
    is_stream = query.__module__.startswith("gradewright.streaming")
    module_name = (
        "gradewright.streaming.results_sql" if is_stream else f"{query.__module__}_sql"
    )
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def as_matrix(table: pa.Table) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy().astype(float) for column in table.columns]
    )


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows sorted by value, in a deterministic order that tolerates floating-point error."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        floats = [value for value, is_float in zip(row, float_mask) if is_float]
        return exact_keys, [
            "" if value is None else f"{round(value, 9) + 0.0:.10e}" for value in floats
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=2e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row!r:.600} instead of {expected_row!r:.600}"


def read_report(folder: str | Path, name: str) -> list[dict[str, str]]:
    with open(
        Path(folder) / "reports" / f"{name}.csv", encoding="utf-8", newline=""
    ) as file:
        return list(csv.DictReader(file))


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a folder, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def fit_reference_ridge(
    rows: np.ndarray, penalty: float = 0.01
) -> tuple[np.ndarray, float]:
    """Return ridge coefficients and intercept fitted directly on the rows, with the last column as the label."""
    centred = np.where(np.ptp(rows, axis=0) > 0, rows - rows.mean(axis=0), 0)
    x, y = centred[:, :-1], centred[:, -1]
    penalty_matrix = np.diag(
        x.std(axis=0) * math.sqrt(len(y) * penalty / (y.std() or 1))
    )
    coefficients = np.linalg.lstsq(
        np.vstack([x, penalty_matrix]), np.append(y, np.zeros(len(penalty_matrix)))
    )[0]
    return coefficients, rows[:, -1].mean() - coefficients @ rows[:, :-1].mean(axis=0)


def matrix_to_df(
    spark: SparkSession, matrix: np.ndarray, columns: Sequence[str], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(pa.table(dict(zip(columns, matrix.T)))).repartition(
        partitions
    )
