"""DataFrame helpers shared across packages."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradewright.functions.numbers import finite, is_finite
from gradewright.functions.rows import is_complete
from gradewright.functions.sql import array_of, literal, quote, struct_of

# Summaries have one row per column, class, term or model. Exceeding this limit suggests a wrong grouping column.
MAX_SUMMARY_ROWS = 100_000

WEIGHT = "_weight"
TOTAL_WEIGHT = f"sum({WEIGHT})"


def aggregate(
    df: DataFrame, by: Sequence[str] = (), /, **expressions: str
) -> DataFrame:
    """Group by the ``by`` columns and compute the named SQL aggregates."""
    agg_exprs = (
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    )
    return df.groupBy(*map(quote, by)).agg(*agg_exprs)


def aggregate_columns(
    df: DataFrame,
    columns: Iterable[str],
    stats_fn: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Compute the ``stats_fn(column)`` aggregates in a single pass, returning one row per group and column."""
    stats_array = array_of(
        struct_of({name: literal(column), **stats_fn(column)}) for column in columns
    )
    return aggregate(df, by, _rows=stats_array).selectExpr(
        *map(quote, by), "inline(_rows)"
    )


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns in the given order, escaping special characters in their names."""
    return df.selectExpr(*map(quote, columns))


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def filter_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null and finite."""
    dtypes = dict(df.dtypes)
    return df.where(
        is_complete([(column, dtypes[column]) for column in columns], infinite_too=True)
    )


def select_finite_columns(
    df: DataFrame, columns: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``id_cols`` unchanged and ``columns`` as doubles, replacing NaN and infinities with null."""
    return df.selectExpr(
        *map(quote, id_cols),
        *(f"{finite(name)} AS {name}" for name in map(quote, columns)),
    )


def unpivot_finite_values(
    df: DataFrame, columns: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*id_cols, position, value)``, one row per finite value. ``position`` indexes into ``columns``."""
    values = array_of(f"double({quote(column)})" for column in columns)
    return df.selectExpr(
        *map(quote, id_cols), f"posexplode({values}) AS (position, value)"
    ).where(is_finite("value"))


def unpivot_weighted_values(
    df: DataFrame, columns: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot finite values with a row count in ``_weight``, which is 1 unless ``df`` comes from ``count_values``."""
    weighted_df = df if WEIGHT in df.columns else df.selectExpr("*", f"1L AS {WEIGHT}")
    return unpivot_finite_values(weighted_df, columns, [*id_cols, WEIGHT])


def count_values(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return one row per group, column and distinct value, with its count in ``_weight`` and the other columns null.

    Quantiles, histograms, densities and box plots accept these counts instead of raw rows, so they share one scan.
    """
    grouping_sets = [[quote(by), quote(column)] for column in columns]
    return df.groupingSets(grouping_sets, *map(quote, [by, *columns])).agg(
        count("*").alias(WEIGHT)
    )


def unpivot_finite_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*id_cols, position, x, y)``, one row per column pair where both values are finite."""
    xs = array_of(f"double({quote(x)})" for x, _ in pairs)
    ys = array_of(f"double({quote(y)})" for _, y in pairs)
    xy_df = df.selectExpr(
        *map(quote, id_cols), f"{xs} AS xs", f"{ys} AS ys"
    ).selectExpr(*map(quote, id_cols), "posexplode(xs) AS (position, x)", "ys")
    return filter_finite(
        xy_df.selectExpr(*map(quote, id_cols), "position", "x", "ys[position] AS y"),
        ("x", "y"),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow. The rows are embedded in the plan, so reading them triggers no Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_summary(df: DataFrame) -> list[Row]:
    """Collect a small summary to the driver, raising ``ValueError`` if it exceeds ``MAX_SUMMARY_ROWS``."""
    rows = df.limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ValueError(
            f"expected a short summary, but {df.columns} has more than {MAX_SUMMARY_ROWS} rows"
        )
    return rows


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a summary as a local DataFrame so that reusing it does not rescan its input."""
    return create_local_dataframe(df.sparkSession, collect_summary(df), df.schema)
