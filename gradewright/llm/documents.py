"""Input contract and scratch storage for the corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators follow these rules:

* Null text is treated as an empty string. Texts have no length limit and are never truncated.
* Every input row gets a result, so an empty corpus produces empty output.
* Rows with the same id and text are duplicates of one document. Each of them gets that document's result.
* Rows with the same id but different text are distinct documents, ordered by a digest of the text.
* Null ids are preserved and sort last.
* Other columns are never read or modified, regardless of their names.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gradewright.operators.skew import lookup_join
from gradewright.session import settings
from gradewright.sources.scratch import scratch_scope

# Composite key that identifies and orders documents. Neither column is ever null.
KEY = ["_id", "_digest"]
KEY_SCHEMA = "_id long, _digest long"

_TEXT = "coalesce(string(text), '')"
_KEY_EXPRESSIONS = (
    f"coalesce(bigint(doc_id), {2**63 - 1}L) AS _id",
    f"bigint(conv(left(sha2({_TEXT}, 256), 15), 16, 10)) AS _digest",
)

_SPARK_CONFIGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_keyed_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, the key columns, a non-null ``text`` and the SQL expressions in ``extra_exprs``."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", *_KEY_EXPRESSIONS, f"{_TEXT} AS text", *extra_exprs
    )


def select_keyed_rows(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the key and ``extra_exprs``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(*_KEY_EXPRESSIONS, *extra_exprs, "struct(*) AS row")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys``, a staged table with one row per key."""
    return lookup_join(
        select_keyed_rows(docs), excluded_keys.select(KEY), KEY, "anti"
    ).select("row.*")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` that also cleans up each step's shuffle files as soon as its table is written.

    Peak disk usage is then set by the largest step, and losing an executor only recomputes the current step.
    """
    with settings(spark, _SPARK_CONFIGS), scratch_scope() as retain:
        yield retain
