"""Streaming outlier detection with IQR fences learned from the stream itself.

The state is one histogram of bucket counts per measure. Histograms are merged across batches and do not grow with
the record count. Quartiles are exact for codes and scores, and have a relative error of at most 0.4% otherwise.
An arrival month closes when the first record of a later month arrives, and only closed months contribute to the
fences. Results are therefore independent of batch boundaries, provided files are processed in arrival order.
"""

from collections.abc import Iterator
from datetime import date
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, lit, trunc

from gradewright.frames import (
    collect_summary,
    unpivot_finite_values,
    create_local_dataframe,
    with_expressions,
)
from gradewright.functions.numbers import is_finite
from gradewright.functions.sql import any_of, literal, names_where, to_ddl_schema
from gradewright.operators.outliers import estimate_fence
from gradewright.operators.quantiles import (
    COUNTS_SCHEMA,
    merge_bucket_counts,
    bucket_counts,
    read_distributions,
)
from gradewright.schema import MEASURES, RECORD_TYPES
from gradewright.sources.quarantine import (
    ACCEPTED,
    IS_WAITING,
    OUTCOME,
    QUARANTINED,
    WAITING,
)
from gradewright.sources.scratch import resolve_output_folder, stage
from gradewright.sources.versions import VersionedTable
from gradewright.streaming.runtime import read_table_stream, run_batches

_MONTHS_PER_FETCH = 12

_BOUND_COLUMNS = [
    f"{column}_{suffix}" for column in MEASURES for suffix in ("lo", "hi")
]
_BOUND_TYPES = dict.fromkeys(_BOUND_COLUMNS, "double")
_RESULT_TYPES = {
    **RECORD_TYPES,
    **_BOUND_TYPES,
    "outlier_columns": "string",
    OUTCOME: "string",
}

# Lower and upper bounds of the fences available so far, keyed by bound column name.
FenceBounds = dict[str, float]


def stream_adaptive_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    warm_up_values: int = 100,
) -> DataFrame:
    """Quarantine records outside the IQR fences computed from all earlier months, and list their outlier columns.

    A measure has no fence until closed months contain at least ``warm_up_values`` of its values. Records that need
    a missing fence remain unclassified until it first becomes available. Quarantined records also contribute to the
    fences, which would otherwise keep narrowing. Classifications are final and are stored in ``records`` with the
    bounds used. Null and NaN are not outliers; infinite values are.
    """
    folder = resolve_output_folder(spark, output_dir)
    state_store = _OutlierStateStore(spark, folder, warm_up_values)
    run_batches(
        read_table_stream(spark, data_dir, "student_records"),
        state_store.load,
        folder,
        interval,
    )
    is_outlier = "outlier_columns != '' AS is_outlier"
    return state_store.records().selectExpr(
        "record_id", "received_at", is_outlier, "outlier_columns"
    )


class _OutlierStateStore:
    """Persistent state: bucket counts for the closed months and the open month, and each batch's classifications.

    Waiting records are reprocessed only when a measure gets its first fence. Records that are still waiting are
    stored in batch ``waiting_since`` or later.
    """

    def __init__(self, spark: SparkSession, folder: str, warm_up_values: int):
        self._spark = spark
        self._warm_up_values = max(warm_up_values, 1)
        self._closed = VersionedTable(spark, f"{folder}/closed_counts", COUNTS_SCHEMA)
        self._open = VersionedTable(spark, f"{folder}/open_counts", COUNTS_SCHEMA)
        self._progress = VersionedTable(
            spark, f"{folder}/progress", "open_month date, waiting_since bigint"
        )
        self._verdicts = VersionedTable(
            spark, f"{folder}/records", to_ddl_schema(_RESULT_TYPES)
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        open_month, waiting_since = self._progress.before(batch_id).first() or (None, 0)
        closed_counts = self._closed.before(batch_id).toArrow()
        open_counts = self._open.before(batch_id).toArrow()
        # Assign records that arrive after their month has closed to the open month.
        records_df = batch_df.withColumn(
            "month", greatest(trunc("received_at", "MM"), lit(open_month))
        )
        previous_bounds = self._ends(closed_counts)
        bounds_by_month = {}
        for month, new_counts in _iter_monthly_counts(records_df):
            if month != open_month:
                closed_counts = merge_bucket_counts(closed_counts, open_counts)
                open_counts = open_counts[:0]
                open_month = month
            bounds_by_month[month], open_counts = self._ends(
                closed_counts
            ), merge_bucket_counts(open_counts, new_counts)
        earliest_bounds: FenceBounds = {}
        for month in reversed(bounds_by_month):
            bounds_by_month[month] = earliest_bounds = (
                earliest_bounds | bounds_by_month[month]
            )

        with_bounds_df = _with_fences(records_df, bounds_by_month)
        if earliest_bounds.keys() - previous_bounds.keys():
            backfill_exprs = {
                name: f"coalesce({name}, {literal(bound)})"
                for name, bound in earliest_bounds.items()
            }
            waiting_df = self._verdicts.read(range(waiting_since, batch_id)).filter(
                IS_WAITING
            )
            with_bounds_df = with_bounds_df.union(
                with_expressions(waiting_df, backfill_exprs).select(
                    with_bounds_df.columns
                )
            )
            waiting_since = batch_id
        self._verdicts.write(
            _classify_records(with_bounds_df), batch_id, partition_by=OUTCOME
        )
        for table, counts in ((self._closed, closed_counts), (self._open, open_counts)):
            table.advance(
                self._spark.createDataFrame(counts, table.schema).coalesce(1), batch_id
            )
        self._progress.advance(
            create_local_dataframe(
                self._spark, [(open_month, waiting_since)], self._progress.schema
            ),
            batch_id,
        )

    def records(self) -> DataFrame:
        """Return each record once, whether classified or still waiting."""
        _, waiting_since = self._progress.latest().first() or (None, 0)
        return self._verdicts.read().filter(
            f"NOT {IS_WAITING} OR version >= {waiting_since}"
        )

    def _ends(self, counts: pa.Table) -> FenceBounds:
        bounds = {}
        for column, distribution in zip(
            MEASURES, read_distributions(counts, len(MEASURES))
        ):
            if distribution.n >= self._warm_up_values:
                fence = estimate_fence(column, distribution)
                bounds |= {f"{column}_lo": fence.lo, f"{column}_hi": fence.hi}
        return bounds


def _iter_monthly_counts(records_df: DataFrame) -> Iterator[tuple[date, pa.Table]]:
    """Yield each month's bucket counts in order, fetching a few months at a time to limit driver memory."""
    counts_df = stage(
        bucket_counts(
            unpivot_finite_values(records_df, MEASURES, ["month"]),
            [()] * len(MEASURES),
            ["month"],
        )
    )
    months = sorted(
        row.month for row in collect_summary(records_df.select("month").distinct())
    )
    for month_chunk in batched(months, _MONTHS_PER_FETCH):
        chunk_counts = counts_df.filter(
            col("month").between(month_chunk[0], month_chunk[-1])
        ).toArrow()
        for month in month_chunk:
            yield month, chunk_counts.filter(pc.field("month") == month).drop_columns(
                "month"
            )


def _with_fences(
    records_df: DataFrame, bounds_by_month: dict[date, FenceBounds]
) -> DataFrame:
    """Join each record to its month's fences. The lookup has one row per month, so it is safe to broadcast."""
    rows = [
        (month, *map(bounds.get, _BOUND_COLUMNS))
        for month, bounds in bounds_by_month.items()
    ]
    fences_df = create_local_dataframe(
        records_df.sparkSession, rows, to_ddl_schema({"month": "date", **_BOUND_TYPES})
    )
    return records_df.join(broadcast(fences_df), "month").drop("month")


def _classify_records(with_bounds_df: DataFrame) -> DataFrame:
    missing_fence = any_of(f"{is_finite(c)} AND {c}_lo IS NULL" for c in MEASURES)
    outlier_conditions = {
        c: f"IF({is_finite(c)}, {c} < {c}_lo OR {c} > {c}_hi, abs({c}) = double('inf'))"
        for c in MEASURES
    }
    flagged_df = with_bounds_df.selectExpr(
        "*",
        f"IF({missing_fence}, NULL, {names_where(outlier_conditions)}) AS outlier_columns",
    )
    outcome = f"IF(outlier_columns IS NULL, '{WAITING}', IF(outlier_columns = '', '{ACCEPTED}', '{QUARANTINED}'))"
    return flagged_df.selectExpr("*", f"{outcome} AS {OUTCOME}")
