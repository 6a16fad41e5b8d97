"""Streaming ingestion of uploaded CSV lines, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import aggregate
from gradewright.functions.sql import literal, to_ddl_schema
from gradewright.operators.skew import lookup_join
from gradewright.operators.uploads import (
    IS_PARSED_OK,
    filter_data_lines,
    parse_header_layouts,
    parse_by_layout,
)
from gradewright.schema import UPLOAD_TYPES
from gradewright.sources.quarantine import (
    ACCEPTED,
    IS_ACCEPTED,
    IS_WAITING,
    OUTCOME,
    QUARANTINED,
    WAITING,
)
from gradewright.sources.scratch import resolve_output_folder, stage
from gradewright.sources.versions import KeyedTable, VersionedTable
from gradewright.streaming.runtime import read_table_stream, run_batches

_LINE_TYPES = {
    "file_id": "bigint",
    "line_no": "int",
    "raw_line": "string",
    "status": "string",
}
_LAYOUT_TYPES = {
    "file_id": "bigint",
    "n_fields": "int",
    **{f"place_{i}": "int" for i in range(len(UPLOAD_TYPES))},
}

# Line counts computed for each file that appears in a micro-batch.
_COUNT_AGGREGATES = {
    f"n_{kind}": f"count_if(kind = '{kind}')"
    for kind in ("ok", "bad_header", "malformed", "bad_value", "header", WAITING)
}


class UploadStateStore:
    """Stores the header layouts, classified lines and line counts of all processed batches.

    A line that arrives before its file's header is stored as waiting and counts as ``bad_header`` until the batch
    containing the header reprocesses it. Each header arrives only once, so a line is reprocessed only once.

    The only prior state a batch reads is the waiting lines and the headers in the ID range of the files it continues.
    """

    def __init__(self, spark: SparkSession, folder: str):
        line_types = {**_LINE_TYPES, **UPLOAD_TYPES, OUTCOME: "string"}
        count_types = dict.fromkeys(["file_id", *_COUNT_AGGREGATES], "bigint")
        self._layouts = KeyedTable(
            spark, f"{folder}/headers", to_ddl_schema(_LAYOUT_TYPES), ["file_id"]
        )
        self._waiting = VersionedTable(
            spark, f"{folder}/waiting", to_ddl_schema(_LINE_TYPES)
        )
        self._lines = VersionedTable(
            spark, f"{folder}/lines", to_ddl_schema(line_types)
        )
        self._tallies = VersionedTable(
            spark, f"{folder}/tallies", to_ddl_schema(count_types)
        )

    def load(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = filter_data_lines(batch_df)
        headers_df = stage(parse_header_layouts(batch_df, UPLOAD_TYPES))
        layouts_df = headers_df
        pending_df = self._waiting.before(batch_id)
        if batch_id:
            layouts_df = headers_df.union(self._earlier_layouts(lines_df, headers_df))
            lines_df = lines_df.union(
                lookup_join(pending_df, headers_df, ["file_id"], "semi").drop("status")
            )
            pending_df = lookup_join(pending_df, headers_df, ["file_id"], "anti")
        self._lines.write(
            _classify_lines(lines_df, layouts_df), batch_id, partition_by=OUTCOME
        )
        stored_df = self._lines.read([batch_id])
        self._waiting.advance(
            pending_df.union(stored_df.filter(IS_WAITING).select(*_LINE_TYPES)),
            batch_id,
        )
        self._layouts.upsert(headers_df, batch_id)
        statuses_df = stored_df.selectExpr(
            "file_id", f"IF({IS_WAITING}, {OUTCOME}, status) AS kind"
        )
        received_df = batch_df.selectExpr(
            "file_id", "IF(line_no = 1, 'header', NULL) AS kind"
        )
        self._tallies.write(
            aggregate(statuses_df.union(received_df), ["file_id"], **_COUNT_AGGREGATES),
            batch_id,
        )

    def accepted(self) -> DataFrame:
        """Return the successfully parsed lines as typed columns."""
        return (
            self._lines.read()
            .filter(IS_ACCEPTED)
            .select("file_id", "line_no", *UPLOAD_TYPES)
        )

    def quarantined(self) -> DataFrame:
        """Return the raw text and status of lines that failed to parse or still have no header."""
        invalid_df = self._lines.read().filter(f"{OUTCOME} = '{QUARANTINED}'")
        return invalid_df.select(*_LINE_TYPES).union(self._waiting.latest())

    def receipts(self) -> DataFrame:
        """Return each file's line counts by status."""
        return aggregate(
            self._tallies.read(),
            ["file_id"],
            n_ok="sum(n_ok)",
            n_bad_header="sum(n_bad_header) + IF(sum(n_header) = 0, sum(n_waiting), 0)",
            n_malformed="sum(n_malformed)",
            n_bad_value="sum(n_bad_value)",
        )

    def _earlier_layouts(self, lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        """Return the stored layouts of files that have data lines but no header in this batch."""
        file_ids_df = stage(
            lines_df.select("file_id").distinct().join(headers_df, "file_id", "anti")
        )
        min_id, max_id = map(
            literal,
            aggregate(file_ids_df, low="min(file_id)", high="max(file_id)").first(),
        )
        return stage(
            self._layouts.read(f"file_id BETWEEN {min_id} AND {max_id}").join(
                file_ids_df, "file_id", "semi"
            )
        )


def _classify_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        lines_df, layouts_df.selectExpr("*", "true AS has_header"), ["file_id"]
    )
    outcome_sql = f"IF(has_header, IF({IS_PARSED_OK}, '{ACCEPTED}', '{QUARANTINED}'), '{WAITING}') AS {OUTCOME}"
    return parse_by_layout(joined_df, UPLOAD_TYPES).selectExpr(
        "* EXCEPT (has_header)", outcome_sql
    )


def stream_ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append valid lines to a typed table, quarantine the rest, and return each file's line counts by status.

    Use ``UploadStateStore`` to read both tables from the output folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = UploadStateStore(spark, folder)
    run_batches(
        read_table_stream(spark, data_dir, "upload_lines").drop("uploaded_at"),
        store.load,
        folder,
        interval,
    )
    return store.receipts()
