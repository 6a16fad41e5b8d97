"""Write small reports as single CSV files and log their contents."""

import csv
import io
import logging

from pyspark.sql import DataFrame

from gradewright.frames import collect_summary, create_local_dataframe
from gradewright.sources import filesystem

log = logging.getLogger(__name__)


def write_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<folder>/reports/<name>.csv``, with a header and no byte-order mark, and return its rows."""
    rows = collect_summary(df)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([df.columns, *rows])
    filesystem.write_text(
        df.sparkSession, f"{folder}/reports/{name}.csv", buffer.getvalue()
    )
    log.info("%s\n%s", name, buffer.getvalue())
    return create_local_dataframe(df.sparkSession, rows, df.schema)
