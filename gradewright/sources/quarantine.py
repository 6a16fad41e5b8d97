"""Write accepted and quarantined rows in a single pass.

Rows are partitioned into ``outcome=accepted`` and ``outcome=quarantined``. Each partition can be read as a separate
Parquet table, but both are written in one commit, without reading the input twice or caching it.
"""

from pyspark.sql import DataFrame

from gradewright.sources.tables import write_table

OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
IS_ACCEPTED = f"{OUTCOME} = '{ACCEPTED}'"

# Streaming-only outcome for rows that cannot be classified yet.
WAITING = "waiting"
IS_WAITING = f"{OUTCOME} = '{WAITING}'"


def with_outcome(df: DataFrame, accept_condition: str) -> DataFrame:
    """Add the ``outcome`` column. Rows where the condition is false or null are quarantined."""
    return df.selectExpr(
        "*", f"IF({accept_condition}, '{ACCEPTED}', '{QUARANTINED}') AS {OUTCOME}"
    )


def write_with_quarantine(df: DataFrame, path: str, accept_condition: str) -> DataFrame:
    """Overwrite both partitions under ``path`` and read back all rows with their ``outcome``."""
    return write_table(with_outcome(df, accept_condition), path, partition_by=OUTCOME)
