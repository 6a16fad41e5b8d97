"""Cleaning pipeline: deduplicate, drop rows with missing values, fix reverse-coded labels and remove outliers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, Row

from gradewright.frames import (
    aggregate,
    collect_summary,
    materialize_summary,
    create_local_dataframe,
)
from gradewright.functions.rows import missing_conditions
from gradewright.functions.sql import array_of, first_name_where, literal, struct_of
from gradewright.operators.columns import numeric_columns
from gradewright.operators.duplicates import COPIES, count_copies, count_stored_copies
from gradewright.operators.labels import (
    check_coding,
    original_column_name,
    reverse_code,
)
from gradewright.operators.outliers import (
    Fence,
    apply_fences,
    first_outlier_column,
    summarize_outlier_steps,
    sequential_fences,
)
from gradewright.operators.profile import WHOLE_ROW
from gradewright.session import run_concurrently
from gradewright.sources.scratch import stage

_FIRST_MISSING = "_first_missing"
_IS_COMPLETE = f"{_FIRST_MISSING} IS NULL"


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned ``rows`` and the intermediate results used for reporting.

    ``counted``  distinct input rows with their occurrence counts.
    ``coding``   single-row result of the label's reverse-coding check.
    ``fences``   outlier fences, in the order they are applied.
    """

    rows: DataFrame
    counted: DataFrame
    coding: DataFrame
    fences: Sequence[Fence]

    @cached_property
    def _fates(self) -> list[Row]:
        """Distinct and total row counts, grouped by completeness and first outlier column."""
        outcomes = self.counted.selectExpr(
            COPIES,
            f"{_IS_COMPLETE} AS complete",
            f"{first_outlier_column(self.fences)} AS breach",
        )
        return collect_summary(
            aggregate(
                outcomes, ["complete", "breach"], n="count(*)", n_input=f"sum({COPIES})"
            )
        )

    @property
    def _breaches(self) -> dict[str | None, int]:
        return {
            outcome.breach: outcome.n for outcome in self._fates if outcome.complete
        }

    def duplicates(self) -> DataFrame:
        """Return the total, distinct and duplicate row counts of the input."""
        n_rows = sum(outcome.n_input for outcome in self._fates)
        n_distinct = sum(outcome.n for outcome in self._fates)
        schema = "n_rows bigint, n_distinct bigint, n_duplicates bigint"
        return create_local_dataframe(
            self.rows.sparkSession, [(n_rows, n_distinct, n_rows - n_distinct)], schema
        )

    def steps(self) -> DataFrame:
        """Return the quartiles, fences and number of rows removed at each outlier removal step."""
        return summarize_outlier_steps(
            self.rows.sparkSession, self.fences, self._breaches
        )

    def funnel(self) -> DataFrame:
        """Return the row counts before and after each cleaning stage."""
        row_counts = (
            sum(outcome.n_input for outcome in self._fates),
            sum(outcome.n for outcome in self._fates),
            sum(self._breaches.values()),
            self._breaches.get(None, 0),
        )
        rows = [
            (
                name,
                before,
                after,
                before - after,
                100 * (before - after) / before if before else None,
            )
            for name, (before, after) in zip(
                ("duplicates", "missing", "outliers"), pairwise(row_counts)
            )
        ]
        schema = "stage string, n_before bigint, n_after bigint, n_removed bigint, pct double"
        return create_local_dataframe(self.rows.sparkSession, rows, schema)

    def rejected(self) -> DataFrame:
        """Return the dropped rows with their ``reason``, offending ``column_name`` and input row count ``n_rows``.

        A duplicated row appears once for its duplicates, and again if the deduplicated row is also dropped.
        """
        duplicate_rejection = {
            "reason": "'duplicate'",
            "column_name": literal(WHOLE_ROW),
            "n_rows": f"{COPIES} - 1",
        }
        quality_rejection = {
            "reason": f"IF({_IS_COMPLETE}, 'outlier', 'missing')",
            "column_name": "_fault",
            "n_rows": "bigint(_fault IS NOT NULL)",
        }
        return (
            self.counted.selectExpr(
                "*",
                f"coalesce({_FIRST_MISSING}, {first_outlier_column(self.fences)}) AS _fault",
            )
            .filter(f"{COPIES} > 1 OR _fault IS NOT NULL")
            .selectExpr(
                "*",
                f"inline({array_of(map(struct_of, (duplicate_rejection, quality_rejection)))})",
            )
            .filter("n_rows > 0")
            .drop(COPIES, _FIRST_MISSING, "_fault")
        )


def clean(
    df: DataFrame,
    label: str,
    anchor: str,
    top: int,
    keep: Sequence[str] | None = None,
    rescan: bool = False,
) -> CleaningResult:
    """Clean a table whose ``label`` ranges from 0 to ``top`` and should correlate positively with ``anchor``.

    Outliers are removed from every numeric column except the label, in schema order. If ``keep`` is given,
    non-numeric columns outside it are used for deduplication but dropped from the output.

    The data is shuffled once, for deduplication. All later steps scan the staged result.
    With ``rescan``, only candidate duplicates are shuffled, and the other rows are staged only if ``keep`` prunes
    columns. The input must then meet the requirements of ``count_stored_copies``.
    """
    if invalid_columns := [
        name
        for name in (label, anchor)
        if name not in df.columns or dict(df.dtypes)[name] == "string"
    ]:
        raise ValueError(f"cleaning needs numbers in the columns {invalid_columns}")
    outlier_columns = numeric_columns(df, exclude=(label, original_column_name(label)))
    output_columns = [
        name
        for name in df.columns
        if keep is None or name in (*keep, *outlier_columns, label, anchor)
    ]
    flagged = df.selectExpr(
        "*", f"{first_name_where(missing_conditions(df.dtypes))} AS {_FIRST_MISSING}"
    )
    deduplicated = (count_stored_copies if rescan else count_copies)(
        flagged, [*output_columns, _FIRST_MISSING]
    )
    if not rescan or output_columns != df.columns:
        deduplicated = stage(deduplicated)
    complete_rows = deduplicated.filter(_IS_COMPLETE).drop(COPIES, _FIRST_MISSING)
    coding, fences = run_concurrently(
        df.sparkSession,
        lambda: materialize_summary(check_coding(complete_rows, label, anchor)),
        lambda: sequential_fences(complete_rows, outlier_columns),
    )
    cleaned = reverse_code(
        apply_fences(complete_rows, fences), label, top, coding.first().reversed
    )
    return CleaningResult(cleaned, deduplicated, coding, fences)
