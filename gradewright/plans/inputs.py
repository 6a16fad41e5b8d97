"""Shared helpers for loading and preparing job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradewright.operators.cleaning import CleaningResult, clean
from gradewright.operators.columns import snake_case_columns
from gradewright.operators.duplicates import drop_missing
from gradewright.operators.moments import Moments, moments_by_group
from gradewright.operators.scaling import Scaler, collect_scaler, select_scales
from gradewright.operators.scoring import LinearModel
from gradewright.schema import ANCHOR, FEATURES, HIGHEST_GRADE, LABEL
from gradewright.session import broadcast_bytes, run_concurrently
from gradewright.sources.csv_files import read_csv, read_csv_text
from gradewright.sources.filesystem import size_in_bytes
from gradewright.sources.models import collect_models
from gradewright.sources.tables import read_records, read_table, records_path

# The model run used for forecasts by default.
LIVE_RUN = 1


def read_input(
    spark: SparkSession, path: str, input_format: str, as_text: bool = False
) -> DataFrame:
    """Read a table in any Spark format and convert column names to snake case (``ExamScore`` to ``exam_score``).

    ``csv`` has one record per line, so large files are splittable; ``multiline-csv`` allows line breaks within fields.
    Both use schema inference unless ``as_text`` is set, in which case ``read_csv_text`` reads them as strings.
    """
    if input_format in ("csv", "multiline-csv"):
        reader = read_csv_text if as_text else read_csv
        return snake_case_columns(reader(spark, path, multi_line=input_format != "csv"))
    return snake_case_columns(spark.read.load(path, input_format))


def clean_grades(
    records: DataFrame, keep: Sequence[str] | None = None, source: str | None = None
) -> CleaningResult:
    """Run ``clean`` with the grade as the label and the exam score as the reference for detecting reversed coding.

    ``source`` is the path of the Parquet table the records were read directly from, if any. A table too large to
    broadcast is rescanned instead of shuffled and copied. For smaller tables, the extra jobs outweigh the savings.
    """
    spark = records.sparkSession
    rescan = source is not None and size_in_bytes(spark, source) > broadcast_bytes(
        spark
    )
    return clean(records, LABEL, ANCHOR, HIGHEST_GRADE, keep, rescan)


def clean_records(
    spark: SparkSession, data_dir: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Read and clean the records. Incomplete rows are not reported here, so they are dropped before the shuffle."""
    return clean_grades(
        drop_missing(read_records(spark, data_dir)), keep, records_path(data_dir)
    ).rows


def compute_term_moments(spark: SparkSession, data_dir: str) -> dict[str, Moments]:
    """Compute the moments of the features and the grade for each term."""
    return moments_by_group(
        read_records(spark, data_dir).filter("term IS NOT NULL"),
        [*FEATURES, LABEL],
        "term",
    )


def saved_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    """Load the saved means and standard deviations, in feature order."""
    return select_scales(
        collect_scaler(read_table(spark, data_dir, "saved_scaler")), FEATURES
    )


def saved_models(spark: SparkSession, data_dir: str) -> dict[int, LinearModel]:
    """Load each run's saved model and combine it with the saved scaler so it can score raw values."""
    table = read_table(spark, data_dir, "saved_models")
    models, scaler = run_concurrently(
        spark, lambda: collect_models(table), lambda: saved_scaler(spark, data_dir)
    )
    return {run: model.on_raw_values(scaler) for run, model in models.items()}


def load_saved_model(
    spark: SparkSession, data_dir: str, run: int = LIVE_RUN
) -> LinearModel:
    """Load one run's model from ``saved_models``, defaulting to the live run."""
    models = saved_models(spark, data_dir)
    if run not in models:
        raise ValueError(f"the saved models in {data_dir} have no run {run}")
    return models[run]
