"""Preprocess raw records into the two CSV exports used for charts and training, with reports for each step."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import collect_summary, select_columns, create_local_dataframe
from gradewright.operators.cleaning import CleaningResult
from gradewright.operators.columns import numeric_columns, preview
from gradewright.operators.correlation import rank_features
from gradewright.operators.labels import class_report, original_column_name
from gradewright.operators.profile import collect_statistics, describe, missing_counts
from gradewright.operators.scaling import apply_scaler, scaler_from_statistics, z_name
from gradewright.plans.features import summarise_selection, select_top_features
from gradewright.plans.inputs import clean_grades, read_input
from gradewright.schema import FEATURES, LABEL
from gradewright.session import run_concurrently
from gradewright.sources.csv_files import read_csv, write_csv
from gradewright.sources.reports import write_report
from gradewright.sources.scratch import resolve_output_folder
from gradewright.sources.tables import read_records, records_path

log = logging.getLogger(__name__)

CLEAN_EXPORT = "clean_csv"
ZSCORED_EXPORT = "zscored_csv"


def preprocess(
    spark: SparkSession, input_path: str, output_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """Clean and standardise a table, overwrite its exports and reports, and return the z-scored rows.

    The table must have a final grade and an exam score; every other int or double column is treated as a measure.
    The ``csv`` and ``multiline-csv`` formats use schema inference. The returned DataFrame may rescan a Parquet input,
    so the input must not change while the DataFrame is in use.
    """
    records = read_input(spark, input_path, input_format)
    if missing_features := [
        feature for feature in FEATURES if feature not in numeric_columns(records)
    ]:
        log.warning(
            "training will need %s, but they are absent or not read as int or double",
            ", ".join(missing_features),
        )
    cleaning, _ = run_concurrently(
        spark,
        lambda: clean_grades(
            records, source=input_path if input_format == "parquet" else None
        ),
        lambda: write_report(missing_counts(records), output_dir, "missing_values"),
    )
    zscored, *_ = run_concurrently(
        spark,
        lambda: export_clean(cleaning.rows, output_dir),
        *(
            partial(report, cleaning, output_dir)
            for report in (
                _report_dropped_rows,
                _report_class_balance,
                _report_features,
            )
        ),
    )
    return zscored


def export_clean(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the clean and z-scored exports, computing z-scores and summary statistics for every numeric column."""
    spark = df.sparkSession
    numeric_cols = numeric_columns(df)

    def export_zscored() -> DataFrame:
        column_stats = collect_statistics(df, numeric_cols)
        zscored = apply_scaler(df, scaler_from_statistics(column_stats))
        run_concurrently(
            spark,
            lambda: write_csv(zscored, f"{output_dir}/{ZSCORED_EXPORT}"),
            lambda: write_report(
                preview(select_columns(zscored, map(z_name, numeric_cols))),
                output_dir,
                "zscore_preview",
            ),
            lambda: write_report(
                describe(df, numeric_cols, known=column_stats),
                output_dir,
                "description",
            ),
        )
        return zscored

    return run_concurrently(
        spark, export_zscored, lambda: write_csv(df, f"{output_dir}/{CLEAN_EXPORT}")
    )[0]


def _report_dropped_rows(cleaning: CleaningResult, output_dir: str) -> None:
    write_report(cleaning.duplicates(), output_dir, "duplicates")
    write_report(cleaning.steps(), output_dir, "outliers")
    write_report(cleaning.funnel(), output_dir, "funnel")


def _report_class_balance(cleaning: CleaningResult, output_dir: str) -> None:
    coding = write_report(cleaning.coding, output_dir, "label_coding").first()
    if coding.reversed:
        log.warning(
            "%s fell as the exam score rose (r = %.3f) and has been reversed",
            LABEL,
            coding.r_before,
        )
    balance = write_report(
        class_report(cleaning.rows, LABEL), output_dir, "classes"
    ).first()
    if balance and balance.imbalanced:
        log.warning(
            "the grades are imbalanced (%.2f to 1); consider weights or resampling",
            balance.imbalance_ratio,
        )


def _report_features(cleaning: CleaningResult, output_dir: str) -> None:
    measures = numeric_columns(
        cleaning.rows, exclude=(LABEL, original_column_name(LABEL))
    )
    ranking = write_report(
        rank_features(cleaning.rows, measures, LABEL), output_dir, "correlations"
    )
    write_report(select_top_features(ranking), output_dir, "top_correlations")
    write_report(summarise_selection(ranking), output_dir, "selected_features")


def preprocess_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the preprocessing job: profile, clean, fix the grade coding, remove outliers, standardise, rank and export.

    Returns the cleaned rows with a z-score for every numeric column. See ``preprocess``.
    """
    return preprocess(
        spark, records_path(data_dir), resolve_output_folder(spark, output_dir)
    )


def export_records_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all records as spreadsheet-compatible CSV and read them back.

    All values round-trip unchanged, except that empty strings become null.
    """
    records = read_records(spark, data_dir)
    return read_csv(spark, _export_records(records, output_dir), records.schema)


def check_export_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the records and compare their stored types with those a downstream consumer would infer.

    Cleaning depends on column types, so an id inferred as an int or a measure inferred as a string changes its result.
    """
    records = read_records(spark, data_dir)
    inferred_profile = missing_counts(
        read_csv(spark, _export_records(records, output_dir))
    )
    stored_types = dict(records.dtypes)
    rows = [
        (name, stored_types[name], data_type, n_missing)
        for name, data_type, n_missing in collect_summary(inferred_profile)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "column_name string, stored_type string, inferred_type string, n_missing bigint",
    )


def _export_records(records: DataFrame, output_dir: str | None) -> str:
    path = f"{resolve_output_folder(records.sparkSession, output_dir)}/records_csv"
    write_csv(records, path)
    return path
