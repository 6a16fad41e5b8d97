"""Merge record changes (regrades, late entries and withdrawals) into stored tables.

The latest change per record is applied, with ties broken by the highest ``change_id``. It replaces every row with
that ``record_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from gradewright.functions.sql import to_ddl_schema
from gradewright.operators.duplicates import diff_tables, drop_missing, resolve_versions
from gradewright.operators.labels import original_column_name
from gradewright.operators.ranking import latest_per_key
from gradewright.operators.scaling import fit_scales
from gradewright.operators.skew import repartition_by_key, lookup_join
from gradewright.plans.inputs import clean_grades, clean_records
from gradewright.schema import FEATURES, LABEL, RECORD_TYPES
from gradewright.session import run_concurrently
from gradewright.sources.quarantine import IS_ACCEPTED, OUTCOME, with_outcome
from gradewright.sources.scratch import resolve_output_folder, scratch_scope, stage
from gradewright.sources.tables import read_records, read_table, write_table
from gradewright.sources.versions import KeyedTable, VersionedTable

_RECORD_KEY = ["record_id"]
_CHANGE_ORDER = ["changed_at", "change_id"]


def merge_record_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the stored record table and return it, running the initial load first if needed.

    Only changed records are written. Each keeps its change metadata, and deleted records remain as tombstones, so a
    late-arriving older change cannot overwrite a newer one.
    """
    records_df = read_records(spark, data_dir)
    changes_df = read_table(spark, data_dir, "record_changes")
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/records",
        changes_df.schema,
        _RECORD_KEY,
    )
    with scratch_scope():
        if table.next_version() == 0:
            table.upsert(
                changes_df.limit(0).unionByName(records_df, allowMissingColumns=True)
            )
            table.upsert(latest_per_key(changes_df, _RECORD_KEY, _CHANGE_ORDER))
        elif not (
            newer_changes_df := stage(_filter_newer_changes(changes_df, table.read()))
        ).isEmpty():
            table.upsert(newer_changes_df)
    return table.read().filter("is_removal IS NOT true").select(*records_df.columns)


def _filter_newer_changes(changes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    applied_df = stored_df.filter("change_id IS NOT NULL").selectExpr(
        "*", "true AS is_applied"
    )
    candidates_df = changes_df.selectExpr("*", "false AS is_applied").unionByName(
        applied_df
    )
    return (
        latest_per_key(candidates_df, _RECORD_KEY, [*_CHANGE_ORDER, "is_applied"])
        .filter("NOT is_applied")
        .drop("is_applied")
    )


def refresh_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the changes to the stored clean table and return the added and removed rows.

    Outlier fences and the grade direction are recomputed, so unchanged records may also be added or removed. Directly
    changed records are flagged ``is_direct``. ``clean`` retains its baseline and gets a new version only if rows differ.
    """
    folder = resolve_output_folder(spark, output_dir)
    clean_table = VersionedTable(
        spark,
        f"{folder}/clean",
        to_ddl_schema(RECORD_TYPES | {original_column_name(LABEL): "int"}),
    )

    def ensure_initial_load() -> None:
        if not clean_table.has(0):
            clean_table.write(clean_records(spark, data_dir), 0)

    with scratch_scope():
        cleaning_result, _ = run_concurrently(
            spark,
            lambda: clean_grades(
                drop_missing(merge_record_changes(spark, data_dir, folder))
            ),
            ensure_initial_load,
        )
        changed_ids_df = (
            read_table(spark, data_dir, "record_changes")
            .selectExpr(*_RECORD_KEY, "true AS is_touched")
            .distinct()
        )
        joined_df = lookup_join(
            stage(diff_tables(clean_table.before(1), cleaning_result.rows)),
            stage(changed_ids_df),
            _RECORD_KEY,
        )
        diff_df = joined_df.selectExpr(
            "change", "is_touched IS true AS is_direct", *clean_table.schema.names
        )
        published_df = write_table(diff_df, f"{folder}/clean_changes")
        latest_version = clean_table.versions()[-1]
        if not (
            diff_tables(clean_table.latest(), cleaning_result.rows)
            if latest_version
            else published_df
        ).isEmpty():
            clean_table.write(cleaning_result.rows, latest_version + 1)
    return published_df


def resolve_record_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate conflicting record versions, keeping one whole row per record and quarantining the rest.

    The most recently received version is kept, with ties broken by completeness. Returns the accepted rows with
    ``n_versions``, as stored in ``resolved`` for downstream cleaning.
    """
    with scratch_scope():
        outcomes_df = with_outcome(
            resolve_versions(read_records(spark, data_dir), "record_id", "received_at"),
            "is_winner",
        )
        stored_df = write_table(
            outcomes_df.drop("is_winner"),
            f"{resolve_output_folder(spark, output_dir)}/resolved",
            OUTCOME,
        )
    return stored_df.filter(IS_ACCEPTED).drop(OUTCOME)


def refresh_scaler_after_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored per-course scalers to match a full refit with all changes applied.

    Only the source and destination courses of changed records are refitted. Statistics are not adjusted by
    subtraction, which would lose precision when an extreme value is removed.
    """
    columns = ["record_id", "course_id", *FEATURES]
    records_df = read_records(spark, data_dir).select(*columns)
    changes_df = read_table(spark, data_dir, "record_changes").select(
        *_CHANGE_ORDER, "is_removal", *columns
    )
    schema = "course_id bigint, feature string, n bigint, mean double, std double"
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/course_scalers",
        schema,
        ["course_id", "feature"],
    )

    def ensure_initial_load() -> None:
        if table.next_version() == 0:
            table.upsert(_fit_course_scales(records_df))

    with scratch_scope():
        refitted_df, _ = run_concurrently(
            spark,
            lambda: _refit_changed_courses(records_df, changes_df),
            ensure_initial_load,
        )
        table.upsert(refitted_df)
    return table.read().filter("n > 0")


def _fit_course_scales(df: DataFrame) -> DataFrame:
    partitioned_df = repartition_by_key(
        df.filter("course_id IS NOT NULL").select("course_id", *FEATURES), ["course_id"]
    )
    return fit_scales(partitioned_df, FEATURES, ["course_id"])


def _refit_changed_courses(records_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Refit scales for affected courses. A feature with no remaining values gets ``n = 0`` as a tombstone."""
    latest_changes_df = stage(latest_per_key(changes_df, _RECORD_KEY, _CHANGE_ORDER))
    changed_ids_df = latest_changes_df.select(*_RECORD_KEY)
    previous_courses_df = lookup_join(
        records_df.select("record_id", "course_id"), changed_ids_df, _RECORD_KEY, "semi"
    )
    affected_courses_df = stage(
        previous_courses_df.select("course_id")
        .union(changes_df.select("course_id"))
        .distinct()
    )
    unchanged_df = lookup_join(
        lookup_join(records_df, affected_courses_df, ["course_id"], "semi"),
        changed_ids_df,
        _RECORD_KEY,
        "anti",
    )
    current_df = unchanged_df.union(
        latest_changes_df.filter("NOT is_removal").select(*records_df.columns)
    )
    return _fit_course_scales(
        current_df.unionByName(affected_courses_df, allowMissingColumns=True)
    )
