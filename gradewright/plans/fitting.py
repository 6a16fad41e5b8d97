"""Individual models of the raw grade, each fitted on all records with finite inputs, and class imbalance handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gradewright.frames import create_local_dataframe
from gradewright.operators.classifier import fit_classifier
from gradewright.operators.duplicates import distinct_rows, drop_missing
from gradewright.operators.holdouts import walk_forward
from gradewright.operators.moments import Moments, moments_by_group, pool, table_moments
from gradewright.operators.regression import fit_elastic_net, fit_ridge
from gradewright.operators.sampling import undersample
from gradewright.plans.inputs import compute_term_moments
from gradewright.schema import FEATURES, LABEL, MEASURES
from gradewright.sources.models import INTERCEPT
from gradewright.sources.scratch import resolve_output_folder
from gradewright.sources.tables import read_records, write_table

RIDGE_SCHEMA = "feature string, coefficient double, n_rows bigint"


def ridge_coefficients(
    spark: SparkSession, moments: Moments | None, n_rows: int | None = None
) -> DataFrame:
    """Fit a ridge model on the seven features and return one row per coefficient. Weighted rows require ``n_rows``."""
    if moments is None:
        return create_local_dataframe(spark, [], RIDGE_SCHEMA)
    fit = fit_ridge(moments)
    coefficients = zip([*FEATURES, INTERCEPT], [*fit.coefficients, fit.intercept])
    return create_local_dataframe(
        spark,
        [(*entry, n_rows or int(moments.n)) for entry in coefficients],
        RIDGE_SCHEMA,
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of the grade on the seven features, in their original units.

    Returns one row per coefficient and one for the intercept, or no rows if no record is usable.
    """
    return ridge_coefficients(
        spark, table_moments(read_records(spark, data_dir), [*FEATURES, LABEL])
    )


def class_weighted_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge regression with balanced class weights.

    Rare grades influence the model as much as common ones. The result has the same schema as ``ridge_fit``.
    """
    class_moments = moments_by_group(
        read_records(spark, data_dir), [*FEATURES, LABEL], LABEL
    ).values()
    balanced_moments = pool(moments.with_unit_weight() for moments in class_moments)
    return ridge_coefficients(
        spark, balanced_moments, n_rows=sum(int(moments.n) for moments in class_moments)
    )


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net (L1 ratio 0.5) on the twelve standardised measures, eliminating uninformative ones.

    Returns one row per measure and one for the intercept. Eliminated measures have a weight of exactly 0.
    """
    moments = table_moments(read_records(spark, data_dir), [*MEASURES, LABEL])
    rows = []
    if moments is not None:
        weights = fit_elastic_net(moments).coefficients * moments.std[:-1]
        rows = [*zip(MEASURES, weights), (INTERCEPT, moments.mean[-1])]
    return create_local_dataframe(spark, rows, "feature string, weight double")


def balanced_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the deduplicated, complete records to the same number of rows per grade.

    All rows of the rarest grade are kept. Sampling depends only on row values, so it is deterministic across runs.
    """
    return undersample(
        distinct_rows(drop_missing(read_records(spark, data_dir))), LABEL
    )


def grade_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a grade classifier on all terms but the last, save it, and predict the last term.

    Returns each usable record of the last term with its most likely grade and that grade's probability.
    """
    holdouts = walk_forward(compute_term_moments(spark, data_dir))
    if not holdouts:
        return create_local_dataframe(
            spark,
            [],
            f"record_id bigint, {LABEL} int, predicted_grade int, probability double",
        )
    last_term = max(holdouts)
    labelled_records = read_records(spark, data_dir).filter(f"{LABEL} IS NOT NULL")
    classifier = fit_classifier(
        labelled_records.filter(col("term") < last_term),
        FEATURES,
        LABEL,
        holdouts[last_term].train,
    )
    write_table(
        classifier.to_table(spark),
        f"{resolve_output_folder(spark, output_dir)}/classifier",
    )
    predictions = classifier.classify(
        labelled_records.filter(col("term") == last_term), "predicted_grade"
    )
    return predictions.select("record_id", LABEL, "predicted_grade", "probability")
