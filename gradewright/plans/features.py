"""Feature selection: how each measure correlates with the grade and how much it contributes to a model."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import create_local_dataframe
from gradewright.operators.correlation import (
    RELEVANCE_THRESHOLD,
    rank_correlations,
    rank_features,
    correlation_strength,
)
from gradewright.operators.holdouts import walk_forward
from gradewright.operators.moments import table_moments
from gradewright.operators.regression import fit_ridge, select_forward
from gradewright.operators.scaling import scaler_from_moments
from gradewright.operators.scoring import LinearModel
from gradewright.plans.inputs import LIVE_RUN, clean_records, compute_term_moments
from gradewright.schema import FEATURES, LABEL, MEASURES
from gradewright.sources.models import INTERCEPT, ModelStore, build_model_table
from gradewright.sources.reports import write_report
from gradewright.sources.scratch import resolve_output_folder, scratch_scope
from gradewright.sources.tables import read_records

TOP_FEATURES = 10


def select_top_features(ranking: DataFrame) -> DataFrame:
    """Return the ten highest-ranked features."""
    return ranking.filter(f"place <= {TOP_FEATURES}").drop("selected")


def summarise_selection(ranking: DataFrame) -> DataFrame:
    """Return the count and names of the selected measures, strongest correlation first."""
    selected = [row.feature for row in ranking.collect() if row.selected]
    return create_local_dataframe(
        ranking.sparkSession,
        [(len(selected), " ".join(selected))],
        "n_selected int, features string",
    )


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten measures most strongly correlated with the grade in the raw records.

    Rows are ordered by absolute correlation and include the signed ``r``, which is 0 for a constant measure.
    """
    return select_top_features(
        rank_features(read_records(spark, data_dir), MEASURES, LABEL)
    )


def select_clean_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all measures by absolute correlation with the grade after cleaning, and select those above 0.1.

    Returns one row per measure, strongest first. Writes the number selected to the ``selected_features`` report.
    """
    with scratch_scope():
        ranking = rank_features(
            clean_records(spark, data_dir, keep=()), MEASURES, LABEL
        )
    write_report(
        summarise_selection(ranking),
        resolve_output_folder(spark, output_dir),
        "selected_features",
    )
    return ranking


def spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations with the grade as an outlier-robust check on the feature ranking.

    Returns one row per measure, computed over the records where both the measure and the grade are finite.
    """
    return rank_correlations(read_records(spark, data_dir), MEASURES, LABEL)


def selected_feature_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge model of the grade on the z-scores of the selected measures, and save it with its scaler.

    A measure is selected if its absolute correlation with the cleaned grade exceeds 0.1. Returns one row per
    coefficient and one for the intercept.
    """
    schema = "feature string, coefficient double"
    store = ModelStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/selected_model"
    )
    with scratch_scope():
        moments = table_moments(
            clean_records(spark, data_dir, keep=()), [*MEASURES, LABEL]
        )
    if moments is None:
        store.save(build_model_table(spark, {}), replace_all=True)
        return create_local_dataframe(spark, [], schema)
    indices = [
        index
        for index, r in enumerate(moments.correlation[:-1, -1])
        if correlation_strength(r) > RELEVANCE_THRESHOLD
    ]
    selected = [MEASURES[index] for index in indices]
    selected_moments = moments.of_columns([*indices, -1])
    scaler = scaler_from_moments(selected_moments, selected)
    model = LinearModel.from_fit(fit_ridge(selected_moments), selected).on_zscores(
        scaler
    )
    store.save(build_model_table(spark, {LIVE_RUN: model}, scaler))
    return create_local_dataframe(
        spark,
        [*zip(selected, model.coefficients.values()), (INTERCEPT, model.intercept)],
        schema,
    )


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward selection, adding the measure that reduces the error most at each step.

    Returns one row per added measure with the resulting RMSE. Stops when the improvement is 0.01% or less.
    """
    moments = table_moments(read_records(spark, data_dir), [*MEASURES, LABEL])
    steps = [] if moments is None else select_forward(moments)
    rows = [
        (step, MEASURES[index], rmse)
        for step, (index, rmse) in enumerate(steps, start=1)
    ]
    return create_local_dataframe(spark, rows, "step int, feature string, rmse double")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution by training without it on earlier terms and evaluating on the last term.

    Returns one row per excluded feature and a baseline row named ``none``. The row that excludes the exam score shows
    how well grades can be forecast before the exam.
    """
    holdouts = walk_forward(compute_term_moments(spark, data_dir))
    rows = []
    for excluded in ("none", *FEATURES) if holdouts else ():
        indices = [
            index
            for index, column in enumerate([*FEATURES, LABEL])
            if column != excluded
        ]
        rows.append((excluded, *holdouts[max(holdouts)].of_columns(indices).metrics))
    return create_local_dataframe(
        spark, rows, "left_out string, rmse double, r2 double"
    )
