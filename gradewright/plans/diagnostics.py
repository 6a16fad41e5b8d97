"""Diagnostics for the grade model's reliability and possible improvements."""

import math

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import create_local_dataframe
from gradewright.functions.splits import SEED, held_out
from gradewright.operators.holdouts import (
    Holdout,
    repeated_holdouts,
    with_train_test_split,
)
from gradewright.operators.labels import check_coding_by_group, reverse_code
from gradewright.operators.moments import moments_by_group, pool, table_moments
from gradewright.operators.regression import evaluate, fit_ridge
from gradewright.operators.scaling import scaler_from_moments
from gradewright.operators.scoring import (
    LinearModel,
    compute_calibration,
    predict_labelled,
)
from gradewright.operators.skew import lookup_join
from gradewright.plans.inputs import clean_records, load_saved_model
from gradewright.schema import (
    ANCHOR,
    FEATURES,
    HIGHEST_GRADE,
    LABEL,
    LOWEST_GRADE,
    MEASURES,
)
from gradewright.sources.models import build_model_table, summarise_coefficients
from gradewright.sources.scratch import scratch_scope, stage
from gradewright.sources.tables import read_records

# Each calibration band spans a quarter of a grade.
CALIBRATION_BANDS = 12

# Fractions of the training students used for the learning curve, in addition to the full set.
TRAINING_FRACTIONS = (0.0625, 0.125, 0.25, 0.5)


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each standardised coefficient over ten holdouts.

    Each holdout splits the current clean records by student.
    """
    with scratch_scope():
        clean_df = clean_records(spark, data_dir, keep=["student_id"])
        holdouts = repeated_holdouts(clean_df, FEATURES, LABEL, key="student_id")
    models = {
        run: LinearModel.from_fit(holdout.fit, FEATURES).on_zscores(
            scaler_from_moments(holdout.all_rows, FEATURES)
        )
        for run, holdout in holdouts.items()
        if holdout.fit
    }
    return summarise_coefficients(build_model_table(spark, models))


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each measure on the others and return its R-squared and variance inflation factor (VIF).

    Both are null for a constant measure.
    """
    moments = table_moments(read_records(spark, data_dir), [*MEASURES, LABEL])
    rows = []
    for index, measure in enumerate(MEASURES if moments else ()):
        regression_moments = moments.of_columns(
            [*(i for i in range(len(MEASURES)) if i != index), index]
        )
        r2 = evaluate(fit_ridge(regression_moments, penalty=0), regression_moments).r2
        rows.append(
            (measure, r2, None if r2 is None else _variance_inflation_factor(r2))
        )
    return create_local_dataframe(
        spark, rows, "feature string, r2 double, inflation double"
    )


def _variance_inflation_factor(r2: float) -> float:
    return math.inf if math.isclose(r2, 1) else 1 / (1 - r2)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual grade for each quarter-grade band of the production model's predictions."""
    predictions = predict_labelled(
        read_records(spark, data_dir), load_saved_model(spark, data_dir), LABEL
    )
    return compute_calibration(
        predictions, LABEL, LOWEST_GRADE, HIGHEST_GRADE, CALIBRATION_BANDS
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for growing training sets with fixed test students, to show whether more data would help."""
    fraction_cases = " ".join(
        f"WHEN {held_out(SEED + 1, 'student_id', fraction)} THEN {fraction}D"
        for fraction in TRAINING_FRACTIONS
    )
    group_expr = f"CASE WHEN {held_out(SEED, 'student_id')} THEN NULL {fraction_cases} ELSE 1D END"
    group_moments = moments_by_group(
        _read_records_with_student_id(spark, data_dir), [*FEATURES, LABEL], group_expr
    )
    rows, train = [], None
    for fraction in (*TRAINING_FRACTIONS, 1.0):
        train = pool([train, group_moments.get(fraction)])
        holdout = Holdout(train, test=group_moments.get(None))
        rows.append(
            (
                fraction,
                holdout.n_train,
                holdout.n_test,
                evaluate(holdout.fit, train).rmse,
                holdout.metrics.rmse,
            )
        )
    return create_local_dataframe(
        spark,
        rows,
        "share double, n_train bigint, n_test bigint, train_rmse double, test_rmse double",
    )


def course_repair_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics before and after per-course grade repair, detecting the coding on training data only."""
    split_df = with_train_test_split(
        _read_records_with_student_id(spark, data_dir), key="student_id"
    ).selectExpr("*", f"{LABEL} AS as_stored")
    with scratch_scope():
        decisions = check_coding_by_group(
            split_df.filter("side = 'train'"), ["course_id"], LABEL, ANCHOR
        )
        joined_df = lookup_join(
            split_df, stage(decisions.select("course_id", "reversed")), ["course_id"]
        )
        repaired_df = reverse_code(joined_df, LABEL, HIGHEST_GRADE, when="reversed")
        split_moments = moments_by_group(
            repaired_df, [*FEATURES, "as_stored", LABEL], "side"
        )
    holdout = Holdout(split_moments.get("train"), split_moments.get("test"))
    results = [
        (
            variant,
            holdout.n_train,
            holdout.n_test,
            *holdout.of_columns([*range(len(FEATURES)), label_index]).metrics,
        )
        for label_index, variant in enumerate(
            ("as_stored", "repaired_by_course"), start=len(FEATURES)
        )
    ]
    return create_local_dataframe(
        spark,
        results,
        "grades string, n_train bigint, n_test bigint, rmse double, r2 double",
    )


def _read_records_with_student_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir).filter("student_id IS NOT NULL")
