"""Evaluate model performance on held-out records."""

from pyspark.sql import DataFrame, SparkSession

from gradewright.frames import create_local_dataframe
from gradewright.functions.sql import all_of
from gradewright.operators.duplicates import distinct_rows, drop_missing
from gradewright.operators.holdouts import (
    Holdout,
    leave_one_out,
    repeated_holdouts,
    walk_forward,
    with_train_test_split,
)
from gradewright.operators.labels import check_coding, reverse_code
from gradewright.operators.moments import moments_by_group
from gradewright.operators.outliers import sequential_fences
from gradewright.plans.inputs import clean_records, compute_term_moments
from gradewright.schema import ANCHOR, FEATURES, HIGHEST_GRADE, LABEL, MEASURES
from gradewright.session import run_concurrently
from gradewright.sources.scratch import scratch_scope, stage
from gradewright.sources.tables import read_records

CANDIDATE_PENALTIES = (0.001, 0.01, 0.1, 1.0)


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each record to the training or test set, with a test probability of 0.2.

    Rows are sampled independently, including duplicates. The split is reproducible given the same files and settings.
    """
    return with_train_test_split(
        read_records(spark, data_dir).select("record_id", "term", LABEL)
    )


def repeated_holdout_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ten holdout splits of the cleaned records, grouped by student and deterministic across clusters.

    Returns one row per run with the train and test sizes and the ridge model's test metrics.
    """
    with scratch_scope():
        records = clean_records(spark, data_dir, keep=["student_id"])
        holdouts = repeated_holdouts(records, FEATURES, LABEL, key="student_id")
    results = [
        (run, holdout.n_train, holdout.n_test, *holdout.metrics)
        for run, holdout in holdouts.items()
    ]
    return create_local_dataframe(
        spark, results, "run int, n_train bigint, n_test bigint, rmse double, r2 double"
    )


def leak_free_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate without data leakage by fitting label direction, outlier fences and the model on training students only.

    Returns one row. Test outliers are retained, so the metrics reflect production use, where inputs are not cleaned.
    """
    valid_records = drop_missing(read_records(spark, data_dir), infinite_too=True)
    with scratch_scope():
        records = stage(
            with_train_test_split(
                distinct_rows(valid_records, ["student_id", *MEASURES, LABEL]),
                key="student_id",
            )
        )
        train_records = records.filter("side = 'train'")
        coding, fences = run_concurrently(
            spark,
            check_coding(train_records, LABEL, ANCHOR).first,
            lambda: sequential_fences(train_records, MEASURES),
        )
        filtered = records.filter(
            f"side = 'test' OR {all_of(fence.inside for fence in fences)}"
        )
        split_moments = moments_by_group(
            reverse_code(filtered, LABEL, HIGHEST_GRADE, coding.reversed),
            [*FEATURES, LABEL],
            "side",
        )
    holdout = Holdout(split_moments.get("train"), split_moments.get("test"))
    result = (holdout.n_train, holdout.n_test, coding.reversed, *holdout.metrics)
    return create_local_dataframe(
        spark,
        [result],
        "n_train bigint, n_test bigint, reversed boolean, rmse double, r2 double",
    )


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge penalties using leave-one-term-out cross-validation. Ties go to the larger penalty.

    Returns one row per penalty with the RMSE pooled over all terms, or no rows if there are fewer than two terms.
    """
    term_moments = compute_term_moments(spark, data_dir)
    n = sum(int(moments.n) for moments in term_moments.values())
    rmse_by_penalty = {}
    for penalty in CANDIDATE_PENALTIES if len(term_moments) > 1 else ():
        folds = leave_one_out(term_moments, penalty).values()
        rmse_by_penalty[penalty] = (
            sum(fold.n_test * fold.metrics.rmse**2 for fold in folds) / n
        ) ** 0.5
    best_penalty = min(
        rmse_by_penalty,
        key=lambda penalty: (rmse_by_penalty[penalty], -penalty),
        default=None,
    )
    results = [
        (penalty, n, rmse, penalty == best_penalty)
        for penalty, rmse in rmse_by_penalty.items()
    ]
    return create_local_dataframe(
        spark, results, "penalty double, n bigint, rmse double, is_best boolean"
    )


def term_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, scoring each term with a model trained on all earlier terms.

    Returns one row per term except the first. Increasing error indicates drift from the historical data.
    """
    holdouts = walk_forward(compute_term_moments(spark, data_dir))
    results = [
        (term, holdout.n_train, holdout.n_test, *holdout.metrics)
        for term, holdout in holdouts.items()
    ]
    return create_local_dataframe(
        spark,
        results,
        "term string, n_train bigint, n_test bigint, rmse double, r2 double",
    )
