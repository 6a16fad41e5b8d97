"""Holdout validation and cross-validation, evaluating many train/test splits from a single pass over the data."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame

from gradewright.functions.splits import SEED, TEST_FRACTION, held_out
from gradewright.operators.moments import Moments, moments_by_group, pool
from gradewright.operators.regression import (
    DEFAULT_PENALTY,
    LinearFit,
    Metrics,
    evaluate,
    fit_ridge,
)

# Run numbers of the ten default holdouts.
RUNS = range(1, 11)

# Each run doubles the number of groups in a pass.
_RUNS_PER_PASS = 10


@dataclass(frozen=True)
class Holdout:
    """A ridge model fitted on ``train`` and evaluated on ``test``. An empty split is represented by None."""

    train: Moments | None
    test: Moments | None
    penalty: float = DEFAULT_PENALTY

    @property
    def n_train(self) -> int:
        return 0 if self.train is None else int(self.train.n)

    @property
    def n_test(self) -> int:
        return 0 if self.test is None else int(self.test.n)

    @property
    def all_rows(self) -> Moments | None:
        return pool([self.train, self.test])

    @cached_property
    def fit(self) -> LinearFit | None:
        return None if self.train is None else fit_ridge(self.train, self.penalty)

    @cached_property
    def metrics(self) -> Metrics:
        return evaluate(self.fit, self.test)

    def of_columns(self, indices: Sequence[int]) -> "Holdout":
        """Return the same split restricted to a subset of the features. The label stays last."""
        return Holdout(
            *(
                moments and moments.of_columns(indices)
                for moments in (self.train, self.test)
            ),
            self.penalty,
        )


def with_train_test_split(
    df: DataFrame,
    seed: int = SEED,
    key: str | None = None,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add a ``side`` column set to ``train`` or ``test`` according to ``held_out``."""
    return df.selectExpr(
        "*", f"IF({held_out(seed, key, test_fraction)}, 'test', 'train') AS side"
    )


def repeated_holdouts(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    runs: Iterable[int] = RUNS,
    key: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> dict[int, Holdout]:
    """Build an independent 80/20 split per run, seeded with ``42 * run``. Unlike in k-fold, test sets can overlap.

    Rows are grouped by the set of runs that hold them out, so each row is aggregated once rather than once per run.
    """
    holdouts = {}
    for run_batch in batched(runs, _RUNS_PER_PASS):
        splits = _train_test_moments(
            df, [*features, label], [held_out(SEED * run, key) for run in run_batch]
        )
        holdouts |= {
            run: Holdout(train, test, penalty)
            for run, (train, test) in zip(run_batch, splits)
        }
    return holdouts


def _train_test_moments(
    df: DataFrame, columns: Sequence[str], test_conditions: Sequence[str]
) -> list[tuple[Moments | None, Moments | None]]:
    """Compute ``(train, test)`` moments for each condition, where matching rows form the test set."""
    bits = [1 << index for index in range(len(test_conditions))]
    groups = sorted(
        moments_by_group(
            df,
            columns,
            " + ".join(
                f"IF({condition}, {bit}, 0)"
                for condition, bit in zip(test_conditions, bits)
            ),
        ).items()
    )
    return [
        (
            pool(moments for mask, moments in groups if not mask & bit),
            pool(moments for mask, moments in groups if mask & bit),
        )
        for bit in bits
    ]


def leave_one_out(
    groups: Mapping[Any, Moments], penalty: float = DEFAULT_PENALTY
) -> dict[Any, Holdout]:
    """Build leave-one-group-out splits: test on each group and train on all the others."""
    keys = sorted(groups)
    return {
        key: Holdout(
            pool(groups[other] for other in keys if other != key), groups[key], penalty
        )
        for key in keys
    }


def walk_forward(
    groups: Mapping[Any, Moments], penalty: float = DEFAULT_PENALTY
) -> dict[Any, Holdout]:
    """Build expanding-window splits in key order: test on each group after the first and train on all earlier ones."""
    holdouts, train_moments = {}, None
    for key in sorted(groups):
        if train_moments is not None:
            holdouts[key] = Holdout(train_moments, groups[key], penalty)
        train_moments = pool([train_moments, groups[key]])
    return holdouts
