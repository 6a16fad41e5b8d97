"""Streaming forecasts with drift detection and automatic retraining, without downtime.

Labeled records are aggregated into moments by arrival week. A week closes when the first record of a later week
arrives. If the sample is then large enough, the live model's error on it is compared with that of a retrained candidate:

- If the degradation is within tolerance, the accumulated moments are reset.
- If it exceeds the tolerance but is not statistically significant, the moments keep accumulating.
- Otherwise the candidate is promoted and scores the requests that arrive from the following week on.

Evaluating both models on the same rows separates drift from noise: a hard school term raises both errors and does not
trigger retraining.

Records and requests are separate streams, and records are processed first. A request stays pending until the records
reach its week. Results are therefore independent of micro-batch boundaries, provided files come in arrival order.
"""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from gradewright.frames import collect_summary, create_local_dataframe
from gradewright.functions.sql import array_of, literal, lookup_by_index, to_ddl_schema
from gradewright.operators import forms
from gradewright.operators.duplicates import deduplicate_stream
from gradewright.operators.moments import (
    MOMENTS_SCHEMA,
    Moments,
    moments_by_group,
    moments_from_table,
    moments_to_table,
    pool,
)
from gradewright.operators.regression import LinearFit, evaluate, fit_ridge
from gradewright.plans.inputs import load_saved_model
from gradewright.schema import (
    FEATURES,
    HIGHEST_GRADE,
    LABEL,
    LOWEST_GRADE,
    VALID_RANGES,
)
from gradewright.sources.quarantine import OUTCOME, with_outcome
from gradewright.sources.scratch import resolve_output_folder, stage
from gradewright.sources.versions import VersionedTable
from gradewright.streaming.runtime import read_table_stream, run_batches

# Drift is suspected if the live model's RMSE exceeds the candidate's expected RMSE by this fraction.
DRIFT_TOLERANCE = 0.02

# Drift is confirmed if the Chow F statistic of the two models also exceeds this. Without drift it is about 1.
SIGNIFICANCE = 5

_N_PARAMETERS = len(FEATURES) + 1

# At this sample size, the candidate's own sampling error accounts for half the tolerance.
MIN_SAMPLE_SIZE = round(_N_PARAMETERS / DRIFT_TOLERANCE)

_LIVE_MODEL_SCHEMA = (
    "model_version int, n_fitted double, coefficients array<double>, intercept double"
)
_CHECKS_SCHEMA = f"week date, n bigint, live_rmse double, fresh_rmse double, drifted boolean, {_LIVE_MODEL_SCHEMA}"
_FORECAST_TYPES = {
    "request_id": "bigint",
    "model_version": "int",
    "prediction": "double",
    "bad_field": "string",
    "is_final": "boolean",
}


@dataclass(frozen=True)
class LiveModel:
    """A model whose version increments on retraining. Version 0 is the saved model, assumed free of sampling error."""

    version: int
    n_fitted: float
    fit: LinearFit

    @property
    def row(self) -> tuple:
        return self.version, self.n_fitted, self.fit.coefficients, self.fit.intercept

    @classmethod
    def from_row(cls, row: Row) -> "LiveModel":
        return cls(
            row.model_version,
            row.n_fitted,
            LinearFit(np.array(row.coefficients), row.intercept),
        )


@dataclass(frozen=True)
class DriftCheck:
    """Result of an end-of-week drift check. ``afterwards`` is the model that is live after the check."""

    week: date
    n: int
    live_rmse: float
    fresh_rmse: float
    suspect: bool
    drifted: bool
    afterwards: LiveModel

    @property
    def row(self) -> tuple:
        return (
            self.week,
            self.n,
            self.live_rmse,
            self.fresh_rmse,
            self.drifted,
            *self.afterwards.row,
        )


def check_drift(week: date, live_model: LiveModel, moments: Moments) -> DriftCheck:
    n = int(moments.n)
    candidate = LiveModel(live_model.version + 1, float(n), fit_ridge(moments))
    live_rmse, candidate_rmse = (
        evaluate(model.fit, moments).rmse for model in (live_model, candidate)
    )
    # Training error is optimistic, so estimate the out-of-sample error with Akaike's final prediction error.
    expected_rmse = candidate_rmse * math.sqrt(
        (n + _N_PARAMETERS) / (n - _N_PARAMETERS)
    )
    expected_mse_gap = (
        _N_PARAMETERS * (1 / n + 1 / live_model.n_fitted) * candidate_rmse**2
    )
    exceeds_tolerance = live_rmse > (1 + DRIFT_TOLERANCE) * expected_rmse
    drifted = (
        exceeds_tolerance
        and live_rmse**2 - candidate_rmse**2 > SIGNIFICANCE * expected_mse_gap
    )
    return DriftCheck(
        week,
        n,
        live_rmse,
        candidate_rmse,
        exceeds_tolerance,
        drifted,
        candidate if drifted else live_model,
    )


class ModelHistory:
    """Persistent training state: the models, the week after which each was promoted, and the accumulated moments.

    Every drift check is logged to the ``checks`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_fit: LinearFit,
        min_evidence: int,
    ):
        if min_evidence <= _N_PARAMETERS:
            raise ValueError(
                f"a model of {_N_PARAMETERS} parameters needs more than {_N_PARAMETERS} records"
            )
        self._spark = spark
        self._first = LiveModel(0, math.inf, initial_fit)
        self._min_evidence = min_evidence
        self._switches = VersionedTable(
            spark, f"{folder}/models", f"week date, {_LIVE_MODEL_SCHEMA}"
        )
        self._evidence = VersionedTable(spark, f"{folder}/evidence", MOMENTS_SCHEMA)
        self._open_week = VersionedTable(spark, f"{folder}/open_week", "week date")
        self._checks = VersionedTable(spark, f"{folder}/checks", _CHECKS_SCHEMA)

    def learn(self, records_df: DataFrame, batch_id: int) -> None:
        """Update the state from one micro-batch. Late records for a closed week count towards the open week."""
        promotions = _collect_model_promotions(self._switches.before(batch_id))
        (open_week,) = self._open_week.before(batch_id).first() or (None,)
        moments = moments_from_table(self._evidence.before(batch_id))
        checks = []
        for week, weekly_moments in sorted(
            moments_by_group(records_df, [*FEATURES, LABEL], "week").items()
        ):
            if open_week and week > open_week and moments.n >= self._min_evidence:
                checks.append(
                    check := check_drift(
                        open_week, [self._first, *promotions.values()][-1], moments
                    )
                )
                if check.drifted:
                    promotions[open_week] = check.afterwards
                if check.drifted or not check.suspect:
                    moments = None
            moments = pool([moments, weekly_moments])
            open_week = max(week, open_week or week)
        spark = self._spark
        model_rows = [(week, *model.row) for week, model in promotions.items()]
        self._checks.write(
            create_local_dataframe(
                spark, (check.row for check in checks), _CHECKS_SCHEMA
            ).coalesce(1),
            batch_id,
        )
        self._evidence.advance(moments_to_table(spark, moments), batch_id)
        self._switches.advance(
            create_local_dataframe(spark, model_rows, self._switches.schema).coalesce(
                1
            ),
            batch_id,
        )
        self._open_week.advance(
            create_local_dataframe(spark, [(open_week,)], self._open_week.schema),
            batch_id,
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Score each request with its week's model, adding ``model_version``, ``prediction`` and ``is_final``."""
        (open_week,) = self._open_week.latest().first() or (None,)
        promotions = _collect_model_promotions(self._switches.latest())
        fits = [model.fit for model in (self._first, *promotions.values())]
        promotion_weeks_sql = (
            f"cast({array_of(map(_date_literal, promotions))} AS array<date>)"
        )
        terms = (
            f"{lookup_by_index(fit.coefficients[i] for fit in fits)} * {feature}"
            for i, feature in enumerate(FEATURES)
        )
        prediction_sql = " + ".join(
            [lookup_by_index(float(fit.intercept) for fit in fits), *terms]
        )
        return (
            requests_df.selectExpr(
                "*",
                f"array_size(filter({promotion_weeks_sql}, switch -> switch < week)) AS position",
            )
            .selectExpr("*", f"{prediction_sql} AS raw_prediction")
            .selectExpr(
                *requests_df.columns,
                "position AS model_version",
                f"{forms.format_forecast('raw_prediction', LOWEST_GRADE, HIGHEST_GRADE)} AS prediction",
                f"coalesce(week <= {_date_literal(open_week)}, false) AS is_final",
            )
        )


def _collect_model_promotions(models_df: DataFrame) -> dict[date, LiveModel]:
    return {
        row.week: LiveModel.from_row(row) for row in sorted(collect_summary(models_df))
    }


def _date_literal(day: date | None) -> str:
    return f"date({literal(day and str(day))})"


def stream_drift_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    min_evidence: int = MIN_SAMPLE_SIZE,
    records_table: str = "student_records",
) -> DataFrame:
    """Score each request with the model that was live in its arrival week, retraining when drift is detected.

    Only records within the valid ranges are used for training, and a drift check requires ``min_evidence`` of them.
    Once the records reach a request's week, its prediction ``is_final`` and is written to ``forecasts`` exactly once.
    Until then the request stays in ``waiting``, and the result has a provisional prediction from the latest model.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = ModelHistory(
        spark, folder, load_saved_model(spark, data_dir).to_fit(FEATURES), min_evidence
    )
    week_sql = "trunc(received_at, 'WEEK') AS week"
    in_range = " AND ".join(
        f"{column} BETWEEN {low} AND {high}"
        for column, (low, high) in VALID_RANGES.items()
    )
    records_df = (
        read_table_stream(spark, data_dir, records_table)
        .filter(in_range)
        .selectExpr(week_sql, *FEATURES, LABEL)
    )
    raw_requests_df = read_table_stream(spark, data_dir, "score_requests").selectExpr(
        "request_id", week_sql, *FEATURES
    )
    requests_df = deduplicate_stream(
        forms.validate_requests(raw_requests_df, FEATURES), ["request_id"]
    )
    pending_table = VersionedTable(spark, f"{folder}/waiting", requests_df.schema)
    forecasts_table = VersionedTable(
        spark,
        f"{folder}/forecasts",
        f"{to_ddl_schema(_FORECAST_TYPES)}, {OUTCOME} string",
    )

    def process_available_records() -> None:
        run_batches(records_df, history.learn, f"{folder}/learning", interval=None)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if interval:
            process_available_records()
        scored_df = stage(
            history.answer(batch_df.union(pending_table.before(batch_id)))
        )
        final_df = scored_df.filter("is_final").select(*_FORECAST_TYPES, "raw_fields")
        forecasts_table.write(
            with_outcome(final_df, forms.IS_VALID), batch_id, partition_by=OUTCOME
        )
        # A replay may finalize more predictions than were stored, so derive pending requests from the stored output.
        pending_df = scored_df.select(requests_df.columns).join(
            forecasts_table.read([batch_id]), "request_id", "anti"
        )
        pending_table.advance(pending_df, batch_id)

    process_available_records()
    run_batches(requests_df, score_batch, folder, interval)
    return (
        forecasts_table.read()
        .select(*_FORECAST_TYPES)
        .union(history.answer(pending_table.latest()).select(*_FORECAST_TYPES))
    )
