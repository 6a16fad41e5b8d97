"""DuckDB SQL equivalents of the model validation plans."""

from gradewright.plans.inputs_sql import (
    CLEAN_CTES,
    COMPLETE_CTE,
    RIDGE_PREDICTION,
    DEFAULT_WEIGHT_AND_PENALTY,
    USABLE_CTE,
    all_finite,
    error_metrics_sql,
    fenced,
    repaired,
    ridge_ctes,
    is_train_sql,
)
from gradewright.schema import MEASURES

REPEATED_HOLDOUT_BY_STUDENT = f"""
    WITH {CLEAN_CTES},
    sides AS (SELECT *, {is_train_sql("42 * model")} AS trains FROM (SELECT *, unnest(range(1, 11)) AS model FROM clean)),
    training AS (SELECT *, {DEFAULT_WEIGHT_AND_PENALTY} FROM sides WHERE trains), {ridge_ctes()}
    SELECT model::INT AS run, coalesce(max(n), 0) AS n_train, count(final_grade) AS n_test, {error_metrics_sql(RIDGE_PREDICTION)}
    FROM range(1, 11) AS runs (model) LEFT JOIN ridge USING (model)
        LEFT JOIN (FROM sides WHERE NOT trains) USING (model)
    GROUP BY 1"""

LEAK_FREE_HOLDOUT = f"""
    WITH {COMPLETE_CTE},
    sides AS (SELECT *, 1 AS model, {is_train_sql("42")} AS trains FROM complete WHERE {all_finite(MEASURES)}),
    {repaired("sides", "sides WHERE trains")}, {fenced("repaired WHERE trains")},
    training AS (SELECT *, {DEFAULT_WEIGHT_AND_PENALTY} FROM fenced), {ridge_ctes()}
    SELECT (SELECT count(*) FROM training) AS n_train, count(*) AS n_test, (FROM coding) AS reversed,
        {error_metrics_sql(RIDGE_PREDICTION)}
    FROM repaired LEFT JOIN ridge USING (model) WHERE NOT trains"""

_TERM_CTES = f"{USABLE_CTE}, terms AS (SELECT DISTINCT term AS tested FROM usable WHERE term IS NOT NULL)"

PENALTY_SEARCH = f"""
    WITH {_TERM_CTES},
    folds AS (
        SELECT *, penalty || ':' || tested AS model
        FROM (SELECT *, unnest([0.001, 0.01, 0.1, 1]::DOUBLE[]) AS penalty FROM terms)),
    training AS (SELECT *, 1::DOUBLE AS weight FROM usable JOIN folds ON term != tested), {ridge_ctes()},
    pooled AS (
        SELECT penalty, count(*) AS n, {error_metrics_sql(RIDGE_PREDICTION)}
        FROM usable JOIN folds ON term = tested JOIN ridge USING (model) GROUP BY 1)
    SELECT penalty, n, rmse, row_number() OVER (ORDER BY round(rmse, 14), penalty DESC) = 1 AS is_best FROM pooled"""

TERM_BACKTEST = f"""
    WITH {_TERM_CTES},
    training AS (SELECT *, tested AS model, {DEFAULT_WEIGHT_AND_PENALTY} FROM usable JOIN terms ON term < tested), {ridge_ctes()}
    SELECT term, n AS n_train, count(*) AS n_test, {error_metrics_sql(RIDGE_PREDICTION)}
    FROM usable JOIN ridge ON term = model GROUP BY 1, 2"""
