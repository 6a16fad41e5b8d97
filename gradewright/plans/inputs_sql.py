"""Common table expressions (CTEs) shared by the jobs' DuckDB queries.

They favour simple SQL over scalability and share no code with the Spark jobs.
"""

from collections.abc import Iterable, Sequence

from gradewright.schema import FEATURES, LABEL, MEASURES, RECORD_TYPES

NUMERIC_COLUMNS = (*MEASURES, LABEL)


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Format the template per column and join the results. ``{c}`` is the column name and ``{i}`` its 1-based index."""
    return separator.join(
        template.format(c=column, i=index)
        for index, column in enumerate(columns, start=1)
    )


def union(template: str, columns: Iterable[str]) -> str:
    return format_per_column(template, columns, " UNION ALL ")


def all_finite(columns: Iterable[str]) -> str:
    return format_per_column("isfinite({c})", columns, " AND ")


def is_missing(column: str) -> str:
    return (
        f"({column} IS NULL OR isnan({column}))"
        if RECORD_TYPES[column] == "double"
        else f"({column} IS NULL)"
    )


IS_INCOMPLETE = "(" + " OR ".join(map(is_missing, RECORD_TYPES)) + ")"

COMPLETE_CTE = f"complete AS MATERIALIZED (SELECT DISTINCT * FROM student_records WHERE NOT {IS_INCOMPLETE})"

USABLE_CTE = (
    f"usable AS (SELECT * FROM student_records WHERE {all_finite([*FEATURES, LABEL])})"
)


def pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def sample_std(value: str, if_constant: int = 0) -> str:
    is_constant = f"count({value}) > 1 AND min({value}) = max({value})"
    return f"CASE WHEN {is_constant} THEN {if_constant} ELSE stddev_samp({value}) END"


def error_metrics_sql(prediction: str = "prediction") -> str:
    """Build the ``rmse`` and ``r2`` aggregates that compare the prediction with the grade."""
    mse = f"avg(pow({prediction} - final_grade, 2))"
    r2 = f"CASE WHEN min(final_grade) < max(final_grade) THEN 1 - {mse} / var_pop(final_grade) END"
    return f"sqrt({mse}) AS rmse, {r2} AS r2"


def names(columns: Iterable[str]) -> str:
    """Build the ``names`` CTE, with one ``(place, feature)`` row per column."""
    return f"""names (place, feature) AS (VALUES {format_per_column("({i}, '{c}')", columns)})"""


def unpivot_ctes(columns: Sequence[str], source: str = "student_records") -> str:
    """Build the ``names`` CTE and the ``cells`` CTE, which unpivots the columns to one row per finite value ``v``."""
    template = f"SELECT *, {{i}} AS place, '{{c}}' AS feature, {{c}}::DOUBLE AS v FROM {source} WHERE isfinite({{c}})"
    return f"{names(columns)}, cells AS NOT MATERIALIZED ({union(template, columns)})"


def inside(column: str, window: str = "") -> str:
    q1, q3 = (
        f"quantile_disc({column}::DOUBLE, {p}) OVER ({window})" for p in (0.25, 0.75)
    )
    return f"{column} BETWEEN {q1} - 1.5 * ({q3} - {q1}) AND {q3} + 1.5 * ({q3} - {q1})"


def fenced(source: str, columns: Sequence[str] = MEASURES, window: str = "") -> str:
    """Build sequential IQR outlier filters: ``before_<column>`` is each filter's input and ``fenced`` is the result."""
    cte_names = [*(f"before_{column}" for column in columns), "fenced"]
    queries = [
        f"FROM {source}",
        *(
            f"FROM before_{column} QUALIFY {inside(column, window)}"
            for column in columns
        ),
    ]
    return ", ".join(
        f"{name} AS MATERIALIZED (SELECT * {query})"
        for name, query in zip(cte_names, queries)
    )


def repaired(source: str, reference: str) -> str:
    """Build CTEs that detect reversed grades in ``reference`` (``coding``) and fix ``source`` (``repaired``)."""
    return f"""
        coding AS (SELECT coalesce({pearson("exam_score", LABEL)} < -0.5, false) AS reversed FROM {reference}),
        repaired AS (
            SELECT * REPLACE (if((FROM coding), 3 - final_grade, final_grade) AS final_grade),
                if((FROM coding), final_grade, NULL) AS final_grade_original
            FROM {source})"""


CLEAN_CTES = f"{COMPLETE_CTE}, {repaired('complete', 'complete')}, {fenced('repaired')}, clean AS (FROM fenced)"


def zscores_sql(columns: Iterable[str], window: str = "") -> str:
    value = "if(isfinite({c}), {c}::DOUBLE, NULL)"
    count, low, high, mean, std = (
        f"{f}({value}) OVER ({window})"
        for f in ("count", "min", "max", "avg", "stddev")
    )
    z = f"WHEN {value} IS NULL OR {count} < 2 THEN NULL WHEN {low} = {high} THEN 0 ELSE ({value} - {mean}) / {std}"
    return format_per_column(f"CASE {z} END AS {{c}}_z", columns)


def ridge_ctes(features: Sequence[str] = FEATURES) -> str:
    """Build CTEs ending in ``ridge``, with ``(model, n, b_<feature>..., intercept)`` per ``model`` in ``training``.

    Training rows must also have a ``weight`` and their model's ``penalty``. The normal equations of the standardised
    features are stored as ``(model, i, j, a)`` rows and solved with one Gauss-Jordan elimination step per feature.
    """
    k = len(features)
    columns = [*features, LABEL]
    elimination_ctes = ", ".join(f"""system_{p} AS MATERIALIZED (
            SELECT model, i, j, if(i = {p}, above / corner, a - beside * above / corner) AS a
            FROM (
                SELECT *, max(a) FILTER (i = {p} AND j = {p}) OVER (PARTITION BY model) AS corner,
                    max(a) FILTER (i = {p}) OVER (PARTITION BY model, j) AS above,
                    max(a) FILTER (j = {p}) OVER (PARTITION BY model, i) AS beside
                FROM system_{p - 1}))""" for p in range(1, k + 1))
    indices = f"unnest(range(1, {k + 2}))"
    mean_template = (
        "if(min({c}) = max({c}), min({c}), fsum(weight * {c}) / fsum(weight))"
    )
    return f"""
        centres AS MATERIALIZED (
            SELECT model, count(*) AS n, max(penalty) AS penalty, [{format_per_column(mean_template, columns)}] AS mean
            FROM training GROUP BY model),
        deviations AS (
            SELECT model, weight, [{format_per_column("{c} - mean[{i}]", columns)}] AS d FROM training JOIN centres USING (model)),
        covariances AS MATERIALIZED (
            SELECT model, i, j, fsum(weight * d[i] * d[j]) / fsum(weight) AS c
            FROM (SELECT *, {indices} AS j FROM (SELECT *, {indices} AS i FROM deviations))
            GROUP BY ALL),
        spreads AS (
            SELECT model, list(if(c > 0, sqrt(c), 1) ORDER BY i) AS s FROM covariances WHERE i = j GROUP BY ALL),
        system_0 AS (
            SELECT model, i, j, if(j > {k}, c / s[i], c / s[i] / s[j] + if(i = j, penalty / s[{k + 1}], 0)) AS a
            FROM covariances JOIN spreads USING (model) JOIN centres USING (model) WHERE i <= {k}),
        {elimination_ctes},
        solutions AS (
            SELECT model, list(a / s[i] ORDER BY i) AS b FROM system_{k} JOIN spreads USING (model)
            WHERE j > {k} GROUP BY model),
        ridge AS (
            SELECT model, n, {format_per_column("b[{i}] AS b_{c}", features)},
                mean[{k + 1}] - list_dot_product(b, mean[1:{k}]) AS intercept
            FROM solutions JOIN centres USING (model))"""


DEFAULT_WEIGHT_AND_PENALTY = "1::DOUBLE AS weight, 0.01::DOUBLE AS penalty"

RIDGE_PREDICTION = f"(intercept + {format_per_column('b_{c} * {c}', FEATURES, ' + ')})"


def student_hash_sql(seed: str) -> str:
    return f"('0x' || left(md5(({seed}) || ':' || student_id), 8))::BIGINT"


def is_train_sql(seed: str) -> str:
    return f"({student_hash_sql(seed)} < 3435973837)"


def scored(source: str, runs: str = "run = 1") -> str:
    """Build the ``scored`` CTE: each source row with the ``run`` and raw ``prediction`` of every selected model."""
    term_template = (
        "m.terms['{c}'].coefficient * ({c} - m.terms['{c}'].mean) / m.terms['{c}'].std"
    )
    return f"""
        saved AS (
            SELECT run, intercept, map(list(feature), list(struct_pack(coefficient, mean, std))) AS terms
            FROM (SELECT *, unnest(features) AS name, unnest(coefficients) AS coefficient FROM saved_models)
            JOIN saved_scaler ON name = feature || '_z'
            WHERE {runs} GROUP BY ALL),
        scored AS (
            SELECT * EXCLUDE (m), m.run AS run, m.intercept + {format_per_column(term_template, FEATURES, " + ")} AS prediction
            FROM (SELECT *, unnest((SELECT list(saved) FROM saved)) AS m FROM {source}))"""


def number(text: str, data_type: str = "double") -> str:
    """Build SQL that parses ASCII decimal or scientific notation as a finite ``data_type``, or null if invalid."""
    pattern = (
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if data_type == "double"
        else "[+-]?[0-9]+"
    )
    value = f"try_cast({text} AS {data_type})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


TRIM_TEMPLATE = "trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

REQUEST_CTES = f"""
    typed AS (SELECT DISTINCT * REPLACE ({format_per_column(number(TRIM_TEMPLATE) + " AS {c}", FEATURES)}) FROM score_requests),
    requests AS (SELECT *, CASE {format_per_column("WHEN {c} IS NULL THEN '{c}'", FEATURES, " ")} END AS bad_field FROM typed),
    valid AS (FROM requests WHERE bad_field IS NULL)"""


def clamp_prediction_sql(prediction: str = "prediction") -> str:
    return f"CASE WHEN {prediction} < 0 THEN 0 WHEN {prediction} > 3 THEN 3 ELSE {prediction} END"
