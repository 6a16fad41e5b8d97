"""Convert linear models to and from DataFrames, and store them partitioned by run.

A *model table* has one row per ``run`` with its ``intercept`` and the arrays ``features`` and ``coefficients``. A run
that uses z-scored features may also include its scaler, as ``means`` and ``stds`` arrays in feature order.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from gradewright.frames import aggregate, collect_summary, create_local_dataframe
from gradewright.operators.scaling import Z_SUFFIX, Scale, Scaler
from gradewright.operators.scoring import LinearModel
from gradewright.sources import filesystem

INTERCEPT = "intercept"

MODEL_SCHEMA = (
    "run bigint, features array<string>, coefficients array<double>, intercept double, "
    "means array<double>, stds array<double>"
)


def build_model_table(
    spark: SparkSession, models: Mapping[int, LinearModel], scaler: Scaler | None = None
) -> DataFrame:
    rows = []
    for run, model in models.items():
        means = stds = None
        if scaler is not None:
            scales = model.on_raw_values(scaler).scaler.values()
            means = [scale.mean for scale in scales]
            stds = [scale.std for scale in scales]
        rows.append(
            (
                run,
                model.features,
                list(model.coefficients.values()),
                model.intercept,
                means,
                stds,
            )
        )
    return create_local_dataframe(spark, rows, MODEL_SCHEMA)


def collect_models(models_df: DataFrame) -> dict[int, LinearModel]:
    """Collect a model table into a dict of models keyed by run."""
    return {
        row.run: _model_from_row(row)
        for row in sorted(collect_summary(models_df), key=lambda row: row.run)
    }


def _model_from_row(row: Row) -> LinearModel:
    return LinearModel(
        dict(zip(row.features, row.coefficients, strict=True)), row.intercept
    )


def explode_models(models_df: DataFrame) -> DataFrame:
    """Return one row per run and feature: ``(run, position, feature, coefficient, intercept)``."""
    exploded_df = models_df.selectExpr("*", "posexplode(features) AS (place, feature)")
    return exploded_df.selectExpr(
        "bigint(run) AS run",
        "place + 1 AS position",
        "feature",
        "coefficients[place] AS coefficient",
        "intercept",
    )


def summarise_coefficients(models_df: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each coefficient and the intercept across runs.

    Coefficients are matched by feature name.
    """
    intercepts_df = models_df.selectExpr(
        "NULL AS position", f"'{INTERCEPT}' AS feature", "intercept"
    )
    summary_df = aggregate(
        explode_models(models_df)
        .select("position", "feature", "coefficient")
        .union(intercepts_df),
        ["feature"],
        coefficient_mean="avg(coefficient)",
        coefficient_std="stddev_pop(coefficient)",
        usual_position="coalesce(avg(position), double('inf'))",
    )
    return summary_df.orderBy("usual_position", "feature").drop("usual_position")


class ModelStore:
    """A file-based model store with one ``runs/run=<n>`` partition per model.

    Each run is a single row that includes its scaler, and becomes visible only once it is marked complete. An
    interrupted save therefore never exposes a partial model or pairs a model with the wrong scaler.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._runs_path = f"{path}/runs"

    def runs(self) -> list[int]:
        names = filesystem.list_complete_subfolders(self.spark, self._runs_path)
        return sorted(int(name.removeprefix("run=")) for name in names)

    def save(self, models_df: DataFrame, replace_all: bool = False) -> None:
        """Save a model table, overwriting runs with the same number, or all runs if ``replace_all`` is set."""
        filesystem.check_replaceable(self.spark, self._runs_path)
        writer = models_df.repartition("run").write.option(
            "partitionOverwriteMode", "static" if replace_all else "dynamic"
        )
        writer.parquet(self._runs_path, mode="overwrite", partitionBy="run")
        for row in collect_summary(models_df.select("run")):
            filesystem.mark_complete(self.spark, self._folder(row.run))

    def load(self, runs: Iterable[int] | None = None) -> DataFrame:
        """Load the given runs (all by default) as a model table, reading only their partitions."""
        folders = [self._folder(run) for run in (self.runs() if runs is None else runs)]
        if runs is not None and (
            missing := [f for f in folders if not filesystem.is_complete(self.spark, f)]
        ):
            raise ValueError(f"no model is stored in {missing}")
        if not folders:
            return build_model_table(self.spark, {})
        models_df = (
            self.spark.read.schema(MODEL_SCHEMA)
            .option("basePath", self._runs_path)
            .parquet(*folders)
        )
        return models_df.selectExpr("run", "* EXCEPT (run)")

    def load_model(self, run: int) -> LinearModel:
        """Load a run's model with its scaler, ready to score raw values."""
        row = self.load([run]).first()
        if row.means is None:
            raise ValueError(f"run {run} in {self.path} was saved without a scaler")
        columns = (feature.removesuffix(Z_SUFFIX) for feature in row.features)
        return _model_from_row(row).on_raw_values(
            dict(zip(columns, map(Scale, row.means, row.stds)))
        )

    def _folder(self, run: int) -> str:
        return f"{self._runs_path}/run={run}"
