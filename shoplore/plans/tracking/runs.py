"""An append-only log of training runs."""

import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from shoplore.functions.vectors import is_finite
from shoplore.runtime import literal_rows
from shoplore.sources import files, schemas
from shoplore.sources.lakehouse import Lakehouse
from shoplore.sources.tables import Table
from shoplore.sources.upserts import append_new

RUNS_TABLE = "model_runs"

# Metrics used to rank runs: 1 if lower is better, -1 if higher is better.
_METRIC_SORT_SIGNS = {"rmse": 1, "auc": -1, "r2": -1}

_log = logging.getLogger(__name__)


@dataclass
class Run:
    """A training run, started on creation. Retryable jobs should pass a fixed `run_id` to avoid duplicate records."""

    experiment: str
    name: str
    params: dict[str, Any]
    run_id: str | None = None
    metrics: dict[str, float | None] = field(default_factory=dict)
    start_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        self.run_id = self.run_id or uuid4().hex

    def finished_row(self) -> dict[str, Any]:
        """Return the run as a log row with status FINISHED, omitting metrics whose value is None."""
        return {
            "run_id": self.run_id,
            "experiment": self.experiment,
            "run_name": self.name,
            "run_status": "FINISHED",
            "start_time": self.start_time,
            "end_time": datetime.now(UTC),
            "run_params": [
                {"param_name": name, "param_value": str(value)}
                for name, value in self.params.items()
            ],
            "run_metrics": [
                {"metric_name": name, "metric_value": float(value)}
                for name, value in self.metrics.items()
                if value is not None
            ],
        }


@dataclass(frozen=True)
class RunLog:
    """A tracking store made up of the runs table and a directory of model artifacts."""

    table: Table
    models_folder: str

    @classmethod
    def of(cls, lakehouse: Lakehouse) -> "RunLog":
        """Return the run log for a lakehouse."""
        return cls(lakehouse.operations.table(RUNS_TABLE), lakehouse.models_folder)

    def add(self, runs_df: DataFrame) -> None:
        """Append runs with a new `run_id`. Existing runs are never updated."""
        append_new(self.table, runs_df, "run_id")

    def record(self, *runs: Run) -> None:
        """Record the runs as finished and log their metrics."""
        self.add(
            literal_rows(
                self.table.spark,
                [run.finished_row() for run in runs],
                schemas.RUNS_SCHEMA,
            )
        )
        for run in runs:
            metrics_text = ", ".join(
                f"{name} {value and round(value, 4)}"
                for name, value in run.metrics.items()
            )
            _log.info(
                "Run %s of %s finished with %s",
                run.run_id,
                run.experiment,
                metrics_text,
            )

    def model_folder(self, run_id: str, artifact: str) -> str:
        """Return the directory of a run's model artifact."""
        return f"{self.models_folder}/{run_id}/{artifact}"

    def save_model(self, run: Run, artifact: str, model: PipelineModel | None) -> None:
        """Save a run's fitted pipeline. Do nothing if `model` is None (there was no training data)."""
        if model is not None:
            model.write().overwrite().save(self.model_folder(run.run_id, artifact))

    def load_model(self, run_id: str, artifact: str) -> PipelineModel | None:
        """Load a run's fitted pipeline, or return None if it was not saved."""
        model_dir = self.model_folder(run_id, artifact)
        return (
            PipelineModel.load(model_dir)
            if files.exists(self.table.spark, model_dir)
            else None
        )


def newest_first() -> Column:
    """Return a sort key that orders runs by `start_time` descending, then `run_id` ascending."""
    return struct(-unix_micros("start_time"), "run_id")


def explode_run_entries(runs_df: DataFrame) -> DataFrame:
    """Explode runs into one searchable row per parameter or metric.

    A run with neither still produces one row. Non-finite metric values become null.
    """
    entries_sql = """concat(
        transform(array_compact(ifnull(run_params, array())), entry -> struct(
            'param' AS entry_kind, entry.param_name AS entry_name,
            entry.param_value AS param_value, double(NULL) AS metric_value)),
        transform(array_compact(ifnull(run_metrics, array())), entry -> struct(
            'metric' AS entry_kind, entry.metric_name AS entry_name,
            string(NULL) AS param_value, entry.metric_value AS metric_value)))"""
    entries_df = runs_df.selectExpr(
        "run_id",
        "experiment",
        "run_status",
        "start_time",
        f"inline_outer({entries_sql})",
    )
    return entries_df.withColumn(
        "metric_value", when(is_finite(col("metric_value")), col("metric_value"))
    )


def final_metric(name: str) -> Column:
    """Return the last finite value that a run logged for a metric."""
    entries = F.filter(
        "run_metrics",
        lambda entry: (entry.metric_name == name) & is_finite(entry.metric_value),
    )
    return try_element_at(entries, lit(-1))["metric_value"]


def compare_latest_and_best(runs_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return the best finished run per experiment and metric, its registration status and the latest run's ID."""
    metric_structs = [
        struct(
            lit(name).alias("metric_name"),
            lit(sign).alias("sign"),
            final_metric(name).alias("value"),
        )
        for name, sign in _METRIC_SORT_SIGNS.items()
    ]
    best_df = (
        runs_df.filter("run_status = 'FINISHED'")
        .select("experiment", "run_id", "start_time", inline(array(metric_structs)))
        .filter("value IS NOT NULL")
        .groupBy("experiment", "metric_name")
        .agg(
            count("*").alias("scored_runs"),
            min_by(
                struct("run_id", "value"), struct(expr("sign * value"), newest_first())
            ).alias("best"),
        )
        .selectExpr(
            "* EXCEPT (best)", "best.run_id AS best_run_id", "best.value AS best_value"
        )
    )
    latest_df = runs_df.groupBy("experiment").agg(
        min_by("run_id", newest_first()).alias("latest_run_id")
    )
    registered_df = registry_df.selectExpr(
        "run_id AS best_run_id", "true AS is_registered"
    ).distinct()
    return (
        best_df.join(latest_df, "experiment")
        .join(registered_df, "best_run_id", "left")
        .selectExpr(
            *best_df.columns,
            "latest_run_id",
            "is_registered IS TRUE AS best_is_registered",
        )
    )
