"""A resumable full refresh, from raw CSV to trained and registered models in one call."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoplore import rules
from shoplore.plans.customers import churn
from shoplore.plans.customers.features import CUSTOMER_360_TABLE
from shoplore.plans.engagement.interactions import MATRIX_TABLE
from shoplore.plans.ingest.silver import CORE_TABLES, build_silver
from shoplore.plans.recommendations import training
from shoplore.plans.refresh.gold import build_gold
from shoplore.plans.sales import forecasts
from shoplore.plans.tracking.registry import REGISTRY_TABLE, register_latest
from shoplore.plans.tracking.runs import RunLog
from shoplore.runtime import run_concurrently, literal_rows
from shoplore.sources.lakehouse import Lakehouse
from shoplore.sources.raw_zone import RawZone
from shoplore.sources.tables import Table

PROGRESS_TABLE = "finished_stages"

DATA_STAGES = ("bronze_to_silver", "silver_to_gold")
MODEL_STAGES = ("product_recommendations", "churn_predictions", "demand_forecasts")
STAGES = (*DATA_STAGES, *MODEL_STAGES, "register_latest_model")

_PROGRESS_SCHEMA = "refresh_id string, table_name string, stage string, call_number int, row_count bigint, finished_at timestamp"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FullRefresh:
    """A single lakehouse refresh, identified by `refresh_id` (for example, a date).

    Stages exchange data through stored tables, and each completed stage is recorded in a progress table. Rerunning
    the same ID from any process skips completed stages. An interrupted stage is retried idempotently: it overwrites
    its tables without logging its run or registering its model twice.
    """

    lake: Lakehouse
    refresh_id: str
    raw: RawZone | None = None
    churn_days: int = rules.CHURN_DAYS
    valuable_spend: float = rules.HIGH_VALUE_SPEND_THRESHOLD
    sales_cutoff: date = rules.SALES_CUTOFF
    holdout_start: date = rules.HOLDOUT_START
    recommender: training.Settings = training.Settings()
    model_name: str = training.MODEL_NAME

    def run(self, stages: Collection[str] = STAGES) -> DataFrame:
        """Run any unfinished `stages` in pipeline order and return a summary of the tables written so far."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; the stages are {', '.join(STAGES)}"
            )
        jobs = (
            self._clean,
            self._build_features,
            self._recommend,
            self._predict_churn,
            self._forecast,
            self._register,
        )
        finished_stages = dict(
            self._progress().select("stage", "call_number").collect()
        )
        call_number = max(finished_stages.values(), default=0) + 1
        for stage, job in zip(STAGES, jobs, strict=True):
            if stage in stages and stage not in finished_stages:
                _log.info("Refresh %s starts %s", self.refresh_id, stage)
                self._note_finished(stage, call_number, job())
        return (
            self._progress()
            .orderBy("finished_at")
            .select("table_name", "stage", "call_number", "row_count")
        )

    def _clean(self) -> list[Table]:
        build_silver(self.raw or self.lake.raw, self.lake.silver)
        return [self.lake.silver.table(table.name) for table in CORE_TABLES]

    def _build_features(self) -> list[Table]:
        build_gold(self.lake.silver, self.lake.gold, churn_days=self.churn_days)
        return [
            self.lake.gold.table(CUSTOMER_360_TABLE),
            self.lake.gold.table(MATRIX_TABLE),
        ]

    def _recommend(self) -> list[Table]:
        run_id = self._run_id(training.EXPERIMENT)
        training.refresh_recommendations(
            self.lake.gold, RunLog.of(self.lake), self.recommender, run_id=run_id
        )
        return [self.lake.gold.table(training.RECOMMENDATIONS_TABLE)]

    def _predict_churn(self) -> list[Table]:
        run_log = RunLog.of(self.lake)
        run_id = self._run_id(churn.EXPERIMENT)
        churn.refresh_predictions(
            self.lake.gold, run_log, valuable_spend=self.valuable_spend, run_id=run_id
        )
        return [self.lake.gold.table(churn.PREDICTIONS_TABLE)]

    def _forecast(self) -> list[Table]:
        forecasts.refresh_forecasts(
            self.lake.silver,
            self.lake.gold,
            RunLog.of(self.lake),
            cutoff=self.sales_cutoff,
            holdout_start=self.holdout_start,
            run_id=self._run_id(forecasts.EXPERIMENT),
        )
        return [self.lake.gold.table(forecasts.FORECASTS_TABLE)]

    def _register(self) -> list[Table]:
        registry = self.lake.operations.table(REGISTRY_TABLE)
        register_latest(
            RunLog.of(self.lake).table.read(),
            registry,
            experiment=training.EXPERIMENT,
            model_name=self.model_name,
            artifact=training.ARTIFACT,
            once_since=self._progress().agg(F.max("finished_at")).first()[0],
        )
        return [registry]

    def _run_id(self, experiment: str) -> str:
        return uuid5(
            NAMESPACE_URL, f"{self.lake.name}/{self.refresh_id}/{experiment}"
        ).hex

    def _progress(self) -> DataFrame:
        table = self.lake.operations.table(PROGRESS_TABLE)
        progress_df = (
            table.read()
            if table.exists()
            else literal_rows(self.lake.spark, [], _PROGRESS_SCHEMA)
        )
        return progress_df.filter(col("refresh_id") == self.refresh_id)

    def _note_finished(self, stage: str, call_number: int, tables: list[Table]) -> None:
        row_counts = run_concurrently(
            self.lake.spark, lambda table: table.read().count(), tables
        )
        now = datetime.now(UTC)
        metadata = {
            "refresh_id": self.refresh_id,
            "stage": stage,
            "call_number": call_number,
            "finished_at": now,
        }
        rows = [
            {**metadata, "table_name": table.name, "row_count": count}
            for table, count in zip(tables, row_counts)
        ]
        self.lake.operations.table(PROGRESS_TABLE).append(
            literal_rows(self.lake.spark, rows, _PROGRESS_SCHEMA)
        )
