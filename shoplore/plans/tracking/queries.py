"""Experiment tracking queries over a directory of exports. Queries that write data use a new scratch lakehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplore.functions.dates import midnight
from shoplore.plans.tracking import runs
from shoplore.plans.tracking.registry import REGISTRY_TABLE, register_latest
from shoplore.sources.exports import ExportReader
from shoplore.sources.lakehouse import Lakehouse


def run_log(
    spark: SparkSession, data_dir: str, *, first_load_before: date = date(2018, 6, 1)
) -> DataFrame:
    """Load the run history in two overlapping batches and list the stored runs with their parameters and metrics."""
    history = ExportReader(spark, data_dir).read("model_runs")
    log = runs.RunLog.of(Lakehouse.scratch(spark))
    log.add(history.filter(col("start_time") < midnight(first_load_before)))
    log.add(history)
    return runs.explode_run_entries(log.table.read())


def latest_and_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best run per experiment and metric with the latest run, which is the one that gets registered."""
    reader = ExportReader(spark, data_dir)
    return runs.compare_latest_and_best(
        reader.read("model_runs"), reader.read("model_registry")
    )
