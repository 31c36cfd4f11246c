"""Spark session setup and execution helpers shared by all jobs."""

import atexit
import json
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct, to_json

from shoplore.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Static settings that cannot change after Spark starts.
_STARTUP_SETTINGS = {
    # Let Spark clean up checkpoints written by `materialize` once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "shoplore", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `settings` and spark-submit override `SESSION_DEFAULTS`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf: SparkConf = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, and use it as the checkpoint directory if none is set.

    Only local sessions may leave it unconfigured. They fall back to a temporary directory deleted at process exit.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="shoplore-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        scratch_dir = temp_dir.name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def set_aside(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` as temporary Parquet files, deleted on exit so that long-running jobs do not leak storage."""
    with files.working_folder(spark, f"{get_scratch_dir(spark)}/set_aside") as temp_dir:
        rows.write.parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)


@dataclass(frozen=True)
class DataFrameSummary:
    """A DataFrame's row count and the distinct `values` of selected columns."""

    count: int
    values: DataFrame


@contextmanager
def outlined(
    spark: SparkSession, rows: DataFrame, *columns: Column | str
) -> Iterator[tuple[DataFrame, DataFrameSummary]]:
    """Materialize `rows` with `set_aside` and yield them with a summary observed during the write, avoiding a rescan.

    The distinct values of `columns` are collected to the driver, so their cardinality must stay low at any data
    volume (e.g. dates or partition values).
    """
    observation = Observation()
    schema = rows.select(*columns).schema.toNullable().toDDL()
    count_expr = F.count("*").alias("count")
    values_expr = to_json(collect_set(struct(*columns))).alias("values")
    with set_aside(spark, rows.observe(observation, count_expr, values_expr)) as df:
        metrics = observation.get
        yield df, DataFrameSummary(
            metrics["count"],
            literal_rows(spark, json.loads(metrics["values"]), schema).coalesce(1),
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` independently for each item in a thread pool, so small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, evaluating it starts no Python workers."""
    sql_args = {"rows": json.dumps(list(rows), default=lambda value: value.isoformat())}
    return spark.sql(
        f"SELECT inline(from_json(:rows, 'array<struct<{schema}>>'))", sql_args
    )


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for a compute-heavy stage with small input, which AQE would coalesce too aggressively."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def training_partitions(row_count: int) -> int:
    """Return the partition count for iterative training.

    It depends only on the row count, so models are reproducible across cluster sizes.
    """
    return max(1, min(8, row_count // 10_000), math.ceil(row_count / 2_000_000))
