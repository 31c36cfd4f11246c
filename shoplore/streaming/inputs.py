"""Streaming Parquet sources that use an export's declared schema."""

import math

from pyspark.sql import DataFrame, SparkSession

from shoplore.sources.exports import ExportReader
from shoplore.sources.schemas import EXPORT_SCHEMAS

BACKFILL_BATCHES = 3

# A restart reprocesses the interrupted batch, so split a large backlog into bounded batches.
FILES_PER_BATCH = 2_000

_MIN_ROWS_PER_TASK = 20_000


def read_folder_stream(
    spark: SparkSession,
    path: str,
    export: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `path`, using the schema of `export`."""
    return (
        spark.readStream.schema(EXPORT_SCHEMAS[export])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_backfill_stream(
    exports: ExportReader,
    export: str,
    staging_dir: str,
    *,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream a completed export in about `batches` micro-batches, or more if they would exceed `FILES_PER_BATCH`.

    A batch consumes whole files. An export with enough files is read in place; otherwise it is first split into
    smaller files in `staging_dir`, which must not exist yet.
    """
    spark = exports.spark
    df = exports.read(export)
    path = exports.path(export)
    if len(df.inputFiles()) < max(batches, 2):
        rows_per_batch = math.ceil(df.count() / batches)
        num_tasks = min(
            spark.sparkContext.defaultParallelism,
            1 + rows_per_batch // _MIN_ROWS_PER_TASK,
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        ).parquet(staging_dir)
        df = spark.read.schema(df.schema).parquet(staging_dir)
        path = staging_dir
    files_per_batch = min(math.ceil(len(df.inputFiles()) / batches), FILES_PER_BATCH)
    return read_folder_stream(spark, path, export, files_per_batch=files_per_batch)
