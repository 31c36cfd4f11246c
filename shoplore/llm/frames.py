"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat,
    length,
    lit,
    lower,
    md5,
    octet_length,
    struct,
    to_json,
    translate,
    unhex,
    when,
)

from shoplore.runtime import materialize, get_scratch_dir
from shoplore.sources import files

Store = Callable[..., DataFrame]

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Delta-encoded integers and a dictionary page large enough for a vocabulary keep position and word tables small.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": str(8 << 20),
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back, so the result survives executor loss.

    Upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes intermediate tables to shared scratch storage. The tables are deleted on exit.

    Pass `shuffled=False` for a DataFrame that comes directly from a scan, to preserve its partitioning.
    """
    table_ids = count()
    with files.working_folder(spark, f"{get_scratch_dir(spark)}/corpus") as scratch_dir:

        def store(df: DataFrame, *, shuffled: bool = True) -> DataFrame:
            return write_table(
                _coalesce_for_write(df) if shuffled else df,
                f"{scratch_dir}/{next(table_ids)}",
            )

        yield store


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint a result so that it outlives the scratch tables it was computed from."""
    return materialize(_coalesce_for_write(df))


def _coalesce_for_write(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core to avoid small files, unless AQE already coalesces shuffle partitions."""
    spark = df.sparkSession
    conf_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    aqe_coalesces = all(spark.conf.get(key).lower() == "true" for key in conf_keys)
    return (
        df if aqe_coalesces else df.repartition(spark.sparkContext.defaultParallelism)
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Arrow filesystems can open from a task."""
    uri = quote(files.qualify_path(spark, path), safe=":/@")
    return f"s3:{uri.removeprefix('s3a:')}" if uri.startswith("s3a:") else uri


def broadcast_if_small(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `max_rows`. Assumes narrow rows; larger inputs use a shuffle join."""
    return broadcast(df) if row_count <= max_rows else df


def utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(lowercased)


def row_key(*extra_cols: str) -> Column:
    """Return a digest of `doc_id`, `text` and `extra_cols`.

    The key is never null, distinguishes rows that share an id, and distributes duplicate texts across tasks.
    """
    return unhex(
        md5(concat(to_json(struct("doc_id", *extra_cols)).cast("binary"), utf8("text")))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: with_struct[temp_col][field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
