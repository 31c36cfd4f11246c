"""Runner for streaming queries that write their micro-batches to tables with `foreachBatch`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplore.runtime import set_aside

BatchHandler = Callable[[DataFrame, int], None]

# Keep state in RocksDB instead of on the JVM heap, and checkpoint only each batch's changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a checkpoint location and an optional trigger interval.

    If `every` is set, e.g. to "5 minutes", the query runs until it is stopped. Otherwise it processes the input
    available at startup and then terminates.
    """

    checkpoint_folder: str
    every: str | None = None

    def start(
        self, stream: DataFrame, handler: BatchHandler, *, read_once: bool = False
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch (new rows, or updated aggregates if `stream` aggregates) and its ID.

        Each batch is materialized first, so state is updated only once even if `handler` rereads it, joins are planned
        from its actual size, and skew join handling applies, which a stateful query's own session does not support.
        Set `read_once` to skip materialization if `handler` reads the batch only once.
        """
        spark = stream.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with nullcontext(batch) if read_once else set_aside(spark, batch) as df:
                handler(df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _start_lock, _temporary_conf_defaults(spark, _STATE_STORE_DEFAULTS):
            return writer.option("checkpointLocation", self.checkpoint_folder).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are unset in the session, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
