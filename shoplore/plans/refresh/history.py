"""SCD Type 2 order history: each version is stored with its validity interval to support point-in-time reads."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, expr, isnull, lit

from shoplore.operators.keys import semi_join
from shoplore.operators.running import with_preceding_aggregates
from shoplore.runtime import set_aside
from shoplore.sources.schemas import ORDER_COLUMNS
from shoplore.sources.tables import Database, Table
from shoplore.sources.upserts import (
    NUM_BUCKETS,
    bucket_column_name,
    bucket_for_key,
    merge,
)

HISTORY_TABLE = "order_history"

_DETAIL_COLUMNS = [name for name in ORDER_COLUMNS if name != "order_id"]
_VERSION_COLUMNS = ["order_id", "update_id", "valid_from", *_DETAIL_COLUMNS]
_HISTORY_COLUMNS = [
    "order_id",
    "version_number",
    "update_id",
    "valid_from",
    "valid_to",
    *_DETAIL_COLUMNS,
]

# A task sorts at most about a million versions of one order.
_VERSION_BUCKET_BITS = 20


@dataclass(frozen=True)
class OrderHistory:
    """The version history of all orders, stored in `buckets` partitions by order ID.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive); null means unbounded. An update is stale
    if one with a higher `update_id` for the same order had been exported by then. Stale updates were never valid and
    are dropped.
    """

    database: Database
    buckets: int = NUM_BUCKETS

    @property
    def table(self) -> Table:
        """The underlying table."""
        return self.database.table(HISTORY_TABLE, [bucket_column_name(self.buckets)])

    def start(self, orders: DataFrame) -> None:
        """Overwrite the history with one initial, unbounded version of each silver order with a non-null ID."""
        distinct_orders = (
            orders.select(*ORDER_COLUMNS).filter("order_id IS NOT NULL").distinct()
        )
        version_exprs = "1 AS version_number", "bigint(NULL) AS update_id"
        initial_df = distinct_orders.selectExpr(
            "*",
            *version_exprs,
            "timestamp(NULL) AS valid_from",
            "timestamp(NULL) AS valid_to"
        )
        self.table.overwrite(
            self.table.clustered(self._with_bucket(initial_df.select(_HISTORY_COLUMNS)))
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates and close the versions that they supersede.

        Only buckets containing affected orders are read, and only those orders' validity intervals are recomputed.
        The merge is idempotent and accepts batches in any order, so an interrupted job can safely be rerun.
        """
        table, spark = self.table, self.database.spark
        table.recover()
        incoming_df = (
            updates.filter("order_id IS NOT NULL")
            .withColumnRenamed("exported_at", "valid_from")
            .select(_VERSION_COLUMNS)
        )
        affected_keys = self._with_bucket(incoming_df.select("order_id").distinct())
        existing_df = semi_join(
            table.read_partitions(table.partitions_of(affected_keys)),
            incoming_df,
            ["order_id"],
        )
        with set_aside(
            spark,
            existing_df.select(_VERSION_COLUMNS).unionByName(incoming_df).distinct(),
        ) as versions:
            merge(
                table,
                self._with_bucket(with_validity_intervals(versions)),
                affected_keys,
            )

    def read(self) -> DataFrame:
        """Return all order versions."""
        return self.table.read().select(_HISTORY_COLUMNS)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the orders as of `timestamp`, each with the ID of its last applied update."""
        has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
        not_expired = isnull("valid_to") | (col("valid_to") > timestamp)
        return (
            self.read()
            .filter(has_started & not_expired)
            .selectExpr(*ORDER_COLUMNS, "update_id AS last_update_id")
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.select("*", bucket_for_key("order_id", self.buckets))


def with_validity_intervals(
    versions: DataFrame, *, slot_bits: int = _VERSION_BUCKET_BITS
) -> DataFrame:
    """Add `valid_to` and `version_number` to deduplicated order `versions`. A null `update_id` sorts first.

    A version ends at the earliest `valid_from` among the order's versions with a higher `update_id`. It is dropped if
    that is at or before its own `valid_from`.
    """
    sort_key = coalesce("update_id", lit(-(1 << 63)))
    keys = ["order_id"]
    agg_inputs = {"valid_to": col("valid_from")}
    intervals_df = with_preceding_aggregates(
        versions, keys, bitwise_not(sort_key), agg_inputs, F.min, slot_bits=slot_bits
    )
    valid_df = intervals_df.filter("(valid_to <= valid_from) IS NOT TRUE")
    counted_df = with_preceding_aggregates(
        valid_df, keys, sort_key, {"earlier": lit(1)}, F.sum, slot_bits=slot_bits
    )
    return counted_df.withColumn(
        "version_number", expr("int(zeroifnull(earlier) + 1)")
    ).select(_HISTORY_COLUMNS)
