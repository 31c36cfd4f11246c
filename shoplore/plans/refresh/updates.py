"""Incrementally apply changed and late-arriving orders to stored tables."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct

from shoplore.functions.dates import (
    DEFAULT_GRANULARITY,
    PartitionGranularity,
    utc_date,
    week_start,
)
from shoplore.operators.keys import latest_per_key, prefilter_by_keys, semi_join
from shoplore.plans.customers.features import CUSTOMER_360_TABLE, customer_spending
from shoplore.plans.orders import PURCHASE_TIME
from shoplore.plans.sales.totals import calendar_week_sales
from shoplore.rules import CHURN_DAYS
from shoplore.runtime import set_aside
from shoplore.sources.schemas import ORDER_COLUMNS
from shoplore.sources.tables import Database, Table
from shoplore.sources.upserts import (
    NUM_BUCKETS,
    bucket_column_name,
    bucket_for_key,
    merge,
)

ORDERS_TABLE = "current_orders"
CUSTOMERS_TABLE = f"current_{CUSTOMER_360_TABLE}"
WEEKS_TABLE = "current_weekly_revenue"


def to_initial_orders(orders: DataFrame) -> DataFrame:
    """Build the initial snapshot of silver orders: one row per order ID, with a null `last_update_id`."""
    return (
        orders.filter("order_id IS NOT NULL")
        .distinct()
        .withColumn("last_update_id", lit(None).cast("bigint"))
    )


@dataclass(frozen=True)
class OrderChangeSet:
    """The `before` and `after` row images for a batch of updates to the `stored` orders."""

    stored: DataFrame
    before: DataFrame
    after: DataFrame

    @property
    def touched(self) -> DataFrame:
        """The union of before and after images. Aggregates that include either must be recomputed."""
        return self.before.unionByName(self.after)

    @property
    def orders(self) -> DataFrame:
        """The full orders snapshot with the changes applied."""
        return self.stored.join(self.after, "order_id", "left_anti").unionByName(
            self.after
        )


@contextmanager
def order_change(
    stored: DataFrame, updates: DataFrame, *, within: DataFrame | None = None
) -> Iterator[OrderChangeSet]:
    """Yield the change set for `updates`, keeping the highest update ID per order and ignoring replayed or stale ones.

    The changes are materialized for the duration of the context, so Spark knows their size and can join a small change
    set without shuffling the orders. `within` is a subset of `stored` that must contain every stored order in the batch.
    """
    update_rows = updates.withColumnRenamed("update_id", "last_update_id").filter(
        "order_id IS NOT NULL"
    )
    latest_updates = latest_per_key(
        update_rows.select(stored.columns), ["order_id"], "last_update_id"
    )
    matched_orders = semi_join(
        stored if within is None else within, update_rows, ["order_id"]
    )
    row_images = (
        latest_updates.select("order_id", struct(stored.columns).alias("after"))
        .join(
            matched_orders.select("order_id", struct(stored.columns).alias("before")),
            "order_id",
            "left",
        )
        .filter(
            "before.last_update_id IS NULL OR before.last_update_id < after.last_update_id"
        )
    )
    with set_aside(stored.sparkSession, row_images) as changes:
        yield OrderChangeSet(
            stored,
            changes.filter("before IS NOT NULL").select("before.*"),
            changes.select("after.*"),
        )


@dataclass(frozen=True)
class CurrentOrdersTable:
    """The current state of each order, partitioned by status and purchase period.

    Nearly all orders end up in the same status, so each status is subpartitioned by purchase period. Updates target
    recent orders, which leaves most partitions untouched.
    """

    database: Database
    grain: PartitionGranularity = DEFAULT_GRANULARITY

    @property
    def table(self) -> Table:
        """The underlying table."""
        return self.database.table(
            ORDERS_TABLE, ["order_status", self.grain.column], raw_text=True
        )

    def start(self, orders: DataFrame) -> None:
        """Overwrite the table with the initial snapshot of the silver orders."""
        self.table.overwrite(
            self.table.clustered(
                self._with_period(to_initial_orders(orders.select(*ORDER_COLUMNS)))
            )
        )

    def read(self) -> DataFrame:
        """Return one row per order, with the ID of the last update applied to it."""
        return self.table.read().select(*ORDER_COLUMNS, "last_update_id")

    def change_by(self, updates: DataFrame) -> AbstractContextManager[OrderChangeSet]:
        """Recover any interrupted merge, then compute the change set for `updates` without applying it.

        Only order IDs are scanned across the whole table, to determine which partitions must be read in full.
        """
        table = self.table
        table.recover()
        stored = self.read()
        keys = table.read().select("order_id", *table.partition_by)
        partitions = table.partitions_of(
            semi_join(
                prefilter_by_keys(keys, updates, "order_id"), updates, ["order_id"]
            )
        )
        return order_change(
            stored,
            updates,
            within=table.read_partitions(partitions).select(stored.columns),
        )

    def apply(self, change: OrderChangeSet) -> None:
        """Upsert a change set. Orders whose status or period changed are removed from their old partition."""
        affected_keys = self._with_period(change.touched).select(
            "order_id", *self.table.partition_by
        )
        merge(self.table, self._with_period(change.after), affected_keys)

    def _with_period(self, orders: DataFrame) -> DataFrame:
        return orders.select("*", self.grain.of(PURCHASE_TIME))


@dataclass(frozen=True)
class CustomerFeaturesTable:
    """Incrementally maintained customer features.

    Recency is relative to the shop's latest purchase, so it changes for all customers at once. Only features derived
    from a customer's own orders are therefore stored, in `buckets` partitions by customer ID. The latest purchase date
    is stored in a separate anchor table, and a view combines the two.
    """

    database: Database
    churn_days: int = CHURN_DAYS
    buckets: int = NUM_BUCKETS

    @property
    def spending(self) -> Table:
        """The underlying customer spending table."""
        return self.database.table(
            f"{CUSTOMERS_TABLE}_spending", [bucket_column_name(self.buckets)]
        )

    def start(self, orders: DataFrame, items: DataFrame) -> None:
        """Rebuild all features from `orders`, which must already be deduplicated."""
        self.spending.overwrite(
            self.spending.clustered(self._with_bucket(customer_spending(orders, items)))
        )
        self._publish(orders)

    def read(self) -> DataFrame:
        """Return the current `customer_360` rows."""
        self._declare_view()
        return self.database.read(CUSTOMERS_TABLE)

    def apply(self, change: OrderChangeSet, items: DataFrame) -> None:
        """Recompute features for affected customers, deleting those with no remaining line items."""
        self.spending.recover()
        orders = change.orders.select("order_id", "customer_id", PURCHASE_TIME)
        with set_aside(
            self.database.spark, semi_join(orders, change.touched, ["customer_id"])
        ) as customer_orders:
            recomputed = customer_spending(
                customer_orders, prefilter_by_keys(items, customer_orders, "order_id")
            )
            affected_keys = change.touched.select("customer_id").distinct()
            merge(
                self.spending,
                self._with_bucket(recomputed),
                self._with_bucket(affected_keys),
            )
        self._publish(orders)

    @property
    def _anchor(self) -> Table:
        return self.database.table(f"{CUSTOMERS_TABLE}_anchor")

    def _with_bucket(self, customers: DataFrame) -> DataFrame:
        return customers.select("*", bucket_for_key("customer_id", self.buckets))

    def _publish(self, orders: DataFrame) -> None:
        self._anchor.overwrite(
            orders.agg(utc_date(F.max(PURCHASE_TIME)).alias("latest_day"))
        )
        self._declare_view()

    def _declare_view(self) -> None:
        last_day = (
            "date_from_unix_date(int(floor(unix_seconds(last_purchase_date) / 86400)))"
        )
        recency = f"datediff((SELECT max(latest_day) FROM {self._anchor.identifier}), {last_day}) AS recency_days"
        base_sql = f"SELECT * EXCEPT ({bucket_column_name(self.buckets)}), {recency} FROM {self.spending.identifier}"
        view_sql = f"SELECT *, if(recency_days > {self.churn_days:d}, 1, 0) AS churn_risk_label FROM ({base_sql})"
        self.database.create_view(
            CUSTOMERS_TABLE, view_sql, [self.spending, self._anchor]
        )


def restate_weeks(table: Table, change: OrderChangeSet, items: DataFrame) -> None:
    """Update the stored `calendar_week_sales`, recomputing only the weeks affected by the change set."""
    week = week_start(PURCHASE_TIME).alias("week_start")
    week_keys = change.touched.select(
        week
    ).distinct()  # At most one row per calendar week, so safe to broadcast.
    orders = change.orders.select("order_id", "customer_id", PURCHASE_TIME, week)
    with set_aside(
        table.spark, orders.join(broadcast(week_keys), "week_start", "left_semi")
    ) as week_orders:
        merge(
            table,
            calendar_week_sales(
                week_orders, prefilter_by_keys(items, week_orders, "order_id")
            ),
            week_keys,
        )


def compare_weeks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `calendar_week_sales` snapshots, filling weeks missing from either side with zeros."""
    old_totals = before.selectExpr(
        "week_start", "line_count AS lines_before", "total_sales AS sales_before"
    )
    new_totals = after.selectExpr(
        "week_start", "line_count AS lines_after", "total_sales AS sales_after"
    )
    joined = old_totals.join(new_totals, "week_start", "full").fillna(0)
    return joined.select(
        "week_start", "lines_before", "lines_after", "sales_before", "sales_after"
    )


def apply_updates(
    updates: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    orders_table: CurrentOrdersTable,
    gold: Database,
    *,
    churn_days: int = CHURN_DAYS,
    buckets: int = NUM_BUCKETS,
) -> None:
    """Apply one batch of updates to the current orders, customer features and weekly revenue tables.

    The first call initializes all three from the silver `orders`. The orders table is always written last. Until
    then the same batch produces the same change set, so the job can be safely retried after a failure at any step.
    """
    features_table = CustomerFeaturesTable(gold, churn_days, buckets)
    weekly_table = gold.table(WEEKS_TABLE)
    if not orders_table.table.exists():
        initial_orders = to_initial_orders(
            orders.select("order_id", "customer_id", PURCHASE_TIME)
        )
        features_table.start(initial_orders, items)
        weekly_table.overwrite(calendar_week_sales(initial_orders, items))
        orders_table.start(orders)
    with orders_table.change_by(updates) as change:
        features_table.apply(change, items)
        restate_weeks(weekly_table, change, items)
        orders_table.apply(change)
