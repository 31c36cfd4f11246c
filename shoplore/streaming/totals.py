"""Running totals over streams of events, orders and order items. As in the batch jobs, duplicate rows are counted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from shoplore.functions.dates import DEFAULT_GRANULARITY, PartitionGranularity, utc_date
from shoplore.operators.keys import latest_per_key, semi_join
from shoplore.plans.customers.value import lifetime_value_from_totals
from shoplore.plans.engagement.interactions import (
    PAIR_KEYS,
    event_scores,
    aggregate_scores,
)
from shoplore.plans.ingest.cleaning import clean_events, clean_items, clean_orders
from shoplore.plans.orders import PURCHASE_TIME, deduplicate_orders, with_person
from shoplore.plans.sales.totals import aggregate_by_year_and_week, filter_dated_orders
from shoplore.rules import SALES_CUTOFF
from shoplore.runtime import set_aside
from shoplore.sources.tables import Database
from shoplore.sources.upserts import (
    NUM_BUCKETS,
    UpsertTable,
    bucket_column_name,
    bucket_for_key,
    merge,
    append_versions,
)
from shoplore.streaming.runner import StreamRunner

WEEKS_TABLE = "live_weekly_sales"


def live_matrix_table(database: Database) -> UpsertTable:
    """Return the table maintained by `track_interactions`."""
    return UpsertTable(database, "live_interaction_matrix", PAIR_KEYS)


def live_customer_value_table(database: Database) -> UpsertTable:
    """Return the table maintained by `track_customer_value`."""
    return UpsertTable(database, "live_customer_value", ("customer_unique_id",))


def track_interactions(
    raw_events: DataFrame,
    purchase_scores: DataFrame,
    matrix_table: UpsertTable,
    runner: StreamRunner,
    num_buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Incrementally update the interaction matrix from clickstream events.

    The first run seeds the matrix with `purchase_scores` and also stores them in `num_buckets` partitions by
    customer. The stream aggregates only events, and each batch adds the purchase scores of the pairs it affects.
    """
    purchases_table = matrix_table.database.table(
        f"{matrix_table.name}_purchases", [bucket_column_name(num_buckets)]
    )
    bucket = bucket_for_key("customer_unique_id", num_buckets)
    if not matrix_table.settled.exists():
        initial_scores = purchases_table.overwrite(
            purchases_table.clustered(
                aggregate_scores(purchase_scores).select("*", bucket)
            )
        )
        matrix_table.settled.overwrite(
            initial_scores.drop(bucket_column_name(num_buckets))
        )

    def process_batch(event_totals: DataFrame, batch_id: int) -> None:
        candidates = purchases_table.read_partitions(
            purchases_table.partitions_of(event_totals.select(bucket))
        )
        purchase_totals = candidates.selectExpr(
            f"struct({', '.join(PAIR_KEYS)}) AS pair", "interaction_strength AS bought"
        )
        joined = event_totals.join(
            purchase_totals, struct(*PAIR_KEYS) == col("pair"), "left"
        )
        total_strength = col("interaction_strength") + zeroifnull("bought")
        matrix_table.upsert(
            joined.select(*PAIR_KEYS, total_strength.alias("interaction_strength")),
            batch_id,
        )

    return runner.start(
        aggregate_scores(event_scores(clean_events(raw_events))), process_batch
    )


def track_customer_value(
    raw_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    value_table: UpsertTable,
    runner: StreamRunner,
    num_buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Incrementally update each customer's lifetime value as items of known orders arrive.

    Items are summed per order, so an order counts once even if its items span several batches. Each updated total is
    appended to a history table, and the affected customers are recomputed from their latest order totals. The buyer
    lookup and the history have `num_buckets` partitions each; a batch reads only those with its orders and customers.
    """
    database = value_table.database
    partition_by = [bucket_column_name(num_buckets)]
    buyers_table, history_table = (
        database.table(f"{value_table.name}_{suffix}", partition_by)
        for suffix in ("buyers", "orders")
    )
    order_bucket, customer_bucket = (
        bucket_for_key(key, num_buckets) for key in ("order_id", "customer_unique_id")
    )
    known_orders = with_person(deduplicate_orders(orders), customers).drop(
        "customer_id"
    )
    buyers_table.overwrite(
        buyers_table.clustered(known_orders.select("*", order_bucket)),
        replace_schema=True,
    )
    history_table.recover()

    def process_batch(order_sales: DataFrame, batch_id: int) -> None:
        buyers = buyers_table.read_partitions(
            buyers_table.partitions_of(order_sales.select(order_bucket))
        )
        sales_with_buyers = order_sales.join(buyers, "order_id").selectExpr(
            "order_id",
            "customer_unique_id",
            "purchased_at",
            "sales * copies AS sales",
            f"{batch_id}L AS batch_id",
        )
        with set_aside(
            database.spark, sales_with_buyers.select("*", customer_bucket)
        ) as updated_orders:
            history = append_versions(
                history_table, updated_orders, "order_id", "batch_id", batch_id
            )
            totals = (
                latest_per_key(
                    semi_join(history, updated_orders, ["customer_unique_id"]),
                    ["order_id"],
                    "batch_id",
                )
                .groupBy("customer_unique_id")
                .agg(
                    expr("count(*) AS orders"),
                    expr("sum(sales) AS sales"),
                    expr("min(purchased_at) AS first_purchase"),
                    expr("max(purchased_at) AS last_purchase"),
                )
            )
            value_table.upsert(lifetime_value_from_totals(totals), batch_id)

    return runner.start(
        clean_items(raw_items).groupBy("order_id").agg(F.sum("price").alias("sales")),
        process_batch,
    )


def track_weekly_sales(
    raw_orders: DataFrame,
    raw_items: DataFrame,
    database: Database,
    runner: StreamRunner,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
    *,
    cutoff: date | None = SALES_CUTOFF,
) -> StreamingQuery:
    """Incrementally update `weekly_sales` from streams of orders and order items, regardless of arrival order.

    A stream-stream join would keep every row of both inputs in state, whereas aggregating their union keeps one row
    per order. Each updated total is appended to a history table, and the affected weeks are recomputed from their
    latest order totals.
    """
    weekly_table = database.table(WEEKS_TABLE)
    history_table = database.table(f"{WEEKS_TABLE}_orders", [grain.column])
    history_table.recover()

    def process_batch(updated_orders: DataFrame, batch_id: int) -> None:
        history = append_versions(
            history_table, updated_orders, "order_id", "line_count", batch_id
        )
        affected_weeks = broadcast(
            updated_orders.select("week_mark").distinct()
        )  # Low cardinality, so safe to broadcast.
        latest_totals = latest_per_key(
            history.join(affected_weeks, "week_mark", "left_semi"),
            ["order_id"],
            "line_count",
        )
        merge(
            weekly_table,
            aggregate_by_year_and_week(latest_totals),
            aggregate_by_year_and_week(updated_orders).select("year", "week_of_year"),
        )

    orders = filter_dated_orders(clean_orders(raw_orders), cutoff).select(
        "order_id", PURCHASE_TIME
    )
    items = clean_items(raw_items).select("order_id", "price")
    order_sales = (
        orders.unionByName(items, allowMissingColumns=True)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            utc_date(F.max(PURCHASE_TIME)).alias("sale_date"),
            expr(
                f"count({PURCHASE_TIME}) * count_if({PURCHASE_TIME} IS NULL) AS line_count"
            ),
            expr(f"count({PURCHASE_TIME}) * sum(price) AS total_sales"),
        )
        .filter("line_count > 0")
        # Map each (year, week number) to a single date so that no week spans two partitions.
        .withColumn(
            "week_mark",
            expr("trunc(sale_date, 'year') + 7 * (weekofyear(sale_date) - 1)"),
        )
        .select("*", grain.of_day(col("week_mark")))
    )
    return runner.start(order_sales, process_batch)
