"""Streaming backfills over a directory of exports. Each runs in a new scratch lakehouse and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from shoplore.functions.dates import DEFAULT_GRANULARITY, PartitionGranularity
from shoplore.plans.engagement.interactions import purchase_scores
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.recommendations.queries import load_deployed_model
from shoplore.runtime import run_concurrently
from shoplore.sources.exports import ExportReader
from shoplore.sources.lakehouse import Lakehouse
from shoplore.sources.schemas import EVENT_COLUMNS
from shoplore.streaming import events, scoring, totals
from shoplore.streaming.inputs import read_backfill_stream
from shoplore.streaming.runner import StreamRunner


def _prepare_backfill(
    exports: ExportReader, *export_names: str
) -> tuple[Lakehouse, StreamRunner, list[DataFrame]]:
    lake = Lakehouse.scratch(exports.spark)
    streams = run_concurrently(
        exports.spark,
        lambda name: read_backfill_stream(exports, name, f"{lake.root}/inbox/{name}"),
        export_names,
    )
    return lake, StreamRunner(lake.checkpoint_folder("backfill")), streams


def stream_silver_clickstream(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
) -> DataFrame:
    """Return the valid clickstream events, cleaned and deduplicated as they arrive."""
    shop = ShopDataset(spark, data_dir)
    lake, runner, (raw_events,) = _prepare_backfill(shop, "raw_clickstream")
    events.store_events(raw_events, lake.silver, runner, grain).awaitTermination()
    return lake.silver.read(events.EVENTS_TABLE).select(*EVENT_COLUMNS)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
) -> DataFrame:
    """Return events, visitors and interaction score per event-time hour and event type, including late events."""
    shop = ShopDataset(spark, data_dir)
    lake, runner, (raw_events,) = _prepare_backfill(shop, "raw_clickstream")
    events.track_hourly_activity(
        raw_events, lake.gold, runner, grain
    ).awaitTermination()
    return lake.gold.read(events.HOURS_TABLE)


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
) -> DataFrame:
    """Return each customer's visits with an abandoned-cart flag."""
    shop = ShopDataset(spark, data_dir)
    lake, runner, (raw_events,) = _prepare_backfill(shop, "raw_clickstream")
    events.track_visits(raw_events, lake.gold, runner, grain).awaitTermination()
    visits = lake.gold.read(events.VISITS_TABLE)
    return visits.select(
        "customer_unique_id", "visit_start", "visit_end", "event_count", "cart_left"
    )


def stream_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction matrix, seeded with purchases and updated incrementally from clickstream events."""
    shop = ShopDataset(spark, data_dir)
    lake, runner, (raw_events,) = _prepare_backfill(shop, "raw_clickstream")
    matrix_table = totals.live_matrix_table(lake.gold)
    purchases = purchase_scores(shop.orders, shop.items, shop.customers)
    totals.track_interactions(
        raw_events, purchases, matrix_table, runner
    ).awaitTermination()
    return matrix_table.read()


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value and average order value, updated incrementally from order items."""
    shop = ShopDataset(spark, data_dir)
    lake, runner, (raw_items,) = _prepare_backfill(shop, "raw_order_items")
    value_table = totals.live_customer_value_table(lake.gold)
    totals.track_customer_value(
        raw_items, shop.orders, shop.customers, value_table, runner
    ).awaitTermination()
    return value_table.read()


def stream_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
) -> DataFrame:
    """Return weekly revenue, updated incrementally from separate streams of orders and order items."""
    shop = ShopDataset(spark, data_dir)
    lake, runner, (raw_orders, raw_items) = _prepare_backfill(
        shop, "raw_orders", "raw_order_items"
    )
    totals.track_weekly_sales(
        raw_orders, raw_items, lake.gold, runner, grain
    ).awaitTermination()
    return lake.gold.read(totals.WEEKS_TABLE)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
) -> DataFrame:
    """Score a stream of requests with the deployed model and return one response per request."""
    exports = ExportReader(spark, data_dir)
    lake, runner, (requests,) = _prepare_backfill(exports, "score_requests")
    scoring.serve_requests(
        requests, load_deployed_model(exports), lake.gold, runner, grain
    ).awaitTermination()
    return lake.gold.read(scoring.RESPONSES_TABLE).drop(grain.column)
