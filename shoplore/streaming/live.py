"""Named streaming jobs that read from a shared landing directory and write to lakehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplore.functions.dates import DEFAULT_GRANULARITY, PartitionGranularity
from shoplore.plans.engagement.interactions import purchase_scores
from shoplore.plans.ingest.silver import CUSTOMERS, ORDER_ITEMS, ORDERS, SilverTableSpec
from shoplore.plans.recommendations.training import MODEL_NAME, registered_model
from shoplore.sources import files
from shoplore.sources.lakehouse import Lakehouse
from shoplore.sources.upserts import NUM_BUCKETS
from shoplore.streaming import events, scoring, totals
from shoplore.streaming.inputs import read_folder_stream
from shoplore.streaming.runner import StreamRunner


@dataclass(frozen=True)
class StreamLauncher:
    """Starts streams by name. New Parquet files land in `inbox`, in a subdirectory named after their export."""

    lake: Lakehouse
    inbox: str
    every: str | None = None
    model_name: str = MODEL_NAME
    grain: PartitionGranularity = DEFAULT_GRANULARITY
    buckets: int = NUM_BUCKETS

    def start(self, name: str) -> StreamingQuery:
        """Start the named stream from `STREAMS`, resuming from its checkpoint."""
        return STREAMS[name](
            self, StreamRunner(self.lake.checkpoint_folder(name), self.every)
        )

    def arriving(self, export: str) -> DataFrame:
        """Return a streaming DataFrame over the export's landing directory."""
        path = f"{self.inbox}/{export}"
        files.require_paths(self.lake.spark, {export: path})
        return read_folder_stream(self.lake.spark, path, export)

    def stored(self, *tables: SilverTableSpec) -> list[DataFrame]:
        """Read the current contents of the given silver tables."""
        return [self.lake.silver.read(table.name) for table in tables]


def _start_events(shop: StreamLauncher, runner: StreamRunner) -> StreamingQuery:
    return events.store_events(
        shop.arriving("raw_clickstream"), shop.lake.silver, runner, shop.grain
    )


def _start_hourly_activity(
    shop: StreamLauncher, runner: StreamRunner
) -> StreamingQuery:
    return events.track_hourly_activity(
        shop.arriving("raw_clickstream"), shop.lake.gold, runner, shop.grain
    )


def _start_visits(shop: StreamLauncher, runner: StreamRunner) -> StreamingQuery:
    return events.track_visits(
        shop.arriving("raw_clickstream"), shop.lake.gold, runner, shop.grain
    )


def _start_interactions(shop: StreamLauncher, runner: StreamRunner) -> StreamingQuery:
    purchases = purchase_scores(*shop.stored(ORDERS, ORDER_ITEMS, CUSTOMERS))
    matrix_table = totals.live_matrix_table(shop.lake.gold)
    return totals.track_interactions(
        shop.arriving("raw_clickstream"), purchases, matrix_table, runner, shop.buckets
    )


def _start_customer_value(shop: StreamLauncher, runner: StreamRunner) -> StreamingQuery:
    orders, customers = shop.stored(ORDERS, CUSTOMERS)
    value_table = totals.live_customer_value_table(shop.lake.gold)
    raw_items = shop.arriving("raw_order_items")
    return totals.track_customer_value(
        raw_items, orders, customers, value_table, runner, shop.buckets
    )


def _start_weekly_sales(shop: StreamLauncher, runner: StreamRunner) -> StreamingQuery:
    raw_orders = shop.arriving("raw_orders")
    raw_items = shop.arriving("raw_order_items")
    return totals.track_weekly_sales(
        raw_orders, raw_items, shop.lake.gold, runner, shop.grain, cutoff=None
    )


def _start_responses(shop: StreamLauncher, runner: StreamRunner) -> StreamingQuery:
    model = registered_model(shop.lake, shop.model_name)
    return scoring.serve_requests(
        shop.arriving("score_requests"), model, shop.lake.gold, runner, shop.grain
    )


STREAMS: dict[str, Callable[[StreamLauncher, StreamRunner], StreamingQuery]] = {
    "events": _start_events,
    "hours": _start_hourly_activity,
    "visits": _start_visits,
    "interactions": _start_interactions,
    "customer-value": _start_customer_value,
    "weekly-sales": _start_weekly_sales,
    "responses": _start_responses,
}
