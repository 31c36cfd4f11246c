"""Tests for streaming queries across micro-batches, with late data, duplicates and failures injected at every write."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from shoplore.functions.dates import PartitionGranularity
from shoplore.plans.engagement.interactions import purchase_scores
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.recommendations.queries import (
    answer_score_requests,
    load_deployed_model,
)
from shoplore.sources import upserts
from shoplore.sources.lakehouse import Lakehouse
from shoplore.sources.schemas import EVENT_COLUMNS
from shoplore.streaming import events, scoring, totals
from shoplore.streaming.inputs import read_backfill_stream, read_folder_stream
from shoplore.streaming.runner import StreamRunner
from tests.comparing import assert_as_defined, assert_rows_equal, collect_sorted_rows
from tests.odd_shop import read_export, write_export
from tests.side_by_side import started
from tests.stopping import run_with_injected_failures
from tests.watching import get_changed_partitions, list_data_files, corrupt_files

VISIT_COLUMNS = [
    "customer_unique_id",
    "visit_start",
    "visit_end",
    "event_count",
    "cart_left",
]


class StreamFeeder:
    """Feeds a shop's exports to a single streaming query in an isolated lakehouse."""

    def __init__(self, shop):
        self.shop = shop
        self.lake = Lakehouse.scratch(shop.spark)
        self.gold, self.runner = self.lake.gold, StreamRunner(
            self.lake.checkpoint_folder("test")
        )

    def deliver(self, start_query, *exports):
        """Feed the exports in two halves, injecting repeated failures while the second is processed."""
        input_dirs = {export: f"{self.lake.root}/inbox/{export}" for export in exports}

        def run_query():
            start_query(
                *[
                    read_folder_stream(self.shop.spark, input_dirs[export], export)
                    for export in exports
                ]
            ).awaitTermination()

        def write_half(parity):
            for export in exports:
                df = self.shop.read(export).filter(
                    f"_metadata.row_index % 2 = {parity}"
                )
                df.write.parquet(input_dirs[export], mode="append")

        write_half(0)
        run_query()
        write_half(1)
        assert run_with_injected_failures(run_query, self.lake.name) > 0

    def deliver_rows(self, start_query, export, rows):
        """Write the rows to a new input file and run the query to completion."""
        input_dir = Path(self.lake.root.removeprefix("file:"), "inbox", export)
        input_dir.mkdir(parents=True, exist_ok=True)
        write_export(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet", export, rows
        )
        start_query(
            read_folder_stream(self.shop.spark, str(input_dir), export)
        ).awaitTermination()

    def spoil_other_buckets(self, table_name, key):
        """Corrupt every partition of a table except the bucket that contains `key`."""
        bucket_df = (
            self.shop.spark.range(1)
            .select(lit(key).alias("key"))
            .select(upserts.bucket_for_key("key", upserts.NUM_BUCKETS))
        )
        corrupt_files(
            {
                path
                for path in list_data_files(self.lake, table_name)
                if not path.parent.name.endswith(f"={bucket_df.first()[0]}")
            }
        )

    def assert_as_defined(self, df, definition):
        assert_as_defined(df, definition, self.shop.folder)


def each_event_is_stored_once(feed):
    feed.deliver(
        lambda raw_df: events.store_events(
            raw_df, feed.gold, feed.runner, PartitionGranularity.YEAR
        ),
        "raw_clickstream",
    )
    feed.assert_as_defined(
        feed.gold.read(events.EVENTS_TABLE).select(*EVENT_COLUMNS), "unique_events"
    )


def late_events_count_in_their_own_hour(feed):
    feed.deliver(
        lambda raw_df: events.track_hourly_activity(raw_df, feed.gold, feed.runner),
        "raw_clickstream",
    )
    feed.assert_as_defined(feed.gold.read(events.HOURS_TABLE), "hourly_activity")


def visits_do_not_depend_on_batches(feed):
    feed.deliver(
        lambda raw_df: events.track_visits(raw_df, feed.gold, feed.runner),
        "raw_clickstream",
    )
    feed.assert_as_defined(
        feed.gold.read(events.VISITS_TABLE).select(VISIT_COLUMNS), "visits"
    )


def purchases_and_events_enter_the_matrix_once(feed):
    matrix_table = totals.live_matrix_table(feed.gold)
    purchases_df = purchase_scores(
        feed.shop.orders, feed.shop.items, feed.shop.customers
    )
    feed.deliver(
        lambda raw_df: totals.track_interactions(
            raw_df, purchases_df, matrix_table, feed.runner
        ),
        "raw_clickstream",
    )
    feed.assert_as_defined(matrix_table.read(), "interaction_matrix")
    matrix_table.settle()
    feed.assert_as_defined(matrix_table.settled.read(), "interaction_matrix")


def order_whose_lines_come_apart_counts_once(feed):
    value_table = totals.live_customer_value_table(feed.gold)
    static_dfs = (feed.shop.orders, feed.shop.customers)
    feed.deliver(
        lambda raw_df: totals.track_customer_value(
            raw_df, *static_dfs, value_table, feed.runner
        ),
        "raw_order_items",
    )
    feed.assert_as_defined(value_table.read(), "customer_lifetime_value")


def lines_may_come_before_or_after_their_order(feed):
    feed.deliver(
        lambda *raw_dfs: totals.track_weekly_sales(*raw_dfs, feed.gold, feed.runner),
        "raw_orders",
        "raw_order_items",
    )
    feed.assert_as_defined(feed.gold.read(totals.WEEKS_TABLE), "weekly_sales")


def retried_requests_are_answered_once(feed):
    model = load_deployed_model(feed.shop)
    feed.deliver(
        lambda requests_df: scoring.serve_requests(
            requests_df, model, feed.gold, feed.runner
        ),
        "score_requests",
    )
    expected_df = answer_score_requests(feed.shop.spark, feed.shop.folder)
    assert_rows_equal(
        feed.gold.read(scoring.RESPONSES_TABLE).select(expected_df.columns),
        collect_sorted_rows(expected_df),
    )


SCENARIOS = {
    "events": each_event_is_stored_once,
    "hours": late_events_count_in_their_own_hour,
    "visits": visits_do_not_depend_on_batches,
    "interactions": purchases_and_events_enter_the_matrix_once,
    "customer-value": order_whose_lines_come_apart_counts_once,
    "weekly-sales": lines_may_come_before_or_after_their_order,
    "responses": retried_requests_are_answered_once,
}


@pytest.fixture(scope="module")
def scenarios(request, spark, odd_shop):
    with started(
        request,
        lambda name: SCENARIOS[name](StreamFeeder(ShopDataset(spark, odd_shop))),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", SCENARIOS)
def test_stream_matches_batch_result_despite_failures(scenarios, name):
    scenarios[name].result()


def test_late_event_merges_two_visits_across_midnight_in_running_stream(
    spark, tmp_path, lake
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    runner = StreamRunner(lake.checkpoint_folder("test"), every="100 milliseconds")
    query = events.track_visits(
        read_folder_stream(spark, str(input_dir), "raw_clickstream"),
        lake.gold,
        runner,
        PartitionGranularity.DAY,
    )

    def ingest_and_read_visits(file_name, event_type, *timestamps):
        base_event = {
            "customer_unique_id": "ann",
            "event_type": event_type,
            "product_id": "p",
        }
        rows = [
            base_event | {"event_id": ts, "event_timestamp": ts} for ts in timestamps
        ]
        write_export(tmp_path / file_name, "raw_clickstream", rows)
        (tmp_path / file_name).rename(input_dir / file_name)
        query.processAllAvailable()
        return lake.gold.read(events.VISITS_TABLE).select(VISIT_COLUMNS)

    start = datetime(2018, 3, 9, 23, 20)
    end = datetime(2018, 3, 10, 0, 20)
    try:
        assert_rows_equal(ingest_and_read_visits("nothing", "page_view"), [])
        separate_visits_df = ingest_and_read_visits(
            "carts", "add_to_cart", str(start), str(end)
        )
        assert_rows_equal(
            separate_visits_df,
            [("ann", start, start, 1, True), ("ann", end, end, 1, True)],
        )
        assert_rows_equal(
            ingest_and_read_visits("late", "checkout_start", "2018-03-09 23:50:00"),
            [("ann", start, end, 3, True)],
        )
        assert_rows_equal(
            ingest_and_read_visits("again", "add_to_cart", str(end)),
            [("ann", start, end, 3, True)],
        )
        assert_rows_equal(
            ingest_and_read_visits("paid", "checkout_start", f"{end}Z"),
            [("ann", start, end, 4, False)],
        )
    finally:
        query.stop()


def test_late_event_reads_only_adjacent_periods_and_long_visits(spark, odd_shop):
    feed = StreamFeeder(ShopDataset(spark, odd_shop))
    start = datetime(2018, 3, 1)

    def process_batch(*timestamps):
        base_event = {"customer_unique_id": "ann", "event_type": "page_view"}
        rows = [
            base_event | {"event_id": str(ts), "event_timestamp": str(ts)}
            for ts in timestamps
        ]
        feed.deliver_rows(
            lambda raw_df: events.track_visits(
                raw_df, feed.gold, feed.runner, PartitionGranularity.DAY
            ),
            "raw_clickstream",
            rows,
        )

    long_visit_timestamps = [
        start + step * timedelta(minutes=30) for step in range(200)
    ]
    process_batch(
        *long_visit_timestamps,
        datetime(2018, 2, 20),
        datetime(2018, 3, 20),
        datetime(2018, 4, 20),
    )
    data_files = list_data_files(feed.lake, "visits") | list_data_files(
        feed.lake, "visits_events"
    )
    corrupt_files({path for path in data_files if path.parent.name.endswith("-20")})
    process_batch(start - timedelta(minutes=5))
    visits_df = (
        feed.gold.read(events.VISITS_TABLE)
        .filter("period_day NOT LIKE '%-20'")
        .select(VISIT_COLUMNS)
    )
    assert_rows_equal(
        visits_df,
        [("ann", start - timedelta(minutes=5), long_visit_timestamps[-1], 201, False)],
    )


def deliver_page_views(feed, *page_views):
    """Feed one batch of (event ID, customer ID, timestamp) tuples to the visits stream."""
    columns = ["event_id", "customer_unique_id", "event_timestamp"]
    rows = [
        dict(zip(columns, page_view), event_type="page_view")
        for page_view in page_views
    ]
    feed.deliver_rows(
        lambda raw_df: events.track_visits(raw_df, feed.gold, feed.runner),
        "raw_clickstream",
        rows,
    )


def test_visits_do_not_rescan_rows_for_counts_or_periods(spark, odd_shop, monkeypatch):
    feed = StreamFeeder(ShopDataset(spark, odd_shop))
    dataframe_cls = type(spark.range(0))
    scanned_files = []

    def spy_on(action):
        def wrapper(df):
            scanned_files.extend(
                path for path in df.inputFiles() if "/set_aside/" in path
            )
            return action(df)

        return wrapper

    for action_name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(
            dataframe_cls, action_name, spy_on(getattr(dataframe_cls, action_name))
        )
    start = datetime(2018, 3, 31, 23, 50)
    end = datetime(2018, 4, 1, 0, 20)
    deliver_page_views(feed, ("e1", "ann", str(start)))
    deliver_page_views(feed, ("e2", "ann", str(end)))
    assert_rows_equal(
        feed.gold.read(events.VISITS_TABLE).select(VISIT_COLUMNS),
        [("ann", start, end, 2, False)],
    )
    assert scanned_files == []


def test_visits_skip_incomplete_and_duplicate_events_and_handle_boundary_dates(
    spark, odd_shop
):
    feed = StreamFeeder(ShopDataset(spark, odd_shop))
    # All rows are synthetic test data.
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    incomplete_events = [
        (None, "ann", timestamps[0]),
        ("e1", None, timestamps[0]),
        ("e2", "", timestamps[0]),
        ("e3", "ann", "soon"),
    ]
    first_batch, second_batch = (
        [(f"{batch} {ts}", "ann", ts) for ts in timestamps] for batch in "ab"
    )
    deliver_page_views(feed, *first_batch, *first_batch, *incomplete_events)
    deliver_page_views(feed, *incomplete_events)
    deliver_page_views(feed, *first_batch, *second_batch, *second_batch)
    visits_df = feed.gold.read(events.VISITS_TABLE).select(
        "period_month", "event_count"
    )
    assert_rows_equal(visits_df, [(ts[:7], 2) for ts in timestamps])


def test_single_order_item_reads_only_its_buckets_and_compaction_drops_stale_totals(
    spark, small_shop, monkeypatch
):
    feed = StreamFeeder(ShopDataset(spark, small_shop))
    value_table = totals.live_customer_value_table(feed.gold)
    static_dfs = (feed.shop.orders, feed.shop.customers)

    def process_batch(rows):
        feed.deliver_rows(
            lambda raw_df: totals.track_customer_value(
                raw_df, *static_dfs, value_table, feed.runner
            ),
            "raw_order_items",
            rows,
        )

    process_batch(read_export(small_shop, "raw_order_items"))
    orders_table_name = f"{value_table.name}_orders"
    order = feed.gold.read(orders_table_name).dropna().orderBy("order_id").first()
    feed.spoil_other_buckets(f"{value_table.name}_buyers", order.order_id)
    feed.spoil_other_buckets(orders_table_name, order.customer_unique_id)
    files_before = list_data_files(feed.lake, orders_table_name)
    monkeypatch.setattr(upserts, "COMPACT_EVERY", 2)
    process_batch([{"order_id": order.order_id, "price": "1000"}])
    [bucket_dir] = get_changed_partitions(
        files_before, list_data_files(feed.lake, orders_table_name)
    )
    compacted_df = spark.read.parquet(str(bucket_dir)).filter(
        col("order_id") == order.order_id
    )
    assert_rows_equal(
        compacted_df.select("batch_id", "sales"), [(1, order.sales + 1000)]
    )


def test_purchases_are_not_streamed_and_single_event_reads_one_purchase_bucket(
    spark, small_shop
):
    feed = StreamFeeder(ShopDataset(spark, small_shop))
    matrix_table = totals.live_matrix_table(feed.gold)
    purchases_df = purchase_scores(
        feed.shop.orders, feed.shop.items, feed.shop.customers
    )

    def process_batch(rows):
        feed.deliver_rows(
            lambda raw_df: totals.track_interactions(
                raw_df, purchases_df, matrix_table, feed.runner
            ),
            "raw_clickstream",
            rows,
        )

    process_batch([])
    customer_id, product_id, strength = matrix_table.read().dropna().first()
    feed.spoil_other_buckets(f"{matrix_table.name}_purchases", customer_id)
    process_batch(
        [
            {
                "event_id": "e",
                "customer_unique_id": customer_id,
                "product_id": product_id,
                "event_type": "add_to_cart",
            }
        ]
    )
    assert_rows_equal(
        feed.gold.read(f"{matrix_table.name}_changes"),
        [(customer_id, product_id, strength + 3, 1)],
    )


def test_backfill_processes_all_rows_in_multiple_batches(
    spark, odd_shop, lake, tmp_path
):
    shop = ShopDataset(spark, odd_shop)
    runner = StreamRunner(lake.checkpoint_folder("test"))
    batch_sizes = []
    stream_df = read_backfill_stream(
        shop, "raw_clickstream", str(tmp_path / "inbox"), batches=4
    )
    runner.start(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert (
        len(batch_sizes) == 4
        and sum(batch_sizes) == shop.read("raw_clickstream").count()
    )
