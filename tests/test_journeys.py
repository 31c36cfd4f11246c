"""Tests for activity in the hour before a purchase, with null values and duplicate rows."""

from datetime import UTC, datetime, timedelta
from functools import partial

import pytest

from shoplore.functions.dates import HOUR, MINUTE
from shoplore.operators import temporal
from shoplore.plans.engagement import journeys
from shoplore.plans.orders import PURCHASE_TIME
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("slot_rows", [0, 3, temporal.MAX_BUCKET_ROWS])
def test_nulls_and_duplicates_are_counted_consistently_in_normal_and_skewed_buckets(
    spark, monkeypatch, slot_rows
):
    aggregate_trailing = partial(temporal.with_trailing_aggregates, slot_rows=slot_rows)
    monkeypatch.setattr(journeys, "with_trailing_aggregates", aggregate_trailing)
    purchased_at = datetime(2018, 3, 1, 10, 30, tzinfo=UTC)
    microsecond = timedelta.resolution
    # All rows are synthetic test data.
    orders = spark.createDataFrame(
        [("o1", "c1", purchased_at)] * 2
        + [
            ("o2", "c2", purchased_at),
            ("o3", "c3", purchased_at),
            ("o4", "c1", None),
            ("o5", None, purchased_at),
            (None, "c1", purchased_at),
        ],
        f"order_id string, customer_id string, {PURCHASE_TIME} timestamp",
    )
    customers = spark.createDataFrame(
        [("c1", "ann"), ("c2", "bo"), ("c3", None)],
        "customer_id string, customer_unique_id string",
    )
    events = spark.createDataFrame(
        [
            ("e0", "ann", purchased_at - HOUR - microsecond, "product_view", "mobile"),
            ("e1", "ann", purchased_at - HOUR, "product_view", "mobile"),
            ("e1", "ann", purchased_at - HOUR, "product_view", "mobile"),
            (None, "ann", purchased_at - MINUTE, "page_view", "mobile"),
            ("e2", "ann", purchased_at, None, None),
            ("e3", "ann", purchased_at, "add_to_cart", "desktop"),
            ("e4", "ann", purchased_at + microsecond, "add_to_cart", "desktop"),
            ("e5", "ann", None, "add_to_cart", "desktop"),
            ("e6", None, purchased_at, "add_to_cart", "desktop"),
        ],
        "event_id string, customer_unique_id string, event_timestamp timestamp, event_type string, device string",
    )
    no_activity_row = ("o2", "bo", 0, 0, 0, None)
    assert_rows_equal(
        journeys.activity_before_purchase(orders, customers, events),
        [("o1", "ann", 4, 1, 1, None), no_activity_row],
    )
    no_events_df = journeys.activity_before_purchase(orders, customers, events.limit(0))
    assert_rows_equal(no_events_df, [("o1", "ann", 0, 0, 0, None), no_activity_row])
    assert_rows_equal(
        journeys.activity_before_purchase(orders.limit(0), customers, events), []
    )
