"""Tests for physical plan properties whose impact is only visible on large tables."""

import io
import math
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoplore.functions.dates import HOUR
from shoplore.operators import overlap, temporal
from shoplore.operators.keys import latest_per_key, semi_join
from shoplore.plans.customers import features
from shoplore.plans.engagement import interactions, journeys
from shoplore.plans.ingest import silver
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.orders import PURCHASE_TIME, resolve_persons
from shoplore.plans.sales import totals
from shoplore.runtime import CHECKPOINT_DIR_KEY, get_scratch_dir
from shoplore.sources.lakehouse import Lakehouse
from tests.comparing import assert_rows_equal, collect_sorted_rows


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def stored(spark, odd_shop):
    """Return the persisted silver tables for orders, order items, customers and events."""
    return silver.build_silver(
        ShopDataset(spark, odd_shop), Lakehouse.scratch(spark).silver
    )


@pytest.fixture
def lopsided(spark, configure, like_a_cluster):
    """Return orders, order items and customers with skewed join keys.

    One customer has a third of the orders, and one order has a third of the items.
    """
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    ids_df = spark.range(30_000)
    skewed_key = "md5(string(if(id % 3 = 0, 0, id)))"
    unique_key = "md5(string(id))"
    return (
        ids_df.selectExpr(
            f"{unique_key} AS order_id",
            f"{skewed_key} AS customer_id",
            f"timestamp_seconds(id) AS {PURCHASE_TIME}",
        ),
        ids_df.selectExpr(f"{skewed_key} AS order_id", f"{unique_key} AS product_id"),
        ids_df.selectExpr(
            f"{unique_key} AS customer_id", f"{unique_key} AS customer_unique_id"
        ),
    )


def count_skew_joins(df):
    df.toArrow()
    return get_query_plan(df).split("== Initial Plan ==")[0].count("skew=true")


def get_stage_row_counts(stage_type, df):
    """Execute `df` and return the row count of each stage of `stage_type` ("Shuffle" or "Broadcast").

    Counts are only accurate to three significant digits.
    """
    df.toArrow()
    return [
        float(count)
        for count in re.findall(
            rf"{stage_type}QueryStage .*rowCount=([\d.E+]+)", get_query_plan(df)
        )
    ]


def compute_trailing_sums(spark, **kwargs):
    """Compute trailing one-hour sums for 100 of 30,000 events. Each of ten keys has one event per minute."""
    events = spark.range(30_000).selectExpr(
        "id % 10 AS key", "timestamp_seconds(id * 6) AS time", "id AS amount"
    )
    probes = events.filter("amount % 301 = 0").drop("amount")
    return temporal.with_trailing_aggregates(
        probes,
        events,
        ["key"],
        "time",
        "time",
        length=HOUR,
        aggregates={"amount": F.sum},
        **kwargs,
    )


def test_weekly_sales_uses_column_pruning_and_predicate_pushdown(stored):
    plan = get_query_plan(totals.weekly_sales(*stored[:2]))
    assert re.search(rf"PushedFilters: .*LessThan\({PURCHASE_TIME}", plan)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        f"order_id:string,{PURCHASE_TIME}:timestamp",
        "order_id:string,price:float",
    }


def test_cart_outcomes_scans_only_add_to_cart_partition(stored):
    assert re.search(
        r"PartitionFilters: .*= add_to_cart",
        get_query_plan(journeys.cart_outcomes(*stored)),
    )


def test_orders_and_items_are_shuffled_once_each(stored, like_a_cluster):
    assert count_shuffles(get_query_plan(features.customer_totals(*stored[:2]))) == 3


def test_cleaning_needs_no_shuffle(spark, odd_shop):
    assert count_shuffles(get_query_plan(ShopDataset(spark, odd_shop).events)) == 0


def test_hot_customer_and_order_keys_use_skew_joins(lopsided):
    orders, items, customers = lopsided
    assert (
        count_skew_joins(
            interactions.aggregate_scores(
                interactions.purchase_scores(orders, items, customers)
            )
        )
        == 2
    )
    assert count_skew_joins(resolve_persons(orders, customers)) == 1


def test_cart_outcomes_uses_skew_joins(lopsided, stored):
    assert count_skew_joins(journeys.cart_outcomes(*lopsided, stored[-1])) >= 3


def test_semi_join_on_hot_key_uses_skew_join(lopsided):
    orders, _, customers = lopsided
    matched_orders = semi_join(orders, customers, ["customer_id"])
    assert (
        count_skew_joins(latest_per_key(matched_orders, ["customer_id"], PURCHASE_TIME))
        == 1
    )


def test_events_in_unskewed_buckets_are_shuffled_once(spark, like_a_cluster):
    assert (
        30_000
        <= sum(get_stage_row_counts("Shuffle", compute_trailing_sums(spark)))
        < 33_000
    )


def test_broadcast_of_skewed_buckets_is_bounded(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(temporal, "MAX_CROWDED_SLOTS", 7)
    result_df = compute_trailing_sums(spark, slot_rows=20)
    assert set(get_stage_row_counts("Broadcast", result_df)) == {7}
    assert_rows_equal(result_df, collect_sorted_rows(compute_trailing_sums(spark)))


def test_symmetric_pairs_are_not_duplicated_in_shuffles_before_ranking(
    spark, like_a_cluster
):
    memberships = spark.range(2_000).selectExpr("id % 20 AS group", "id AS member")
    pair_count = 20 * math.comb(100, 2)
    assert (
        pair_count
        <= sum(get_stage_row_counts("Shuffle", overlap.top_k_similar(memberships, 1)))
        < 3.5 * pair_count
    )


@pytest.mark.parametrize("max_keys, largest_broadcast", [(20, 20), (19, 2)])
def test_large_groups_are_broadcast_only_within_key_limit(
    spark, like_a_cluster, monkeypatch, max_keys, largest_broadcast
):
    monkeypatch.setattr(overlap, "MAX_GIANTS", 2)
    monkeypatch.setattr(overlap, "MAX_BROADCAST_KEYS", max_keys)
    neighbors = overlap.top_k_similar(
        spark.range(200).selectExpr("id % 20 AS group", "id AS member"), 1, giant_size=4
    )
    assert max(get_stage_row_counts("Broadcast", neighbors)) == largest_broadcast
    assert_rows_equal(
        neighbors,
        [
            (member, 1, member % 20 if member >= 20 else member + 20, 1, 1.0)
            for member in range(200)
        ],
    )


def test_scratch_dir_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    get_scratch_dir(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(CHECKPOINT_DIR_KEY, f"{tmp_path}/")
    assert Lakehouse.scratch(spark).root.startswith(f"{tmp_path}/shop_")


def test_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
