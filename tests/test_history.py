"""Tests that order history is independent of how updates are batched."""

import random
from datetime import UTC

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shoplore.operators.running import with_preceding_aggregates
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.refresh.history import OrderHistory
from tests.comparing import assert_as_defined, assert_rows_equal
from tests.odd_shop import read_export, write_exports
from tests.stopping import run_with_injected_failures


def test_history_handles_out_of_order_replayed_and_interrupted_batches(
    spark, odd_shop, lake, tmp_path
):
    shop = ShopDataset(spark, odd_shop)
    history = OrderHistory(lake.silver, buckets=3)
    history.start(shop.orders)
    history.apply(shop.order_updates.filter("update_id >= 50"))
    assert (
        run_with_injected_failures(
            lambda: history.apply(shop.order_updates.filter("update_id < 60")),
            lake.name,
        )
        >= 1
    )
    assert_as_defined(history.read(), "order_history", odd_shop)

    updates = read_export(odd_shop, "raw_order_updates")
    cutoff = sorted(update["exported_at"] for update in updates)[len(updates) // 2]
    snapshot_updates = [update for update in updates if update["exported_at"] <= cutoff]
    snapshot_dir = write_exports(
        tmp_path,
        raw_orders=read_export(odd_shop, "raw_orders"),
        raw_order_updates=snapshot_updates,
    )
    assert_as_defined(
        history.as_of(cutoff.replace(tzinfo=UTC)), "order_updates_merge", snapshot_dir
    )


def test_running_sums_exclude_ties_and_split_hot_key_across_partitions(
    cluster_like_spark,
):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.randint(-60, 60),
            rng.randint(1, 9),
        )
        for _ in range(300)
    ]
    df = cluster_like_spark.createDataFrame(rows, "key string, place long, amount long")
    result_df = with_preceding_aggregates(
        df, ["key"], col("place"), {"before": col("amount")}, F.sum, slot_bits=3
    )

    def sum_preceding(key, position):
        return (
            sum(
                amount
                for other_key, other_position, amount in rows
                if other_key == key and other_position < position
            )
            or None
        )

    assert_rows_equal(
        result_df,
        [
            (key, position, amount, sum_preceding(key, position))
            for key, position, amount in rows
        ],
    )
    key_partitions = result_df.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 3
    )
