"""Tests that incremental order updates match a full rebuild regardless of batching, replays or interruptions."""

from shoplore.functions.dates import PartitionGranularity
from shoplore.plans import orders
from shoplore.plans.customers import features
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.refresh import updates
from shoplore.plans.sales import totals
from tests.comparing import assert_as_defined, assert_rows_equal, run_reference_sql
from tests.stopping import run_with_injected_failures
from tests.watching import get_changed_partitions, list_data_files


def test_update_job_handles_out_of_order_replayed_and_interrupted_batches(
    spark, odd_shop, lake
):
    shop = ShopDataset(spark, odd_shop)
    orders_table = updates.CurrentOrdersTable(lake.silver, PartitionGranularity.YEAR)

    def apply_batch(predicate):
        updates.apply_updates(
            shop.order_updates.filter(predicate),
            shop.orders,
            shop.items,
            orders_table,
            lake.gold,
        )

    apply_batch("update_id >= 50")
    assert (
        run_with_injected_failures(lambda: apply_batch("update_id < 60"), lake.name)
        >= 3
    )

    assert_as_defined(orders_table.read(), "order_updates_merge", odd_shop)
    assert_as_defined(
        lake.gold.read(updates.CUSTOMERS_TABLE), "customer_360_incremental", odd_shop
    )
    _, restated_rows = run_reference_sql("weekly_sales_restatement", odd_shop)
    assert_rows_equal(
        lake.gold.read(updates.WEEKS_TABLE).drop("order_count"),
        [
            (week, item_count, sales)
            for week, _, item_count, _, sales in restated_rows
            if item_count
        ],
    )


def test_single_order_update_skips_unaffected_partitions_and_most_order_items(
    spark, medium_shop, lake, monkeypatch
):
    shop = ShopDataset(spark, medium_shop)
    orders_table = updates.CurrentOrdersTable(lake.silver)
    item_counts = []
    updates.apply_updates(
        shop.order_updates.limit(0), shop.orders, shop.items, orders_table, lake.gold
    )
    files_before = {
        name: list_data_files(lake, name)
        for name in (updates.ORDERS_TABLE, f"{updates.CUSTOMERS_TABLE}_spending")
    }

    def order_totals_spy(orders_df, items_df):
        item_counts.append(items_df.count())
        return orders.order_totals(orders_df, items_df)

    for module in (features, totals):
        monkeypatch.setattr(module, "order_totals", order_totals_spy)
    updates.apply_updates(
        shop.order_updates.orderBy("update_id").limit(1),
        shop.orders,
        shop.items,
        orders_table,
        lake.gold,
    )
    assert len(item_counts) == 2 and max(item_counts) < shop.items.count() / 20
    for name, paths in files_before.items():
        assert len({path.parent for path in paths}) >= 16
        assert 1 <= len(get_changed_partitions(paths, list_data_files(lake, name))) <= 2
