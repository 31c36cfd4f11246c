"""Refresh queries over a directory of exports. Each refresh runs in a new scratch lakehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoplore.functions.dates import DEFAULT_GRANULARITY, PartitionGranularity, midnight
from shoplore.plans.customers.features import customer_360
from shoplore.plans.engagement.queries import build_interaction_matrix
from shoplore.plans.ingest.queries import create_raw_lakehouse
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.ingest.silver import CORE_TABLES, build_silver
from shoplore.plans.orders import PURCHASE_TIME
from shoplore.plans.refresh import gold, updates
from shoplore.plans.refresh.full import DATA_STAGES, MODEL_STAGES, FullRefresh
from shoplore.plans.refresh.history import OrderHistory
from shoplore.plans.refresh.previews import show_previews
from shoplore.plans.sales.forecasts import split_weekly_sales
from shoplore.plans.sales.totals import calendar_week_sales
from shoplore.plans.tracking.registry import REGISTRY_TABLE
from shoplore.plans.tracking.runs import RunLog
from shoplore.runtime import materialize
from shoplore.sources.exports import ExportReader
from shoplore.sources.lakehouse import Lakehouse

# Updates exported before this date form the first of two batches.
_SECOND_BATCH_START = date(2018, 6, 1)


def _orders_before_updates(shop: ShopDataset) -> DataFrame:
    """Return the deduplicated initial orders, with the columns that sales and customer features depend on."""
    return materialize(
        updates.to_initial_orders(
            shop.orders.select("order_id", "customer_id", PURCHASE_TIME)
        )
    )


def _split_update_batches(shop: ShopDataset) -> list[DataFrame]:
    in_first_batch = col("exported_at") < midnight(_SECOND_BATCH_START)
    return [
        shop.order_updates.filter(in_first_batch),
        shop.order_updates.filter(~in_first_batch),
    ]


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then both gold feature tables from it, and report their control totals."""
    lake = Lakehouse.scratch(spark)
    build_silver(ExportReader(spark, data_dir), lake.silver)
    gold.build_gold(lake.silver, lake.gold)
    return gold.describe_gold(lake.gold)


def training_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each preprocessing stage of the three models' inputs."""
    shop = ShopDataset(spark, data_dir)
    features = customer_360(shop.orders, shop.items)
    weekly_df = split_weekly_sales(shop.orders, shop.items)
    return gold.model_input_counts(build_interaction_matrix(shop), features, weekly_df)


def full_refresh_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data stages of a full refresh, resume it in a second call, and list the tables that each call wrote."""
    exports = ExportReader(spark, data_dir)
    lake = create_raw_lakehouse(
        spark, data_dir, *[table.source for table in CORE_TABLES]
    )
    RunLog.of(lake).add(exports.read("model_runs"))
    lake.operations.table(REGISTRY_TABLE).overwrite(exports.read("model_registry"))
    FullRefresh(lake, "initial").run(DATA_STAGES)
    return FullRefresh(lake, "initial").run()


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh tables and models, then show the table previews, both weekly charts and the model metrics."""
    lake = Lakehouse.scratch(spark)
    build_silver(ExportReader(spark, data_dir), lake.silver)
    gold.build_gold(lake.silver, lake.gold)
    FullRefresh(lake, "initial").run(MODEL_STAGES)
    return show_previews(lake)


def order_updates_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: PartitionGranularity = DEFAULT_GRANULARITY
) -> DataFrame:
    """Initialize the orders table, merge the updates in two batches, and return the resulting table."""
    shop = ShopDataset(spark, data_dir)
    orders_table = updates.CurrentOrdersTable(Lakehouse.scratch(spark).silver, grain)
    orders_table.start(shop.orders)
    for batch in _split_update_batches(shop):
        with orders_table.change_by(batch) as change:
            orders_table.apply(change)
    return orders_table.read()


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history, apply the updates in two batches, and return every version with its validity interval."""
    shop = ShopDataset(spark, data_dir)
    history = OrderHistory(Lakehouse.scratch(spark).silver)
    history.start(shop.orders)
    for batch in _split_update_batches(shop):
        history.apply(batch)
    return history.read()


def customer_360_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the customer features table, refresh it incrementally from the order updates, and return it."""
    shop = ShopDataset(spark, data_dir)
    orders = _orders_before_updates(shop)
    features_table = updates.CustomerFeaturesTable(Lakehouse.scratch(spark).gold)
    features_table.start(orders, shop.items)
    with updates.order_change(orders, shop.order_updates) as change:
        features_table.apply(change, shop.items)
    return features_table.read()


def weekly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly revenue, restate it from the order updates, and compare each week before and after."""
    shop = ShopDataset(spark, data_dir)
    orders = _orders_before_updates(shop)
    table = Lakehouse.scratch(spark).gold.table(updates.WEEKS_TABLE)
    before_df = materialize(calendar_week_sales(orders, shop.items))
    table.overwrite(before_df)
    with updates.order_change(orders, shop.order_updates) as change:
        updates.restate_weeks(table, change, shop.items)
    return updates.compare_weeks(before_df, table.read())
