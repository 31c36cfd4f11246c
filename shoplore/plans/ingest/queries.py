"""Ingestion queries over an export directory. Queries that persist data write to a new scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from shoplore.plans.ingest import cleaning, drops, integrity, profiling, silver
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.sources.exports import ExportReader
from shoplore.sources.lakehouse import Lakehouse
from shoplore.sources.schemas import SOURCE_COLUMNS


def create_raw_lakehouse(
    spark: SparkSession, data_dir: str, *sources: str
) -> Lakehouse:
    """Create a scratch lakehouse and land the given sources in its raw zone."""
    lake = Lakehouse.scratch(spark)
    lake.raw.land(ExportReader(spark, data_dir).sources(*sources))
    return lake


def _build_silver_table(
    spark: SparkSession, data_dir: str, table: silver.SilverTableSpec
) -> DataFrame:
    lake = create_raw_lakehouse(spark, data_dir, table.source)
    (silver_df,) = silver.build_silver(lake.raw, lake.silver, [table])
    return silver_df


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the five sources as CSV, then read them back and profile each column to check for data loss."""
    lake = create_raw_lakehouse(spark, data_dir, *SOURCE_COLUMNS)
    return profiling.profile_text_columns(lake.raw.sources(*SOURCE_COLUMNS))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four core silver tables and return row and null counts per partition."""
    lake = create_raw_lakehouse(
        spark, data_dir, *[table.source for table in silver.CORE_TABLES]
    )
    silver.build_silver(lake.raw, lake.silver)
    return silver.describe_silver(lake.silver)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver orders table, partitioned by status, with mixed-format timestamps parsed."""
    return _build_silver_table(spark, data_dir, silver.ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver order items table, with numeric amounts."""
    return _build_silver_table(spark, data_dir, silver.ORDER_ITEMS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver customers table, which maps `customer_id` to `customer_unique_id`."""
    return _build_silver_table(spark, data_dir, silver.CUSTOMERS)


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver clickstream, partitioned by type, excluding events missing a required product ID."""
    return _build_silver_table(spark, data_dir, silver.CLICKSTREAM)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver products table, preserving quotes and line breaks in descriptions."""
    return _build_silver_table(spark, data_dir, silver.PRODUCTS)


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from all its values and report value counts per type."""
    return profiling.infer_types(ExportReader(spark, data_dir).sources(*SOURCE_COLUMNS))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw timestamps and amounts that cleaning silently converts to null."""
    return profiling.find_cast_failures(
        ExportReader(spark, data_dir).sources("orders", "items", "clickstream")
    )


def clickstream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of rejected events and their reasons, for debugging tracking issues."""
    rejected = cleaning.rejected_events(
        ExportReader(spark, data_dir).read("raw_clickstream")
    )
    return (
        Lakehouse.scratch(spark)
        .silver.table("clickstream_rejects")
        .overwrite(rejected, replace_schema=True)
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with duplicate keys or referential integrity violations."""
    shop = ShopDataset(spark, data_dir)
    return integrity.check_key_integrity(
        shop.orders, shop.items, shop.customers, shop.events, shop.products
    )


def clickstream_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clickstream file drops and return each line with its validation outcome."""
    database = Lakehouse.scratch(spark).silver
    drops.load_drops(ExportReader(spark, data_dir).read("clickstream_drops"), database)
    return drops.read_loaded_lines(database)
