"""Clean CSV sources from the raw zone and write them to silver tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from shoplore.plans.ingest import cleaning
from shoplore.runtime import run_concurrently
from shoplore.sources.exports import ExportReader
from shoplore.sources.raw_zone import RawZone
from shoplore.sources.tables import Database


@dataclass(frozen=True)
class SilverTableSpec:
    """Specification for building a silver table. Nulls in `watched_column` are an early indicator of a bad export."""

    name: str
    source: str
    clean: Callable[[DataFrame], DataFrame]
    watched_column: str
    partition_by: tuple[str, ...] = ()


ORDERS = SilverTableSpec(
    "orders",
    "orders",
    cleaning.clean_orders,
    "order_purchase_timestamp",
    ("order_status",),
)
ORDER_ITEMS = SilverTableSpec("order_items", "items", cleaning.clean_items, "price")
CUSTOMERS = SilverTableSpec(
    "customers", "customers", cleaning.clean_customers, "customer_unique_id"
)
CLICKSTREAM = SilverTableSpec(
    "clickstream",
    "clickstream",
    cleaning.clean_events,
    "event_timestamp",
    ("event_type",),
)
PRODUCTS = SilverTableSpec(
    "products", "products", cleaning.clean_products, "product_category_name"
)

# Input tables for features and models.
CORE_TABLES = (ORDERS, ORDER_ITEMS, CUSTOMERS, CLICKSTREAM)
ALL_TABLES = (*CORE_TABLES, PRODUCTS)


def build_silver(
    raw: RawZone | ExportReader,
    silver: Database,
    tables: Sequence[SilverTableSpec] = CORE_TABLES,
) -> list[DataFrame]:
    """Overwrite each silver table's data and schema with its cleaned source, and return the resulting DataFrames."""
    sources = raw.sources(*[table.source for table in tables])
    silver.create()

    def write_table(table: SilverTableSpec) -> DataFrame:
        cleaned = table.clean(sources[table.source])
        return silver.table(table.name, table.partition_by, raw_text=True).overwrite(
            cleaned, replace_schema=True
        )

    return run_concurrently(silver.spark, write_table, tables)


def describe_silver(
    silver: Database, tables: Sequence[SilverTableSpec] = CORE_TABLES
) -> DataFrame:
    """Count rows and `watched_column` nulls per table and partition."""
    null_flag_dfs = [
        silver.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.partition_by[0] if table.partition_by else 'NULL'}) AS partition_value",
            f"{table.watched_column} IS NULL AS is_null",
        )
        for table in tables
    ]
    return (
        reduce(DataFrame.unionByName, null_flag_dfs)
        .groupBy("table_name", "partition_value")
        .agg(count("*").alias("row_count"), count_if("is_null").alias("null_count"))
    )
