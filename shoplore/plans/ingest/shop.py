"""Unified access to a shop's silver data from either raw exports or a lakehouse."""

from functools import cached_property

from pyspark.sql import DataFrame

from shoplore.plans.ingest import cleaning, silver
from shoplore.sources.exports import ExportReader
from shoplore.sources.lakehouse import Lakehouse
from shoplore.sources.schemas import SOURCE_COLUMNS, SOURCE_EXPORTS


class ShopDataset(ExportReader):
    """Reader for an export directory that cleans each source on read.

    If the directory is a lakehouse root, its silver tables are read instead. This avoids reparsing and lets filters
    prune files, so it is recommended when running multiple analyses on a large dataset.
    """

    @cached_property
    def orders(self) -> DataFrame:
        """Cleaned orders, including any duplicates in the export."""
        return self._silver(silver.ORDERS)

    @cached_property
    def order_updates(self) -> DataFrame:
        """Post-update snapshots of changed orders, with `update_id` and `exported_at`."""
        return cleaning.clean_orders(self.read("raw_order_updates"))

    @cached_property
    def items(self) -> DataFrame:
        """Order lines, one per unit purchased."""
        return self._silver(silver.ORDER_ITEMS)

    @cached_property
    def customers(self) -> DataFrame:
        """The person (`customer_unique_id`) behind each order-side `customer_id`."""
        return self._silver(silver.CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        """The product catalog."""
        return self._silver(silver.PRODUCTS)

    @cached_property
    def events(self) -> DataFrame:
        """Valid clickstream events."""
        return self._silver(silver.CLICKSTREAM)

    @cached_property
    def _lake(self) -> Lakehouse | None:
        return Lakehouse.found_at(self.spark, self.folder)

    def _silver(self, table: silver.SilverTableSpec) -> DataFrame:
        if self._lake is not None:
            return self._lake.silver.read(table.name).select(
                *SOURCE_COLUMNS[table.source]
            )
        return table.clean(self.read(SOURCE_EXPORTS[table.source]))
