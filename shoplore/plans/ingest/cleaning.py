"""Parse and clean raw string records for the silver layer.

Empty and unparseable values become null. Duplicate rows are retained, other strings are not normalized, and columns
without a parsing rule pass through. All functions support both batch and streaming DataFrames.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shoplore.functions.parsing import (
    parse_amount,
    parse_integer,
    parse_text,
    parse_time,
)
from shoplore.rules import MISSING_PRODUCT_PLACEHOLDER, PRODUCT_FREE_EVENTS
from shoplore.sources.schemas import ORDER_TIMESTAMP_COLUMNS

ParsingRules = Mapping[str, Callable[[str], Column]]

ORDER_RULES: ParsingRules = dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, parse_time)
AMOUNT_RULES: ParsingRules = {"price": parse_amount, "freight_value": parse_amount}
EVENT_RULES: ParsingRules = {"event_timestamp": parse_time}


def _parse_columns(raw: DataFrame, rules: ParsingRules) -> DataFrame:
    return raw.withColumns(
        {
            name: rules.get(name, parse_text)(name)
            for name, dtype in raw.dtypes
            if dtype == "string"
        }
    )


def has_product_id() -> Column:
    """Check whether a silver row's `product_id` is neither null nor the missing-product placeholder."""
    return col("product_id").isNotNull() & (
        col("product_id") != MISSING_PRODUCT_PLACEHOLDER
    )


def is_valid_event(product_free: Collection[str] = PRODUCT_FREE_EVENTS) -> Column:
    """Check whether a parsed event has a product ID or a type that does not require one. Never evaluates to null."""
    return has_product_id() | col("event_type").isin(*product_free).eqNullSafe(True)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse the five timestamp columns of orders or order updates."""
    return _parse_columns(raw, ORDER_RULES)


def clean_items(raw: DataFrame) -> DataFrame:
    """Parse order line numbers as integers and amounts as 32-bit values. Zero and negative amounts are retained."""
    return _parse_columns(raw, {"order_item_id": parse_integer, **AMOUNT_RULES})


def clean_customers(raw: DataFrame) -> DataFrame:
    """Clean customers, keeping all columns as strings to preserve leading zeros in postal codes."""
    return _parse_columns(raw, {})


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean products, parsing the weight in grams as an integer."""
    return _parse_columns(raw, {"product_weight_g": parse_integer})


def parse_events(raw: DataFrame) -> DataFrame:
    """Parse clickstream event timestamps without filtering any rows."""
    return _parse_columns(raw, EVENT_RULES)


def clean_events(
    raw: DataFrame, *, product_free: Collection[str] = PRODUCT_FREE_EVENTS
) -> DataFrame:
    """Parse events and drop those missing a required product ID. Null timestamps and person IDs are allowed."""
    return parse_events(raw).filter(is_valid_event(product_free))


def rejected_events(
    raw: DataFrame, *, product_free: Collection[str] = PRODUCT_FREE_EVENTS
) -> DataFrame:
    """Return exactly the events that `clean_events` drops, with a rejection `reason`."""
    reason = when(col("product_id").isNull(), "missing_product").otherwise(
        "nan_product"
    )
    return (
        parse_events(raw)
        .filter(~is_valid_event(product_free))
        .withColumn("reason", reason)
    )
