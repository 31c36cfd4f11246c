"""Schemas for all input datasets."""

from collections.abc import Iterable

from shoplore.functions.parsing import quoted

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS)
ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "price", "freight_value")
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_weight_g",
    "product_description",
)
EVENT_COLUMNS = (
    "event_id",
    "session_id",
    "customer_unique_id",
    "event_type",
    "product_id",
    "event_timestamp",
    "device",
    "location_state",
)

# Columns of the shop's five sources. All fields arrive as strings.
SOURCE_COLUMNS = {
    "orders": ORDER_COLUMNS,
    "items": ITEM_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "clickstream": EVENT_COLUMNS,
    "products": PRODUCT_COLUMNS,
}

# The Parquet export name for each source.
SOURCE_EXPORTS = {
    "orders": "raw_orders",
    "items": "raw_order_items",
    "customers": "raw_customers",
    "clickstream": "raw_clickstream",
    "products": "raw_products",
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the expected schema of a source or table."""


def string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema in which all `columns` are strings."""
    return ", ".join(f"{quoted(name)} string" for name in columns)


PERSON_FACTORS_SCHEMA = (
    "user_int bigint, customer_unique_id string, features array<float>"
)
PRODUCT_FACTORS_SCHEMA = "item_int bigint, product_id string, features array<float>"
RUNS_SCHEMA = (
    "run_id string, experiment string, run_name string, run_status string, start_time timestamp, end_time timestamp, "
    "run_params array<struct<param_name string, param_value string>>, "
    "run_metrics array<struct<metric_name string, metric_value double>>"
)
REGISTRY_SCHEMA = "model_name string, model_version bigint, run_id string, model_uri string, registered_at timestamp"

EXPORT_SCHEMAS = {
    **{
        SOURCE_EXPORTS[source]: string_schema(columns)
        for source, columns in SOURCE_COLUMNS.items()
    },
    "raw_order_updates": f"update_id bigint, exported_at timestamp, {string_schema(ORDER_COLUMNS)}",
    "clickstream_drops": "file_name string, landed_at timestamp, csv_text string",
    "served_user_factors": PERSON_FACTORS_SCHEMA,
    "served_item_factors": PRODUCT_FACTORS_SCHEMA,
    "score_requests": "request_id bigint, received_at timestamp, request_body string",
    "model_runs": RUNS_SCHEMA,
    "model_registry": REGISTRY_SCHEMA,
}
