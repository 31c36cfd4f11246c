"""Joins between orders, order lines and customers, shared by most analyses.

Orders count as sales regardless of status, and duplicate rows in an export each count. Order rows with the same ID
are assumed to be exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    repeat,
    zeroifnull,
)

PURCHASE_TIME = "order_purchase_timestamp"

_GUEST_ID_PREFIX = "guest"


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per non-null `order_id` with `customer_id`, `purchased_at` and its source row count, `copies`."""
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            expr("max(customer_id) AS customer_id"),
            expr(f"max({PURCHASE_TIME}) AS purchased_at"),
            expr("count(*) AS copies"),
        )
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute per-order totals over the inner join of orders and order lines.

    Both sides are pre-aggregated by order, so the join needs no additional shuffle. Duplicate orders scale the totals
    by `copies` instead of fanning out the join, and downstream order counts do not need `DISTINCT`.
    """
    line_totals = items.groupBy("order_id").agg(
        expr("count(*) AS lines"),
        expr("count(price) AS priced_lines"),
        expr("count(product_id) AS product_lines"),
        expr("sum(price) AS sales"),
        expr("sum(freight_value) AS freight"),
    )
    total_exprs = [
        f"{measure} * copies AS {measure}" for measure in line_totals.columns[1:]
    ]
    joined = deduplicate_orders(orders).join(line_totals, "order_id")
    return joined.selectExpr("order_id", "customer_id", "purchased_at", *total_exprs)


def with_person(df: DataFrame, customers: DataFrame) -> DataFrame:
    """The `rows` whose `customer_id` belongs to a known person, with that `customer_unique_id`."""
    persons = customers.select("customer_id", "customer_unique_id").filter(
        "customer_unique_id IS NOT NULL"
    )
    return df.join(persons, "customer_id")


def purchased_lines(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return order lines that match a customer, with the order's nullable person ID, purchase time and `copies`.

    Orders are deduplicated and counted before joining. Each join has a unique key on one side and its own shuffles
    on both, which lets adaptive query execution split partitions skewed by a hot customer or order.
    """
    customer_orders = deduplicate_orders(orders).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    return items.select("order_id", "product_id").join(
        customer_orders.drop("customer_id"), "order_id"
    )


def bought_products(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the distinct non-null person-product pairs with at least one purchase."""
    lines = purchased_lines(orders, items, customers).filter(
        "customer_unique_id IS NOT NULL AND product_id IS NOT NULL"
    )
    return lines.select("customer_unique_id", "product_id").distinct()


def latest_purchase(orders: DataFrame) -> Column:
    """Return the latest purchase timestamp across all orders, with or without lines, as a scalar subquery."""
    return orders.agg(F.max(PURCHASE_TIME)).scalar()


def resolve_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order with a non-null `person_id`: the `customer_unique_id` or a per-order fallback ID.

    The fallback ID concatenates "guest", dashes and the order ID. To avoid collisions, it uses one more dash than
    any existing ID has after that prefix.
    """
    person_id = col("customer_unique_id")
    max_dash_count = customers.agg(
        F.max(length(regexp_extract(person_id, f"^{_GUEST_ID_PREFIX}(-+)", 1)))
    ).scalar()
    fallback_id = concat(
        lit(_GUEST_ID_PREFIX),
        repeat(lit("-"), zeroifnull(max_dash_count) + 1),
        "order_id",
    )
    return (
        deduplicate_orders(orders)
        .drop("copies")
        .join(customers.select("customer_id", person_id), "customer_id", "left")
        .withColumns(
            {
                "used_fallback": person_id.isNull(),
                "person_id": coalesce(person_id, fallback_id),
            }
        )
    )
