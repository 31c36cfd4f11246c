"""Sales cube of revenue, orders and buyers by week, state and category, with all subtotals for dashboard filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, grouping

from shoplore.functions.dates import week_start
from shoplore.plans.orders import deduplicate_orders

CUBE_TABLE = "dashboard_sales_cube"

_CELL_KEYS = (
    "by_week",
    "by_state",
    "by_category",
    "week_start",
    "customer_state",
    "category",
)


def sales_cube(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate over all grouping sets of the three dimensions, with one row per value combination that has line items.

    Line items with an unknown week, state or category are kept under null; the `by_` flags distinguish these rows from
    subtotals. Order and buyer counts are distinct per cell, so they are not additive. Aggregating by order and then by
    buyer gives both counts without a `DISTINCT` and reduces hot-key skew before each shuffle.
    """
    lines = items.join(
        products.selectExpr("product_id", "product_category_name AS category"),
        "product_id",
        "left",
    )
    order_totals = lines.groupingSets(
        [["order_id", "category"], ["order_id"]], "order_id", "category"
    ).agg(
        _is_grouped_by("category", "by_category"),
        count("*").alias("lines"),
        F.sum("price").alias("sales"),
    )
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    enriched_orders = deduplicate_orders(orders).join(buyers, "customer_id", "left")
    order_sales = order_totals.join(
        enriched_orders.withColumn("week_start", week_start("purchased_at")), "order_id"
    )

    fixed_cols = ["customer_unique_id", "by_category", "category"]
    cube_cols = ["week_start", "customer_state"]
    grouping_sets = [
        fixed_cols + subset for subset in (cube_cols, cube_cols[:1], cube_cols[1:], [])
    ]
    buyer_totals = order_sales.groupingSets(grouping_sets, *fixed_cols, *cube_cols).agg(
        _is_grouped_by("week_start", "by_week"),
        _is_grouped_by("customer_state", "by_state"),
        expr("sum(lines * copies) AS lines"),
        expr("count(*) AS orders"),
        expr("sum(sales * copies) AS sales"),
    )
    cells = buyer_totals.groupBy(*_CELL_KEYS).agg(
        expr("sum(lines) AS line_count"),
        expr("sum(orders) AS order_count"),
        expr("count(customer_unique_id) AS buyers"),
        expr("zeroifnull(sum(sales)) AS total_sales"),
    )
    return cells.withColumn("avg_order_value", expr("total_sales / order_count"))


def _is_grouped_by(dimension: str, flag_name: str) -> Column:
    return (grouping(dimension) == 0).alias(flag_name)
