"""Customer lifetime value, cohort retention and repurchase metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    first,
    lit,
    months_between,
    row_number,
)

from shoplore.functions.dates import month_start, utc_date
from shoplore.operators.series import series_window
from shoplore.plans.customers.features import customer_totals, person_totals
from shoplore.plans.orders import latest_purchase, order_totals, with_person
from shoplore.plans.sales.totals import filter_dated_orders
from shoplore.rules import SALES_CUTOFF


def lifetime_value(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each person's order count, spend excluding freight, average order value, and first and last purchase."""
    return lifetime_value_from_totals(person_totals(orders, items, customers))


def lifetime_value_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the `lifetime_value` columns from each person's `orders`, `sales`, and first and last purchase."""
    return totals.selectExpr(
        "customer_unique_id",
        "orders AS order_count",
        "sales AS lifetime_value",
        "sales / orders AS avg_order_value",
        "first_purchase",
        "last_purchase",
    )


def _monthly_purchases(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate purchases by person and month, with the person's first purchase month as `cohort_month`."""
    return (
        with_person(
            order_totals(orders, items).filter("purchased_at IS NOT NULL"), customers
        )
        .groupBy("customer_unique_id", month_start("purchased_at").alias("month_start"))
        .agg(expr("count(*) AS orders"), expr("zeroifnull(sum(sales)) AS sales"))
        .withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy("customer_unique_id")),
        )
    )


def monthly_value(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return monthly orders, buyers, sales, average order value, and average lifetime value to date."""
    cumulative_window = series_window("month_start")
    return (
        _monthly_purchases(orders, items, customers)
        .groupBy("month_start")
        .agg(
            expr("sum(orders) AS order_count"),
            expr("count(*) AS buyers"),
            expr("count_if(month_start = cohort_month) AS new_buyers"),
            expr("sum(sales) AS total_sales"),
        )
        .withColumns(
            {
                "avg_order_value": expr("total_sales / order_count"),
                "buyers_to_date": F.sum("new_buyers").over(cumulative_window),
                "avg_lifetime_value": F.sum("total_sales").over(cumulative_window)
                / F.sum("new_buyers").over(cumulative_window),
            }
        )
    )


def cohort_metrics(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return active buyers, retention and sales by cohort month and months since first purchase."""
    months_since = (
        months_between("month_start", "cohort_month").cast("int").alias("months_since")
    )
    return (
        _monthly_purchases(orders, items, customers)
        .groupBy("cohort_month", months_since)
        .agg(expr("count(*) AS active_buyers"), expr("sum(sales) AS total_sales"))
        .withColumn(
            "cohort_size",
            first("active_buyers").over(
                series_window("months_since", ["cohort_month"])
            ),
        )
        .withColumn("retention", expr("active_buyers / cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_buyers",
            "retention",
            "total_sales",
        )
    )


def one_time_buyers(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the share of buyers with a single order, by customer id (which overstates it) and by person."""

    def compute_share(identity_level: str, buyers: DataFrame) -> DataFrame:
        return buyers.selectExpr(
            f"'{identity_level}' AS identity_level",
            "count(*) AS buyers",
            "count_if(orders = 1) AS one_time_buyers",
            "try_divide(count_if(orders = 1), count(*)) AS one_time_share",
        )

    by_customer = compute_share(
        "customer", customer_totals(orders, items).filter("customer_id IS NOT NULL")
    )
    return by_customer.unionByName(
        compute_share("person", person_totals(orders, items, customers))
    )


def repurchase_rates(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    *,
    cutoff: date = SALES_CUTOFF,
    waits: Sequence[int] = (30, 60, 90, 180, 365),
) -> DataFrame:
    """Return the share of persons who repurchase on a later day, per window in `waits` (days since first purchase).

    The point where the rate plateaus suggests a churn threshold. Only purchases before `cutoff` are used, since later
    data is incomplete. A person counts only toward windows that have elapsed by the latest of those purchases;
    otherwise recent, right-censored buyers would appear to have churned.
    """
    orders = filter_dated_orders(orders, cutoff)
    return (
        with_person(order_totals(orders, items), customers)
        .select("customer_unique_id", utc_date("purchased_at").alias("day"))
        .distinct()
        .withColumn(
            "turn", row_number().over(series_window("day", ["customer_unique_id"]))
        )
        .filter("turn <= 2")
        .groupBy("customer_unique_id")
        .agg(expr("min(day) AS first_day"), expr("datediff(max(day), min(day)) AS gap"))
        .withColumn("wait_days", explode(lit(list(waits))))
        .filter(
            datediff(utc_date(latest_purchase(orders)), "first_day") >= col("wait_days")
        )
        .groupBy("wait_days")
        .agg(
            expr("count(*) AS buyers"),
            expr("count_if(gap BETWEEN 1 AND wait_days) AS returned"),
        )
        .withColumn("return_share", expr("returned / buyers"))
    )
