"""Recency, frequency and monetary (RFM) features per customer and per person."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, explode, expr, lit, when

from shoplore.functions.dates import utc_date
from shoplore.plans.orders import latest_purchase, order_totals, with_person
from shoplore.rules import CHURN_DAYS

CUSTOMER_360_TABLE = "customer_360"

SNAPSHOT_DATES = (
    date(2017, 7, 1),
    date(2017, 10, 1),
    date(2018, 1, 1),
    date(2018, 4, 1),
)

# `avg_basket_value` is the mean price per line item, not per order.
_SPENDING_EXPRS = (
    "orders AS frequency",
    "sales AS total_monetary",
    "try_divide(sales, priced_lines) AS avg_basket_value",
    "last_purchase AS last_purchase_date",
    "product_lines AS total_items_bought",
)


def _sum_aggregates() -> list[Column]:
    return [
        expr(f"sum({name}) AS {name}")
        for name in ("sales", "priced_lines", "product_lines")
    ]


def customer_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate order totals per customer with at least one line item. Null customer ids form a single group."""
    return (
        order_totals(orders, items)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS orders"),
            expr("min(purchased_at) AS first_purchase"),
            expr("max(purchased_at) AS last_purchase"),
            *_sum_aggregates(),
        )
    )


def person_totals(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate order totals and count `customer_ids` per known person with at least one line item."""
    return (
        with_person(customer_totals(orders, items), customers)
        .groupBy("customer_unique_id")
        .agg(
            expr("count(*) AS customer_ids"),
            expr("sum(orders) AS orders"),
            expr("min(first_purchase) AS first_purchase"),
            expr("max(last_purchase) AS last_purchase"),
            *_sum_aggregates(),
        )
    )


def customer_spending(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the `customer_360` features that depend only on the customer's own orders."""
    return customer_totals(orders, items).selectExpr("customer_id", *_SPENDING_EXPRS)


def with_recency(
    spending: DataFrame, orders: DataFrame, *, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add recency (calendar days from `last_purchase_date` to the shop's latest purchase) and the churn label.

    The label is 1 when recency exceeds `churn_days`. A null recency is not evidence of churn and is labelled 0.
    """
    recency = datediff(
        utc_date(latest_purchase(orders)), utc_date("last_purchase_date")
    )
    label = when(col("recency_days") > churn_days, 1).otherwise(0)
    return spending.withColumn("recency_days", recency).withColumn(
        "churn_risk_label", label
    )


def customer_360(
    orders: DataFrame, items: DataFrame, *, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build the feature table for the churn model and retention reports: one row per customer with a line item."""
    return with_recency(customer_spending(orders, items), orders, churn_days=churn_days)


def person_360(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    *,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build the `customer_360` features per person, consolidating repeat buyers with multiple customer ids."""
    spending = person_totals(orders, items, customers).selectExpr(
        "customer_unique_id", "customer_ids", *_SPENDING_EXPRS
    )
    return with_recency(spending, orders, churn_days=churn_days)


def build_snapshots(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    *,
    snapshot_dates: Sequence[date] = SNAPSHOT_DATES,
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Build point-in-time features and labels for each snapshot date and person with a prior purchase.

    To prevent leakage, features use only purchases before the date and labels only those in the horizon starting on it.
    """
    return (
        with_person(order_totals(orders, items), customers)
        .withColumn("snapshot_date", explode(lit(list(snapshot_dates))))
        .withColumn("days_after", datediff(utc_date("purchased_at"), "snapshot_date"))
        .filter(col("days_after") < horizon_days)
        .groupBy("snapshot_date", "customer_unique_id")
        .agg(
            expr("count_if(days_after < 0) AS frequency"),
            expr(
                "zeroifnull(sum(sales) FILTER (WHERE days_after < 0)) AS total_monetary"
            ),
            expr("min(-days_after) FILTER (WHERE days_after < 0) AS recency_days"),
            expr(
                "zeroifnull(sum(sales) FILTER (WHERE days_after >= 0)) AS future_spend"
            ),
            expr("int(max(days_after) < 0) AS churned"),
        )
        .filter("frequency > 0")
    )
