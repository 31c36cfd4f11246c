"""The dashboard job, which publishes the gold tables for the revenue and retention dashboards."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from shoplore.plans.customers import retention, value
from shoplore.plans.customers.features import CUSTOMER_360_TABLE
from shoplore.plans.ingest.silver import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from shoplore.plans.sales import cube, forecasts, totals
from shoplore.rules import HOLDOUT_START, SALES_CUTOFF
from shoplore.runtime import run_concurrently
from shoplore.sources.tables import Database


def publish_dashboards(
    silver: Database,
    gold: Database,
    *,
    cutoff: date = SALES_CUTOFF,
    holdout_start: date = HOLDOUT_START
) -> list[str]:
    """Rebuild the dashboard tables from the stored silver tables and customer features, and return their names.

    The sales cube is included only if the silver products table exists, and the actual vs. forecast revenue chart
    only if the forecasts table exists.
    """
    orders, items, customers = (
        silver.read(table.name) for table in (ORDERS, ORDER_ITEMS, CUSTOMERS)
    )
    features = gold.read(CUSTOMER_360_TABLE)
    builders: dict[str, Callable[[], DataFrame]] = {
        "weekly_revenue_trend": lambda: totals.weekly_trend(
            orders, items, cutoff=cutoff
        ),
        "monthly_value_tracking": lambda: value.monthly_value(orders, items, customers),
        "customer_lifetime_value": lambda: value.lifetime_value(
            orders, items, customers
        ),
        "churn_risk_distribution": lambda: retention.risk_distribution(features),
        "whale_detector": lambda: retention.find_at_risk_whales(features),
        "vip_call_list": lambda: retention.build_call_list(features, customers),
    }
    if silver.table(PRODUCTS.name).exists():
        builders[cube.CUBE_TABLE] = lambda: cube.sales_cube(
            orders, items, customers, silver.read(PRODUCTS.name)
        )
    if gold.table(forecasts.FORECASTS_TABLE).exists():
        actuals = totals.weekly_sales(orders, items, cutoff=cutoff)
        predictions = gold.read(forecasts.FORECASTS_TABLE)
        chart_df = forecasts.actual_vs_forecast(
            actuals, predictions, holdout_start=holdout_start
        )
        builders["revenue_actual_vs_forecast"] = lambda: chart_df
    run_concurrently(
        gold.spark, lambda name: gold.table(name).overwrite(builders[name]()), builders
    )
    return list(builders)
