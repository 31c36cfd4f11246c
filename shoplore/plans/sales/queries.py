"""Sales queries over a directory of exports. Queries that write data use a new scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from shoplore.operators.sampling import exact_sample
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.ingest.silver import ORDER_ITEMS, ORDERS, build_silver
from shoplore.plans.orders import PURCHASE_TIME
from shoplore.plans.sales import (
    completeness,
    cube,
    deliveries,
    forecasts,
    outlook,
    totals,
)
from shoplore.plans.tracking.runs import RunLog
from shoplore.rules import SALES_CUTOFF
from shoplore.sources.lakehouse import Lakehouse


def _build_forecast_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse, build the silver orders and items tables, and run the forecasting job."""
    lake = Lakehouse.scratch(spark)
    build_silver(ShopDataset(spark, data_dir), lake.silver, [ORDERS, ORDER_ITEMS])
    forecasts.refresh_forecasts(lake.silver, lake.gold, RunLog.of(lake))
    return lake


def order_sample(
    spark: SparkSession, data_dir: str, *, size: int = 10_000
) -> DataFrame:
    """Return a deterministic uniform sample of exactly `size` orders, or all orders if there are fewer."""
    orders = ShopDataset(spark, data_dir).orders.select(
        "order_id", "customer_id", "order_status", PURCHASE_TIME
    )
    return exact_sample(orders, "order_id", size)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and buyers per day, including the incomplete tail of the export."""
    shop = ShopDataset(spark, data_dir)
    return totals.daily_sales(shop.orders, shop.items)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasting model's input: weekly revenue before the cutoff, sorted by calendar year and week."""
    shop = ShopDataset(spark, data_dir)
    return totals.weekly_sales(shop.orders, shop.items).orderBy("year", "week_of_year")


def weekly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled revenue per ISO week, with week-over-week growth and a four-week moving average."""
    shop = ShopDataset(spark, data_dir)
    return totals.weekly_trend(shop.orders, shop.items)


def complete_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and average order value through the last complete month."""
    shop = ShopDataset(spark, data_dir)
    return totals.sales_by_complete_month(shop.orders, shop.items)


def category_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled units and revenue per product category and week, for inventory planning."""
    shop = ShopDataset(spark, data_dir)
    return totals.weekly_category_sales(shop.orders, shop.items, shop.products)


def dashboard_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold cube of revenue, orders and buyers by week, state and category, with all subtotals."""
    shop = ShopDataset(spark, data_dir)
    cells = cube.sales_cube(shop.orders, shop.items, shop.customers, shop.products)
    return Lakehouse.scratch(spark).gold.table(cube.CUBE_TABLE).overwrite(cells)


def sales_tail_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of the export's incomplete tail, the resulting forecast cutoff and supporting statistics."""
    return completeness.detect_incomplete_tail(daily_sales(spark, data_dir))


def sales_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and four-week sales volatility, for choosing a forecast granularity."""
    return totals.volatility(daily_sales(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days from purchase to approval, shipment and delivery, and late deliveries, by month and state."""
    shop = ShopDataset(spark, data_dir)
    return deliveries.delivery_times(shop.orders, shop.customers)


def weekly_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly features available four weeks in advance, split into training, test and future weeks."""
    shop = ShopDataset(spark, data_dir)
    return outlook.revenue_features(
        totals.calendar_week_sales(shop.orders, shop.items, cutoff=SALES_CUTOFF)
    )


def demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting job and return its gold table of predictions for the holdout weeks."""
    return _build_forecast_lakehouse(spark, data_dir).gold.read(
        forecasts.FORECASTS_TABLE
    )


def revenue_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting job and compare actual weekly revenue with the stored forecasts."""
    lake = _build_forecast_lakehouse(spark, data_dir)
    weeks = totals.weekly_sales(
        lake.silver.read(ORDERS.name), lake.silver.read(ORDER_ITEMS.name)
    )
    return forecasts.actual_vs_forecast(
        weeks, lake.gold.read(forecasts.FORECASTS_TABLE)
    )


def forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout R-squared and RMSE for the weekly model and a constant-price baseline."""
    shop = ShopDataset(spark, data_dir)
    return forecasts.evaluate_weekly_model(
        forecasts.split_weekly_sales(shop.orders, shop.items)
    )


def forecast_four_weeks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly revenue at a four-week horizon, including the four weeks after the cutoff."""
    lake = Lakehouse.scratch(spark)
    return outlook.forecast_revenue(
        weekly_lag_features(spark, data_dir), lake.gold, RunLog.of(lake)
    )


def category_demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per category at a four-week horizon, for setting stock levels."""
    lake = Lakehouse.scratch(spark)
    features = outlook.category_features(category_weekly_demand(spark, data_dir))
    return outlook.forecast_categories(features, lake.gold, RunLog.of(lake))


def category_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock each category needs for the next four weeks: forecast demand plus safety stock."""
    return outlook.stock_levels(category_demand_forecasts(spark, data_dir))
