"""Daily, weekly and monthly sales aggregates. Orders without a valid purchase timestamp are excluded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lit,
    try_divide,
)

from shoplore.functions.dates import (
    DAY,
    WEEK,
    midnight,
    monday_of,
    month_start,
    utc_date,
    week_start,
)
from shoplore.operators.series import series_window, fill_gaps
from shoplore.plans.orders import PURCHASE_TIME, latest_purchase, order_totals
from shoplore.rules import SALES_CUTOFF

UNKNOWN_CATEGORY = "unknown"


def filter_dated_orders(orders: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Keep orders with a non-null purchase timestamp, strictly before `cutoff` if one is given."""
    purchased_at = col(PURCHASE_TIME)
    return orders.filter(
        purchased_at.isNotNull() if cutoff is None else purchased_at < midnight(cutoff)
    )


def last_week_start(cutoff: date) -> date:
    """Return the Monday of the week containing the day before `cutoff`."""
    return monday_of(cutoff - DAY)


def daily_sales(
    orders: DataFrame, items: DataFrame, *, cutoff: date | None = None
) -> DataFrame:
    """Aggregate line items, orders, customers, sales and freight for each day with a sale."""
    return (
        order_totals(filter_dated_orders(orders, cutoff), items)
        .groupBy(utc_date("purchased_at").alias("sale_date"))
        .agg(
            expr("sum(lines) AS line_count"),
            expr("count(*) AS order_count"),
            expr("count(DISTINCT customer_id) AS customer_count"),
            expr("sum(sales) AS total_sales"),
            expr("sum(freight) AS total_freight"),
        )
    )


def aggregate_by_year_and_week(
    sales: DataFrame, *, iso_year: bool = False
) -> DataFrame:
    """Aggregate rows of `sale_date`, `line_count` and `total_sales` into the `weekly_sales` schema."""
    year = expr(
        f"extract({'YEAROFWEEK' if iso_year else 'YEAR'} FROM sale_date) AS year"
    )
    return sales.groupBy(year, expr("weekofyear(sale_date) AS week_of_year")).agg(
        expr("sum(total_sales) AS total_sales"),
        expr("sum(line_count) AS total_orders"),
        expr("min(sale_date) AS week_start_date"),
    )


def weekly_sales(
    orders: DataFrame,
    items: DataFrame,
    *,
    cutoff: date = SALES_CUTOFF,
    iso_year: bool = False,
) -> DataFrame:
    """Aggregate sales by year and ISO week number as input to the weekly forecast.

    `total_orders` counts line items, and `week_start_date` is the first day with a sale. The calendar year is used by
    default, so days around New Year can be grouped with a week at the opposite end of that year. Set `iso_year` to
    keep ISO weeks intact.
    """
    sales = order_totals(filter_dated_orders(orders, cutoff), items).select(
        utc_date("purchased_at").alias("sale_date"),
        expr("lines AS line_count"),
        expr("sales AS total_sales"),
    )
    return aggregate_by_year_and_week(sales, iso_year=iso_year)


def calendar_week_sales(
    orders: DataFrame, items: DataFrame, *, cutoff: date | None = None
) -> DataFrame:
    """Aggregate orders, line items and sales for each Monday-to-Sunday week with a sale."""
    return (
        order_totals(filter_dated_orders(orders, cutoff), items)
        .groupBy(week_start("purchased_at").alias("week_start"))
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(lines) AS line_count"),
            expr("zeroifnull(sum(sales)) AS total_sales"),
        )
    )


def weekly_trend(
    orders: DataFrame, items: DataFrame, *, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Return gap-filled weekly sales up to `cutoff`, with a week-over-week ratio and a four-week moving average."""
    weeks = calendar_week_sales(orders, items, cutoff=cutoff).drop("line_count")
    week_window = series_window("week_start")
    return fill_gaps(weeks, "week_start", WEEK, through=last_week_start(cutoff)).select(
        "week_start",
        expr("extract(YEAROFWEEK FROM week_start) AS iso_year"),
        expr("weekofyear(week_start) AS iso_week"),
        "order_count",
        "total_sales",
        try_divide("total_sales", lag("total_sales").over(week_window)).alias(
            "sales_ratio"
        ),
        avg("total_sales").over(week_window.rowsBetween(-3, 0)).alias("avg_4_weeks"),
    )


def volatility(
    daily: DataFrame,
    *,
    cutoff: date = SALES_CUTOFF,
    lookback_days: int = 364,
    spans: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Measure period-over-period sales volatility for each period length in `spans`, given in days.

    `relative_change` is the mean absolute change divided by mean sales, i.e. the relative error of a naive forecast.
    It indicates the granularity at which the series can be forecast. Only complete periods are used, aligned to end at
    the cutoff. The series starts at the first sale within `lookback_days`, so an early outlier date cannot add years
    of empty periods.
    """
    in_lookback = col("sale_date").between(cutoff - lookback_days * DAY, cutoff - DAY)
    recent_sales = daily.select("sale_date", "total_sales").filter(in_lookback)
    period_offset = floor(datediff(lit(cutoff - DAY), "sale_date") / col("span_days"))
    return (
        fill_gaps(recent_sales, "sale_date", DAY, through=cutoff - DAY)
        .withColumn("span_days", explode(lit(list(spans))))
        .groupBy("span_days", (-period_offset).alias("period"))
        .agg(expr("count(*) AS days"), expr("sum(total_sales) AS sales"))
        .filter("days = span_days")
        .withColumn(
            "move",
            col("sales") - lag("sales").over(series_window("period", ["span_days"])),
        )
        .groupBy("span_days")
        .agg(
            expr("count(*) AS periods"),
            expr("avg(sales) AS mean_sales"),
            expr("try_divide(avg(abs(move)), avg(sales)) AS relative_change"),
        )
    )


def sales_by_complete_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly sales and average order value, excluding the partial month of the latest purchase."""
    return (
        order_totals(orders, items)
        .groupBy(month_start("purchased_at").alias("month_start"))
        .agg(
            expr("count(*) AS order_count"),
            expr("sum(lines) AS line_count"),
            expr("sum(sales) AS total_sales"),
        )
        .filter(col("month_start") < month_start(latest_purchase(orders)))
        .withColumn("avg_order_value", expr("total_sales / order_count"))
    )


def weekly_category_sales(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    *,
    cutoff: date = SALES_CUTOFF,
) -> DataFrame:
    """Aggregate units and sales per product category for every week from its first sale to the cutoff."""
    order_weeks = (
        filter_dated_orders(orders, cutoff)
        .groupBy("order_id", week_start(PURCHASE_TIME).alias("week_start"))
        .agg(expr("count(*) AS copies"))
    )
    weeks = (
        items.join(products, "product_id", "left")
        .select(
            "order_id",
            "price",
            coalesce("product_category_name", lit(UNKNOWN_CATEGORY)).alias("category"),
        )
        .join(order_weeks, "order_id")
        .groupBy("category", "week_start")
        .agg(
            expr("sum(copies) AS units"),
            expr("sum(double(price) * copies) AS total_sales"),
        )
    )
    return fill_gaps(
        weeks, "week_start", WEEK, through=last_week_start(cutoff), by=["category"]
    )
