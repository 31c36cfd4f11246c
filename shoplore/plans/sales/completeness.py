"""Detect the incomplete tail of an order export.

Orders arrive late, so the last weeks of an export are undercounted. A model trained on those weeks would mistake the
missing data for a collapse in demand.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    max_by,
    struct,
    try_divide,
    when,
)

from shoplore.functions.dates import DAY
from shoplore.operators.series import series_window, fill_gaps

# This log-likelihood ratio corresponds to a drop of about three standard deviations.
_LOG_LIKELIHOOD_THRESHOLD = 4.5
# Log-likelihoods within this distance of the maximum form the standard 95% confidence interval.
_LOG_LIKELIHOOD_TOLERANCE = 1.92


def detect_incomplete_tail(
    daily: DataFrame, *, baseline_days: int = 28, rate_ratio: float = 0.5
) -> DataFrame:
    """Return one row with the date from which `daily_sales` is incomplete and the resulting forecast cutoff.

    A tail is detected when the order rate drops significantly and no later week reaches `rate_ratio` times the rate
    of the preceding `baseline_days`, which excludes temporary dips. `incomplete_from` is the maximum-likelihood change
    point from the baseline rate to the reduced rate (Page, 1954). At low volumes a slow weekend can be mistaken for
    the change point, so `surely_from` gives the latest date with a comparable likelihood. If there is no tail, both
    dates and the tail statistics are null. `forecast_cutoff` is the Monday of the first week known to be incomplete.
    """
    days = fill_gaps(
        daily.select("sale_date", "order_count", "total_sales"), "sale_date", DAY
    )
    tail_window = Window.orderBy(desc("sale_date"))
    candidates = _with_baseline_rate(days, baseline_days, rate_ratio).select(
        col("sale_date").alias("incomplete_from"),
        count("*").over(tail_window).alias("tail_days"),
        F.sum("order_count").over(tail_window).alias("tail_orders"),
        F.sum("total_sales").over(tail_window).alias("tail_sales"),
        "usual_daily_orders",
        avg("order_count").over(tail_window).alias("tail_daily_orders"),
    )
    # Log-likelihood ratio (LLR) of the reduced rate against the baseline, from each date to the end of the series.
    missing_orders = (1 - rate_ratio) * col("usual_daily_orders") * col("tail_days")
    llr = missing_orders + math.log(rate_ratio) * col("tail_orders")
    return (
        candidates.withColumn(
            "is_plausible",
            llr >= F.max(llr).over(Window.partitionBy()) - _LOG_LIKELIHOOD_TOLERANCE,
        )
        .agg(
            max_by(struct(candidates.columns), llr).alias("tail"),
            expr("max(incomplete_from) FILTER (WHERE is_plausible) AS surely_from"),
            expr("max(incomplete_from) AS last_sale_date"),
        )
        .withColumn(
            "forecast_cutoff",
            expr("trunc(coalesce(surely_from, last_sale_date + 1), 'week')"),
        )
        .select("forecast_cutoff", "tail.*", "surely_from", "last_sale_date")
    )


def _with_baseline_rate(
    days: DataFrame, baseline_days: int, rate_ratio: float
) -> DataFrame:
    """Add `usual_daily_orders`, the order rate before the first sustained drop, to all days from that drop onward."""
    date_window = series_window("sale_date")
    before = date_window.rowsBetween(-baseline_days, -1)
    after = date_window.rowsBetween(0, baseline_days // 2 - 1)
    rolling_stats = days.withColumns(
        {
            "orders_before": F.sum("order_count").over(before),
            "days_before": count("*").over(before),
            "orders_after": F.sum("order_count").over(after),
            "days_after": count("*").over(after),
            "week_rate": F.sum("order_count").over(date_window.rowsBetween(0, 6)) / 7,
        }
    )
    rate_before = try_divide("orders_before", "days_before")
    max_later_rate = F.max("week_rate").over(Window.orderBy(desc("sale_date")))
    is_low = (
        greatest(max_later_rate, expr("orders_after / days_after"))
        < rate_ratio * rate_before
    )
    llr = (
        _log_likelihood("orders_before", "days_before")
        + _log_likelihood("orders_after", "days_after")
        - _log_likelihood("orders_before + orders_after", "days_before + days_after")
    )
    flagged = rolling_stats.withColumn(
        "dropped_from", when(is_low & (llr >= _LOG_LIKELIHOOD_THRESHOLD), rate_before)
    )
    return flagged.withColumn(
        "usual_daily_orders", first("dropped_from", ignorenulls=True).over(date_window)
    )


def _log_likelihood(orders: str, days: str) -> Column:
    """Return the constant-rate Poisson log-likelihood of `orders` in `days`, omitting terms that cancel in a ratio."""
    return expr(f"if({orders} > 0, ({orders}) * ln(try_divide({orders}, {days})), 0)")
