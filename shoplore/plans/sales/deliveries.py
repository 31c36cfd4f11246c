"""Order delivery performance metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, count_if, unix_seconds

from shoplore.functions.dates import DAY, month_start, utc_date
from shoplore.plans.orders import PURCHASE_TIME
from shoplore.sources.schemas import ORDER_TIMESTAMP_COLUMNS

_DELIVERY_TIME = "order_delivered_customer_date"


def delivery_times(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute mean days to each fulfillment stage and late delivery counts by purchase month and customer state.

    Each order with a purchase timestamp is counted once. Missing or unparseable stage timestamps are excluded from the
    means. A delivery is late if it arrives after the estimated delivery date.
    """
    is_late = utc_date(_DELIVERY_TIME) > utc_date("order_estimated_delivery_date")
    return (
        orders.select("order_id", "customer_id", *ORDER_TIMESTAMP_COLUMNS)
        .dropna(subset=["order_id", PURCHASE_TIME])
        .distinct()
        .join(customers, "customer_id", "left")
        .groupBy(month_start(PURCHASE_TIME).alias("month_start"), "customer_state")
        .agg(
            count("*").alias("order_count"),
            count(_DELIVERY_TIME).alias("delivered_count"),
            count_if(is_late).alias("late_count"),
            _mean_days_until("order_approved_at").alias("days_to_approval"),
            _mean_days_until("order_delivered_carrier_date").alias("days_to_carrier"),
            _mean_days_until(_DELIVERY_TIME).alias("days_to_delivery"),
        )
    )


def _mean_days_until(timestamp_col: str) -> Column:
    return (
        avg(unix_seconds(timestamp_col) - unix_seconds(PURCHASE_TIME))
        / DAY.total_seconds()
    )
