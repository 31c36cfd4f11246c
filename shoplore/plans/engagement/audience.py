"""Approximate distinct visitor counts.

HyperLogLog sketches have a bounded size and are merged before the shuffle, so the cost does not grow with visitor
cardinality. Small counts are exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from shoplore.functions.dates import utc_date
from shoplore.plans.ingest.cleaning import has_product_id

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def product_reach(events: DataFrame, *, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Return each product's exact event row count and approximate distinct visitor and session counts."""
    return (
        events.filter(has_product_id())
        .groupBy("product_id")
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_estimate(hll_sketch_agg("customer_unique_id", precision)).alias(
                "visitors"
            ),
            hll_sketch_estimate(hll_sketch_agg("session_id", precision)).alias(
                "sessions"
            ),
        )
    )


def active_visitors(
    events: DataFrame,
    *,
    window_days: Sequence[int] = (1, 30, 90),
    precision: int = SKETCH_PRECISION,
) -> DataFrame:
    """Estimate distinct active persons over each trailing window in `window_days`, for every day with an event.

    Events are scanned once to build one sketch per day. Days are partitioned into blocks as long as the longest window,
    and each day is also replicated into the next block, so that blocks can be aggregated independently.
    """
    daily_sketches = (
        events.dropna(subset=["customer_unique_id", "event_timestamp"])
        .groupBy(utc_date("event_timestamp").alias("activity_date"))
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_agg("customer_unique_id", precision).alias("sketch"),
        )
        .selectExpr(
            "*",
            "unix_date(activity_date) AS day",
            "explode(array(0, 1)) AS blocks_ahead",
        )
        .withColumn("block", floor(col("day") / max(window_days)) + col("blocks_ahead"))
    )
    block_window = Window.partitionBy("block").orderBy("day")
    active_counts = {
        f"active_{days}d": hll_sketch_estimate(
            hll_union_agg("sketch").over(block_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return (
        daily_sketches.withColumns(active_counts)
        .filter("blocks_ahead = 0")
        .select("activity_date", "event_rows", *active_counts)
    )
