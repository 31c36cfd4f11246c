"""Customer journey analysis: funnels, cart abandonment and pre-purchase activity. Duplicate events count once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, lit, sequence

from shoplore.functions.dates import HOUR, WEEK, utc_date
from shoplore.operators.temporal import asof_join_forward, with_trailing_aggregates
from shoplore.plans.engagement.interactions import PAIR_KEYS, filter_complete_pairs
from shoplore.plans.orders import deduplicate_orders, purchased_lines, with_person
from shoplore.runtime import materialize


def session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each step of the ordered view, cart, checkout funnel, by initial device and state.

    A single aggregation of min and max step timestamps resolves nearly every session. Sessions whose first cart
    addition precedes the first view and whose last follows the last checkout are ambiguous. Only those are joined
    back to their cart events, by session and day, to look for an addition in between.
    """
    valid_events = events.dropna(subset=["session_id", "event_timestamp"])

    def build_timestamp_agg(agg_func: str, event_type: str) -> str:
        return f"{agg_func}(event_timestamp) FILTER (WHERE event_type = '{event_type}')"

    sessions = materialize(
        valid_events.groupBy("session_id").agg(
            expr(
                "min_by(struct(device, location_state), struct(event_timestamp, event_id)) AS origin"
            ),
            expr(f"{build_timestamp_agg('min', 'product_view')} AS first_view"),
            expr(f"{build_timestamp_agg('min', 'add_to_cart')} AS first_cart"),
            expr(f"{build_timestamp_agg('max', 'add_to_cart')} AS last_cart"),
            expr(f"{build_timestamp_agg('max', 'checkout_start')} AS last_checkout"),
        )
    )
    in_funnel = "BETWEEN first_view AND last_checkout"
    step_flags = sessions.selectExpr(
        "origin.*",
        "true AS sessions",
        "first_view IS NOT NULL AS viewed",
        "last_cart >= first_view AS carted",
        f"first_cart {in_funnel} OR last_cart {in_funnel} AS checked_out",
    )
    ambiguous_sessions = sessions.filter(
        "first_cart < first_view AND first_view <= last_checkout AND last_checkout < last_cart"
    )
    funnel_days = explode(sequence(utc_date("first_view"), utc_date("last_checkout")))
    additional_checkouts = (
        valid_events.filter("event_type = 'add_to_cart'")
        .withColumn("day", utc_date("event_timestamp"))
        .join(ambiguous_sessions.withColumn("day", funnel_days), ["session_id", "day"])
        .filter(f"event_timestamp {in_funnel}")
        .select("session_id", "origin.*")
        .distinct()
        .selectExpr("device", "location_state", "true AS checked_out")
    )
    return (
        step_flags.unionByName(additional_checkouts, allowMissingColumns=True)
        .groupBy("device", "location_state")
        .agg(
            *[
                count_if(step).alias(step)
                for step in ("sessions", "viewed", "carted", "checked_out")
            ]
        )
    )


def cart_outcomes(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    *,
    within: timedelta = WEEK,
) -> DataFrame:
    """Match each cart addition to the person's next order of the product within the window, or flag it abandoned."""
    cart_additions = (
        events.filter("event_type = 'add_to_cart'")
        .selectExpr("event_id", *PAIR_KEYS, "event_timestamp AS added_at")
        .dropna(subset=[*PAIR_KEYS, "added_at"])
        .distinct()
    )
    order_products = items.select("order_id", "product_id").distinct()
    purchases = (
        purchased_lines(orders, order_products, customers)
        .select(*PAIR_KEYS, "purchased_at", "order_id")
        .dropna()
    )
    matched = asof_join_forward(
        cart_additions, purchases, PAIR_KEYS, "added_at", "purchased_at", within=within
    )
    return matched.selectExpr(
        *cart_additions.columns, "order_id", "order_id IS NULL AS abandoned"
    )


def activity_before_purchase(
    orders: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    *,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Aggregate each known buyer's events over the `lookback` window ending at each of their timestamped orders."""
    purchases = with_person(
        deduplicate_orders(orders).filter("purchased_at IS NOT NULL"), customers
    )
    activity = (
        events.select(
            "event_id", "customer_unique_id", "event_timestamp", "event_type", "device"
        )
        .dropna(subset=["customer_unique_id", "event_timestamp"])
        .distinct()
        .selectExpr(
            "customer_unique_id",
            "event_timestamp",
            "1 AS event_count",
            "int(event_type = 'product_view') AS product_views",
            "int(event_type = 'add_to_cart') AS cart_adds",
            "struct(-unix_micros(event_timestamp) AS age, event_id, device) AS latest",
        )
    )
    count_columns = ["event_count", "product_views", "cart_adds"]
    aggregated = with_trailing_aggregates(
        purchases.select("customer_unique_id", "order_id", "purchased_at"),
        activity,
        ["customer_unique_id"],
        "purchased_at",
        "event_timestamp",
        length=lookback,
        aggregates={**dict.fromkeys(count_columns, F.sum), "latest": F.min},
    ).fillna(0, count_columns)
    return aggregated.selectExpr(
        "order_id", "customer_unique_id", *count_columns, "latest.device AS last_device"
    )


def product_conversion(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count distinct viewers, cart adders and buyers per product, with conversion rates. Event order is ignored."""
    funnel_events = events.filter(
        "event_type IN ('product_view', 'add_to_cart')"
    ).select(*PAIR_KEYS, "event_type")
    return (
        filter_complete_pairs(
            funnel_events.unionByName(
                purchases.withColumn("event_type", lit("purchase"))
            )
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            expr("any(event_type = 'product_view') AS viewed"),
            expr("any(event_type = 'add_to_cart') AS carted"),
            expr("any(event_type = 'purchase') AS bought"),
        )
        .groupBy("product_id")
        .agg(
            expr("count_if(viewed) AS viewers"),
            expr("count_if(carted) AS cart_adders"),
            expr("count_if(bought) AS buyers"),
            expr("avg(int(carted)) FILTER (WHERE viewed) AS view_to_cart"),
            expr("avg(int(bought)) FILTER (WHERE carted) AS cart_to_purchase"),
        )
    )
