"""Weighted person-product interactions used as input to the recommender."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shoplore.plans.ingest.cleaning import has_product_id
from shoplore.plans.orders import purchased_lines
from shoplore.rules import EVENT_WEIGHTS, PURCHASE_WEIGHT

MATRIX_TABLE = "interaction_matrix"
PAIR_KEYS = ("customer_unique_id", "product_id")


def event_score(weights: Mapping[str, int] = EVENT_WEIGHTS) -> Column:
    """Return the weight for the event type, defaulting to 0."""
    return coalesce(
        *[
            when(col("event_type") == event_type, weight)
            for event_type, weight in weights.items()
        ],
        lit(0),
    )


def event_scores(
    events: DataFrame, weights: Mapping[str, int] = EVENT_WEIGHTS
) -> DataFrame:
    """Return the person, product and `score` for each clickstream event."""
    return events.select(*PAIR_KEYS, event_score(weights).alias("score"))


def purchase_scores(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    weight: int = PURCHASE_WEIGHT,
) -> DataFrame:
    """Return the person, product and `score` for each order line with a matching customer."""
    return purchased_lines(orders, items, customers).select(
        *PAIR_KEYS, (col("copies") * weight).alias("score")
    )


def aggregate_scores(scores: DataFrame) -> DataFrame:
    """Sum scores by person and product."""
    return scores.groupBy(*PAIR_KEYS).agg(F.sum("score").alias("interaction_strength"))


def interaction_matrix(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    *,
    event_weights: Mapping[str, int] = EVENT_WEIGHTS,
    purchase_weight: int = PURCHASE_WEIGHT,
) -> DataFrame:
    """Compute interaction strength per observed person-product pair, retaining null keys and zero strengths."""
    purchases = purchase_scores(orders, items, customers, purchase_weight)
    return aggregate_scores(event_scores(events, event_weights).unionByName(purchases))


def interaction_log(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    *,
    event_weights: Mapping[str, int] = EVENT_WEIGHTS,
    purchase_weight: int = PURCHASE_WEIGHT,
) -> DataFrame:
    """Return the individual clickstream events and purchases whose scores sum to `interaction_matrix`."""
    score = event_score(event_weights).alias("score")
    scored_events = events.select(
        *PAIR_KEYS,
        "event_type",
        score,
        expr("event_timestamp AS occurred_at"),
        "session_id",
    )
    scored_purchases = (
        orders.join(customers, "customer_id")
        .join(items, "order_id")
        .select(*PAIR_KEYS, expr("order_purchase_timestamp AS occurred_at"), "order_id")
        .withColumns({"event_type": lit("purchase"), "score": lit(purchase_weight)})
    )
    return scored_events.unionByName(scored_purchases, allowMissingColumns=True)


def is_complete_pair() -> Column:
    """Check whether a matrix row has both a person ID and a product ID."""
    return col("customer_unique_id").isNotNull() & has_product_id()


def filter_complete_pairs(matrix: DataFrame) -> DataFrame:
    """Keep rows with both IDs, as required for model training. Zero-strength rows are retained."""
    return matrix.filter(is_complete_pair())


def filter_positive_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a positive interaction strength."""
    return pairs.filter("interaction_strength > 0")
