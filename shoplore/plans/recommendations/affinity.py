"""Product affinity based on co-occurrence counts rather than a trained model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from shoplore.operators.overlap import top_k_similar, count_shared_groups
from shoplore.plans.engagement.interactions import (
    filter_complete_pairs,
    filter_positive_pairs,
)
from shoplore.plans.ingest.cleaning import has_product_id
from shoplore.plans.recommendations.model import LIST_LENGTH
from shoplore.runtime import materialize


def similar_products(matrix: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each product's top `k` neighbors by cosine similarity of their user sets, without sampling users."""
    memberships = filter_positive_pairs(filter_complete_pairs(matrix)).selectExpr(
        "customer_unique_id AS group", "product_id AS member"
    )
    neighbors = top_k_similar(materialize(memberships), k)
    return neighbors.toDF(
        "product_id", "sim_rank", "similar_product_id", "shared_persons", "similarity"
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Return every pair of products that co-occur in an order, in both directions.

    `confidence` is the fraction of the first product's orders that also contain the other product. `lift` is the
    confidence divided by the other product's support across all orders that contain a product.
    """
    valid_items = items.filter(has_product_id() & col("order_id").isNotNull())
    baskets = materialize(
        valid_items.selectExpr("order_id AS group", "product_id AS member").distinct()
    )
    basket_count = baskets.agg(count_distinct("group")).scalar()
    order_counts = baskets.groupBy("member").agg(count("*").alias("orders"))
    return (
        count_shared_groups(baskets)
        .join(order_counts, "member")
        .join(order_counts.toDF("other", "other_orders"), "other")
        .select(
            expr("member AS product_id"),
            expr("other AS other_product_id"),
            expr("shared AS pair_orders"),
            expr("shared / orders AS confidence"),
            (expr("shared / orders") * basket_count / col("other_orders")).alias(
                "lift"
            ),
        )
    )
