"""Quality metrics for a deployed model and usage metrics for its scoring service."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, expr, least, lit, try_divide

from shoplore.functions.dates import utc_date
from shoplore.operators.metrics import rmse
from shoplore.plans.engagement.interactions import PAIR_KEYS, filter_complete_pairs
from shoplore.plans.ingest.cleaning import has_product_id
from shoplore.plans.recommendations.model import LIST_LENGTH, FactorModel
from shoplore.runtime import materialize


def scoring_error(model: FactorModel, matrix: DataFrame) -> DataFrame:
    """Evaluate complete pairs and return one row with scored and cold-start counts, mean prediction and RMSE."""
    return model.predict(filter_complete_pairs(matrix)).agg(
        expr("count(prediction) AS scored_pairs"),
        expr("count_if(NOT is_known_person) AS cold_person_pairs"),
        expr("count_if(is_known_person AND prediction IS NULL) AS cold_product_pairs"),
        expr("avg(prediction) AS mean_prediction"),
        rmse("interaction_strength", "prediction").alias("rmse"),
    )


def ranking_quality(
    model: FactorModel, purchases: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and NDCG at `k` for each user with recommendations and at least one purchase.

    Purchased products that are not in the model count as misses.
    """
    discounts = [1 / math.log2(rank + 1) for rank in range(1, k + 1)]
    ideal_dcg = element_at(
        lit(list(accumulate(discounts))), least("bought_products", lit(k)).cast("int")
    )
    ground_truth = materialize(
        purchases.filter(has_product_id()).join(
            model.persons, "customer_unique_id", "left_semi"
        )
    )
    return (
        ground_truth.withColumn("is_bought", lit(True))
        .join(model.recommend(k, among=ground_truth), list(PAIR_KEYS), "full")
        .groupBy("customer_unique_id")
        .agg(
            expr("count(rec_rank) AS listed"),
            expr("count(is_bought) AS bought_products"),
            expr("count(rec_rank) FILTER (WHERE is_bought) AS hits"),
            expr(
                "zeroifnull(sum(1 / log2(rec_rank + 1)) FILTER (WHERE is_bought)) AS gain"
            ),
        )
        .filter("listed > 0")
        .select(
            "customer_unique_id",
            "bought_products",
            "hits",
            (F.col("hits") / k).alias(f"precision_at_{k}"),
            (F.col("hits") / F.col("bought_products")).alias(f"recall_at_{k}"),
            (F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
        )
    )


def product_exposure(
    model: FactorModel, purchases: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare the share of top-`k` recommendations with the share of purchases for each product in the model.

    This reveals a model that recommends the same few products to everyone or underexposes products that sell.
    """
    counts = materialize(
        model.recommend(k)
        .select("product_id", "rec_rank")
        .unionByName(
            purchases.selectExpr("product_id", "true AS is_bought"),
            allowMissingColumns=True,
        )
        .unionByName(
            model.products.selectExpr("product_id", "true AS is_served"),
            allowMissingColumns=True,
        )
        .groupBy("product_id")
        .agg(
            expr("count(rec_rank) AS lists"),
            expr("count_if(rec_rank = 1) AS first_places"),
            expr("count(is_bought) AS buyers"),
            expr("any(is_served) AS is_served"),
        )
        .filter("is_served")
        .drop("is_served")
    )
    shares = {"list_share": "lists", "buyer_share": "buyers"}
    return counts.withColumns(
        {
            name: try_divide(col, counts.agg(F.sum(col)).scalar())
            for name, col in shares.items()
        }
    )


def service_health(model: FactorModel, parsed_requests: DataFrame) -> DataFrame:
    """Return daily counts of requests, retries, distinct callers, bad requests and requests for unknown users."""
    return (
        parsed_requests.groupBy(
            "request_id", utc_date("received_at").alias("request_date"), "user_int"
        )
        .count()
        .groupBy("request_date", "user_int")
        .agg(expr("count(*) AS requests"), expr("sum(count - 1) AS retries"))
        .join(
            model.persons.selectExpr("user_int", "true AS is_known"), "user_int", "left"
        )
        .groupBy("request_date")
        .agg(
            expr("sum(requests) AS requests"),
            expr("sum(retries) AS retries"),
            expr("count(user_int) AS callers"),
            expr("sum(if(user_int IS NULL, requests, 0)) AS bad_requests"),
            expr(
                "sum(if(user_int IS NOT NULL AND is_known IS NULL, requests, 0)) AS unknown_user_requests"
            ),
        )
    )
