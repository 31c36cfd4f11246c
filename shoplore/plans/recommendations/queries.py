"""Recommendation queries over a directory of exports. Queries that write tables use a new scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from shoplore.plans.customers import queries as customers
from shoplore.plans.engagement.interactions import MATRIX_TABLE, filter_complete_pairs
from shoplore.plans.engagement.queries import build_interaction_matrix
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.orders import bought_products
from shoplore.plans.recommendations import affinity, monitoring, serving
from shoplore.plans.recommendations.fold_in import fold_in
from shoplore.plans.recommendations.model import FactorModel
from shoplore.plans.tracking.runs import RunLog
from shoplore.runtime import materialize
from shoplore.sources.exports import ExportReader
from shoplore.sources.lakehouse import Lakehouse


def load_deployed_model(exports: ExportReader) -> FactorModel:
    """Load the deployed model from its user and item factor exports."""
    return FactorModel.checked(
        exports.read("served_user_factors"), exports.read("served_item_factors")
    )


def _materialize_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the complete user-product pairs for steps that read them several times."""
    return materialize(
        filter_complete_pairs(build_interaction_matrix(ShopDataset(spark, data_dir)))
    )


def served_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for every user in the deployed model."""
    return load_deployed_model(ExportReader(spark, data_dir)).recommend()


def approx_served_recommendations(
    spark: SparkSession, data_dir: str, *, slack: float = 0.2
) -> DataFrame:
    """Return the approximate top ten products per user, pruning candidates that could improve them only slightly."""
    return load_deployed_model(ExportReader(spark, data_dir)).recommend(slack=slack)


def answer_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's response to each JSON request: five recommendations or an error."""
    exports = ExportReader(spark, data_dir)
    requests = (
        serving.parse_requests(exports.read("score_requests"))
        .drop("received_at")
        .distinct()
    )
    return serving.build_responses(materialize(requests), load_deployed_model(exports))


def cross_sell_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per user from the deployed model, falling back to best sellers."""
    shop = ShopDataset(spark, data_dir)
    purchases = bought_products(shop.orders, shop.items, shop.customers)
    return serving.recommend_cross_sell(
        load_deployed_model(shop), shop.customers, purchases
    )


def win_back_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call list of top spenders at risk of churn, with three unpurchased products to offer each."""
    shop = ShopDataset(spark, data_dir)
    call_list = customers.vip_call_list(spark, data_dir).select(
        "customer_id", "call_priority", "customer_unique_id"
    )
    purchases = bought_products(shop.orders, shop.items, shop.customers)
    offers = serving.recommend_cross_sell(
        load_deployed_model(shop), call_list, purchases, k=3
    )
    return call_list.join(offers, "customer_unique_id", "left").select(
        *call_list.columns, "rec_rank", "product_id", "basis"
    )


def served_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deployed model's coverage and RMSE on current interactions."""
    shop = ShopDataset(spark, data_dir)
    return monitoring.scoring_error(
        load_deployed_model(shop), build_interaction_matrix(shop)
    )


def served_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model's top ten recommendations against each user's purchases."""
    shop = ShopDataset(spark, data_dir)
    return monitoring.ranking_quality(
        load_deployed_model(shop),
        bought_products(shop.orders, shop.items, shop.customers),
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendation counts with buyer counts for each product in the deployed model."""
    shop = ShopDataset(spark, data_dir)
    return monitoring.product_exposure(
        load_deployed_model(shop),
        bought_products(shop.orders, shop.items, shop.customers),
    )


def scoring_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scoring service's daily requests, retries, callers, bad requests and requests for unknown users."""
    exports = ExportReader(spark, data_dir)
    return monitoring.service_health(
        load_deployed_model(exports),
        serving.parse_requests(exports.read("score_requests")),
    )


def new_person_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for users missing from the deployed model, without retraining the product factors."""
    shop = ShopDataset(spark, data_dir)
    return fold_in(load_deployed_model(shop), build_interaction_matrix(shop))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten most similar products by user overlap."""
    return affinity.similar_products(
        build_interaction_matrix(ShopDataset(spark, data_dir))
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with confidence and lift."""
    return affinity.bought_together(ShopDataset(spark, data_dir).items)
