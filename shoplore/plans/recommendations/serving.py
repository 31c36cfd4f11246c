"""Factor model serving: responses to JSON requests and cross-sell recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from shoplore.functions.strict_json import extract_integer_field
from shoplore.operators.keys import semi_join
from shoplore.operators.top_items import ItemRanker, explode_recommendations
from shoplore.plans.recommendations.model import FactorModel
from shoplore.runtime import materialize

RECOMMENDATIONS_PER_RESPONSE = 5

_BAD_REQUEST = "The body must be a JSON object with an integer user_id"
_UNKNOWN_USER = "The model has no recommendations for this user_id"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the `user_id` in each request body into `user_int`, which is null if the body is invalid."""
    user_int = extract_integer_field(col("request_body"), "user_id").alias("user_int")
    return requests.select("request_id", "received_at", user_int)


def build_responses(
    parsed_requests: DataFrame,
    model: FactorModel,
    k: int = RECOMMENDATIONS_PER_RESPONSE,
    *,
    product_ids: bool = False,
) -> DataFrame:
    """Add `status`, the top `item_ints` and the JSON `response` to `parsed_requests`, which is read twice.

    Each user is scored once, regardless of request count. Invalid requests and unknown users get an error response
    without failing the job. Item indices change with every training run, so `product_ids` adds a column with the
    corresponding stable product IDs.
    """
    requested_users = semi_join(
        model.persons.select("user_int", "features"), parsed_requests, ["user_int"]
    )
    top_k = model.ranker.best(requested_users, k).filter("size(best) > 0")
    id_columns = {"item_ints": col("best.item_int")}
    if product_ids:
        sorted_recs = expr(
            "array_sort(collect_list(struct(rec_rank, item_int, prediction, product_id))) AS best"
        )
        top_k = (
            model.with_product_ids(explode_recommendations(top_k))
            .groupBy("user_int")
            .agg(sorted_recs)
        )
        id_columns["product_ids"] = col("best.product_id")

    entries_sql = "array_join(transform(best, entry -> concat('[', entry.item_int, ', ', entry.prediction, ']')), ', ')"
    success_json = expr(
        f"""concat('{{"status": "success", "recommendations": [', {entries_sql}, ']}}')"""
    )
    error_message = when(col("user_int").isNull(), _BAD_REQUEST).otherwise(
        _UNKNOWN_USER
    )
    error_json = to_json(
        struct(lit("error").alias("status"), error_message.alias("message"))
    )
    return parsed_requests.join(
        top_k.withColumns({**id_columns, "response": success_json}), "user_int", "left"
    ).select(
        *parsed_requests.columns,
        expr("if(response IS NULL, 'error', 'success') AS status"),
        *id_columns,
        coalesce("response", error_json).alias("response"),
    )


def recommend_cross_sell(
    model: FactorModel,
    audience: DataFrame,
    purchases: DataFrame,
    k: int = RECOMMENDATIONS_PER_RESPONSE,
) -> DataFrame:
    """Recommend `k` of the model's products to each user in `audience`, excluding their `purchases`.

    Users with a factor vector get the model's top products; cold-start users get the products with the most buyers.
    Each user's purchases are collected into one array of the model's item indices, bounded by the catalog size.
    """
    purchased_items = materialize(
        purchases.join(model.products, "product_id").select(
            "customer_unique_id", "item_int"
        )
    )
    exclusions = purchased_items.groupBy("customer_unique_id").agg(
        collect_list("item_int").alias("excluded")
    )
    users = materialize(
        audience.select("customer_unique_id")
        .dropna()
        .distinct()
        .join(exclusions, "customer_unique_id", "left")
        .join(model.persons.drop("user_int"), "customer_unique_id", "left")
        .withColumn("basis", expr("if(features IS NULL, 'popular', 'model')"))
    )
    # Treat popularity as a rank-1 model: the product factor is its buyer count and every user factor is 1.
    buyer_counts = model.products.select("item_int").join(
        purchased_items.groupBy("item_int").count(), "item_int", "left"
    )
    popularity_ranker = ItemRanker(
        buyer_counts.selectExpr(
            "item_int", "array(double(zeroifnull(count))) AS features"
        )
    )
    popular_recs = popularity_ranker.best(
        users.filter("basis = 'popular'").withColumn("features", lit([1.0])), k
    )
    model_recs = model.ranker.best(users.filter("basis = 'model'"), k)

    top_k = model.with_product_ids(
        explode_recommendations(model_recs.unionByName(popular_recs))
    )
    return top_k.selectExpr(
        "customer_unique_id", "rec_rank", "product_id", "basis", "prediction AS score"
    )
