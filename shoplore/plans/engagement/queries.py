"""Engagement queries over an export directory. Queries that persist data write to a new scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from shoplore.plans.engagement import abandonment, audience, interactions, journeys
from shoplore.plans.engagement.augmentation import write_synthetic_clickstream
from shoplore.plans.ingest.cleaning import parse_events
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.orders import bought_products
from shoplore.plans.tracking.runs import RunLog
from shoplore.sources.lakehouse import Lakehouse


def build_interaction_matrix(shop: ShopDataset) -> DataFrame:
    """Build the interaction matrix from a shop's exports without writing it."""
    return interactions.interaction_matrix(
        shop.orders, shop.items, shop.customers, shop.events
    )


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold interaction matrix, scoring 1 per view, 3 per cart addition and 5 per unit bought."""
    return (
        Lakehouse.scratch(spark)
        .gold.table(interactions.MATRIX_TABLE)
        .overwrite(build_interaction_matrix(ShopDataset(spark, data_dir)))
    )


def interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weighted clickstream events and purchases that make up the interaction matrix."""
    shop = ShopDataset(spark, data_dir)
    return interactions.interaction_log(
        shop.orders, shop.items, shop.customers, shop.events
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that progress from product view to cart to checkout, by device and state."""
    return journeys.session_funnel(ShopDataset(spark, data_dir).events)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each cart addition as abandoned unless the person bought the product within a week."""
    shop = ShopDataset(spark, data_dir)
    return journeys.cart_outcomes(shop.orders, shop.items, shop.customers, shop.events)


def cart_abandonment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier cart additions and write each addition's abandonment risk, based on the person's history."""
    shop = ShopDataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    features = abandonment.cart_features(
        shop.orders, shop.items, shop.customers, shop.events
    )
    return abandonment.refresh_scores(features, lake.gold, RunLog.of(lake))


def pre_purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the buyer's site activity in the hour before each order."""
    shop = ShopDataset(spark, data_dir)
    return journeys.activity_before_purchase(shop.orders, shop.customers, shop.events)


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view-to-cart and cart-to-purchase conversion for each product."""
    shop = ShopDataset(spark, data_dir)
    return journeys.product_conversion(
        shop.events, bought_products(shop.orders, shop.items, shop.customers)
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor and session counts for each product."""
    return audience.product_reach(ShopDataset(spark, data_dir).events)


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active visitors per day and over trailing 30-day and 90-day windows."""
    return audience.active_visitors(ShopDataset(spark, data_dir).events)


def clickstream_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic clickstream from orders, write it to the raw zone and read it back."""
    raw = Lakehouse.scratch(spark).raw
    write_synthetic_clickstream(ShopDataset(spark, data_dir), raw)
    return parse_events(raw.read("clickstream"))
