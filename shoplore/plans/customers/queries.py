"""Customer queries over a directory of exports. Queries that write output use a new scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from shoplore.operators.sampling import stratified_split
from shoplore.plans.customers import (
    churn,
    features,
    future_spend,
    retention,
    segments,
    value,
)
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.orders import resolve_persons
from shoplore.plans.tracking.runs import RunLog
from shoplore.runtime import materialize
from shoplore.sources.lakehouse import Lakehouse


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = ShopDataset(spark, data_dir)
    return features.customer_360(shop.orders, shop.items)


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the features for analyses that read them multiple times."""
    return materialize(_build_features(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of each customer's recency, frequency, spend and churn label."""
    return (
        Lakehouse.scratch(spark)
        .gold.table(features.CUSTOMER_360_TABLE)
        .overwrite(_build_features(spark, data_dir))
    )


def person_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, spend and churn label per person, across all their customer ids."""
    shop = ShopDataset(spark, data_dir)
    return features.person_360(shop.orders, shop.items, shop.customers)


def order_person_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order to a person, using a fallback id when the person is unknown."""
    shop = ShopDataset(spark, data_dir)
    resolved = resolve_persons(shop.orders, shop.customers)
    return resolved.select(
        "order_id", "customer_id", "customer_unique_id", "used_fallback", "person_id"
    )


def churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's point-in-time features at four quarter starts, with outcomes over the next 90 days."""
    shop = ShopDataset(spark, data_dir)
    return features.build_snapshots(shop.orders, shop.items, shop.customers)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's lifetime value and average order value."""
    shop = ShopDataset(spark, data_dir)
    return value.lifetime_value(shop.orders, shop.items, shop.customers)


def monthly_value_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value and average lifetime value by month."""
    shop = ShopDataset(spark, data_dir)
    return value.monthly_value(shop.orders, shop.items, shop.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and sales for each first-purchase cohort."""
    shop = ShopDataset(spark, data_dir)
    return value.cohort_metrics(shop.orders, shop.items, shop.customers)


def one_time_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of one-time buyers, by customer id and by person."""
    shop = ShopDataset(spark, data_dir)
    return value.one_time_buyers(shop.orders, shop.items, shop.customers)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-time buyers' repurchase rates within 30 to 365 days, for choosing the churn window."""
    shop = ShopDataset(spark, data_dir)
    return value.repurchase_rates(shop.orders, shop.items, shop.customers)


def churn_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and revenue by recency and frequency band."""
    return retention.risk_distribution(_build_features(spark, data_dir))


def risk_band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed churn rate after each snapshot, by recency and frequency band."""
    return retention.backtest_risk_bands(churn_snapshots(spark, data_dir))


def whale_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the top spend decile who have been inactive for more than 90 days."""
    return retention.find_at_risk_whales(_materialize_features(spark, data_dir))


def approx_whale_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk whales using an approximate spend quantile, which avoids sorting a very large customer base."""
    return retention.find_at_risk_whales(
        _materialize_features(spark, data_dir), exact=False
    ).drop("frequency")


def vip_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk whales with their call priority, person id, city and state."""
    return retention.build_call_list(
        _materialize_features(spark, data_dir), ShopDataset(spark, data_dir).customers
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's quintile scores (1 to 5) for recency, frequency and spend."""
    return retention.rfm_scores(_materialize_features(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five engagement segments by recency, frequency and spend."""
    return segments.segment_customers(_materialize_features(spark, data_dir))


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers 80/20, stratified by churn label because the classes are imbalanced."""
    labelled = materialize(
        _build_features(spark, data_dir).select("customer_id", churn.LABEL)
    )
    return stratified_split(labelled, ["customer_id"], churn.LABEL)


def churn_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four spending features as z-scores, for use in any churn model."""
    return churn.scale_features(_materialize_features(spark, data_dir))


def churn_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's exact AUC against the churn label, to detect leakage and weak features."""
    return churn.single_feature_auc(_build_features(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the churn model, then reload it and score all customers."""
    run_log = RunLog.of(Lakehouse.scratch(spark))
    result = churn.train(_materialize_features(spark, data_dir), run_log)
    scored = churn.score(
        run_log.load_model(result.run.run_id, churn.ARTIFACT), result.customers
    )
    return scored.select(
        "customer_id", churn.LABEL, "split", "churn_probability", "prediction"
    )


def churn_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model and report its test AUC and feature importances."""
    return churn.build_report(
        churn.train(
            _materialize_features(spark, data_dir), RunLog.of(Lakehouse.scratch(spark))
        )
    )


def churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn job and return its gold table of high-value customers predicted to churn."""
    lake = Lakehouse.scratch(spark)
    lake.gold.table(features.CUSTOMER_360_TABLE).overwrite(
        _build_features(spark, data_dir)
    )
    return churn.refresh_predictions(lake.gold, RunLog.of(lake))


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's predicted and actual spend in the 90 days after each snapshot."""
    snapshots = materialize(churn_snapshots(spark, data_dir))
    return future_spend.predict_future_spend(
        snapshots, RunLog.of(Lakehouse.scratch(spark))
    )
