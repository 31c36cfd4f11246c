"""Tests that the cart abandonment model trains on historical data only, without leakage."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr

from shoplore.operators.fitting import with_prediction
from shoplore.plans.engagement import abandonment
from shoplore.plans.engagement.abandonment import FEATURES, SCORE_COLUMN
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.tracking.runs import RunLog
from shoplore.sources.lakehouse import Lakehouse
from tests.comparing import assert_as_defined, assert_rows_equal, collect_sorted_rows


def build_cart_features(spark, data_dir):
    shop = ShopDataset(spark, data_dir)
    return abandonment.cart_features(
        shop.orders, shop.items, shop.customers, shop.events
    )


def train_and_score(features_df):
    lake = Lakehouse.scratch(features_df.sparkSession)
    return abandonment.refresh_scores(
        features_df, lake.gold, RunLog.of(lake)
    ), RunLog.of(lake)


@pytest.fixture(scope="module")
def trained(spark, large_shop):
    return train_and_score(build_cart_features(spark, large_shop))


def test_features_include_full_history_before_each_cart_event(
    cluster_like_spark, small_shop
):
    assert_as_defined(
        build_cart_features(cluster_like_spark, small_shop), "cart_features", small_shop
    )


def test_logged_auc_matches_saved_model_on_test_split(trained):
    scored_df, run_log = trained
    (run,) = run_log.table.read().collect()
    test_pdf = (
        scored_df.where("split = 'test'").select("abandoned", SCORE_COLUMN).toPandas()
    )
    positives = test_pdf.abandoned.sum()
    negatives = (~test_pdf.abandoned).sum()
    auc = (
        test_pdf[SCORE_COLUMN].rank()[test_pdf.abandoned].mean() - (positives + 1) / 2
    ) / negatives
    assert dict(run.run_metrics)["auc"] == pytest.approx(auc) and auc > 0.72
    model = run_log.load_model(run.run_id, abandonment.ARTIFACT)
    assert_rows_equal(
        with_prediction(model, scored_df.drop(SCORE_COLUMN), SCORE_COLUMN),
        collect_sorted_rows(scored_df),
    )


def test_later_labels_do_not_leak_into_training(trained):
    scored_df, _ = trained
    flipped_df = scored_df.withColumn(
        "abandoned", expr("abandoned = (split = 'train')")
    ).drop("split", SCORE_COLUMN)
    rescored_df, _ = train_and_score(flipped_df.repartition(3))
    assert_rows_equal(
        rescored_df.select("event_id", SCORE_COLUMN),
        collect_sorted_rows(scored_df.select("event_id", SCORE_COLUMN)),
    )


def test_splits_reserve_one_week_label_window_and_single_class_trains(spark):
    splits = {
        (5, 24): "train",
        (5, 25): "unused",
        (6, 1): "test",
        (8, 12): "test",
        (8, 13): "unused",
    }
    rows = [
        (str(day), datetime(2018, *day, tzinfo=UTC), 1, 0, 0, True) for day in splits
    ]
    scored_df, _ = train_and_score(
        spark.createDataFrame(rows, ["event_id", "added_at", *FEATURES, "abandoned"])
    )
    assert_rows_equal(
        scored_df.select("event_id", "split", SCORE_COLUMN),
        [(str(day), split, 1.0) for day, split in splits.items()],
    )
