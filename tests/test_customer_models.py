"""Tests for the churn, segmentation and future spend models."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, expr, lit

from shoplore.plans.customers import churn, queries
from shoplore.plans.customers.future_spend import predict_future_spend
from shoplore.plans.customers.segments import segment_customers
from shoplore.plans.tracking.runs import RunLog
from shoplore.runtime import materialize
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.side_by_side import run_queries

CUSTOMERS_SCHEMA = (
    "customer_id string, recency_days int, frequency bigint, total_monetary double"
)


@pytest.fixture(scope="module")
def fitted(spark, odd_shop, small_shop, medium_shop, large_shop):
    data_dirs = [odd_shop, small_shop, medium_shop, large_shop]
    return run_queries(
        spark,
        *product(
            [
                queries.churn_scores,
                queries.churn_predictions,
                queries.churn_model_report,
            ],
            [large_shop],
        ),
        *product([queries.customer_segments, queries.future_spend_model], data_dirs),
    )


@pytest.fixture(scope="module")
def scores(spark, fitted, large_shop):
    features_df = (
        queries.customer_360(spark, large_shop)
        .drop(churn.LABEL)
        .withColumnRenamed("customer_id", "id")
    )
    scored_df = fitted[queries.churn_scores, large_shop]
    return materialize(
        scored_df.join(features_df, scored_df.customer_id.eqNullSafe(features_df.id))
    )


def compute_auc(scored_df):
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol=churn.LABEL, numBins=0
    )
    return evaluator.evaluate(scored_df)


def test_churn_model_beats_random_baseline_on_test_split(scores):
    total_count = scores.count()
    test_df = scores.where("split = 'test'")
    assert abs(test_df.count() - 0.2 * total_count) < 2 * math.sqrt(total_count)
    assert scores.where("customer_id IS NULL").count() == 1
    assert (
        compute_auc(test_df) > 0.6
        and compute_auc(scores.where("split = 'train'")) > 0.6
    )


def test_churn_predictions_match_high_value_customers_flagged_by_model(
    fitted, large_shop, scores
):
    high_value_df = scores.where("total_monetary > 100")
    columns = ["customer_id", "total_monetary", "recency_days", "churn_probability"]
    flagged_df = high_value_df.where("prediction = 1").select(columns)
    assert_rows_equal(
        fitted[queries.churn_predictions, large_shop], collect_sorted_rows(flagged_df)
    )
    flagged_rate_by_label = dict(
        high_value_df.groupBy(churn.LABEL).avg("prediction").collect()
    )
    assert flagged_rate_by_label[0] < 0.9 < flagged_rate_by_label[1]


def test_churn_report_matches_model_scores(fitted, large_shop, scores):
    report_df = fitted[queries.churn_model_report, large_shop]
    test_df = scores.where("split = 'test'")
    importances = dict(report_df.select("feature", "importance").collect())
    assert set(importances) == set(churn.FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert_rows_equal(
        report_df.drop("feature", "importance").distinct(),
        [(scores.count(), test_df.count(), compute_auc(test_df))],
    )


def test_churn_model_handles_single_class_and_constant_features(spark, lake):
    features_df = spark.range(40).selectExpr(
        "string(id) AS customer_id",
        *[f"1D AS {name}" for name in churn.FEATURES],
        f"1 AS {churn.LABEL}",
    )
    report_df = churn.build_report(churn.train(features_df, RunLog.of(lake), trees=2))
    assert_rows_equal(
        report_df.select("importance", "customer_count", "test_auc").distinct(),
        [(0.0, 40, None)],
    )


def test_high_value_threshold_is_exclusive(spark):
    scored_df = spark.createDataFrame(
        [
            ("a", 100.0, 95, 0.9, 1),
            ("b", 100.01, 95, 0.6, 1),
            ("c", 500.0, 95, 0.5, 0),
            (None, 700.0, None, 0.7, 1),
        ],
        "customer_id string, total_monetary double, recency_days int, churn_probability double, prediction int",
    )
    assert [
        row.customer_id
        for row in churn.get_top_spenders(
            churn.filter_high_value_at_risk(scored_df)
        ).collect()
    ] == [None, "b"]


@pytest.mark.parametrize("shop", ["odd_shop", "medium_shop"])
def test_stratified_split_holds_out_twenty_percent_per_label(
    spark, request, shop, like_a_cluster
):
    data_dir = request.getfixturevalue(shop)
    split_df = queries.churn_stratified_split(spark, data_dir)
    assert_rows_equal(
        split_df.drop("split"),
        collect_sorted_rows(
            queries.customer_360(spark, data_dir).select("customer_id", churn.LABEL)
        ),
    )
    for _, stratum in split_df.toPandas().groupby(churn.LABEL):
        assert abs((stratum.split == "test").sum() - 0.2 * len(stratum)) < 1


@pytest.mark.parametrize(
    "shop", ["odd_shop", "small_shop", "medium_shop", "large_shop"]
)
def test_segments_are_compact_and_ordered_by_spend(fitted, request, shop):
    customers_pdf = fitted[
        queries.customer_segments, request.getfixturevalue(shop)
    ].toPandas()
    spend = customers_pdf.total_monetary.clip(0)
    points = np.column_stack(
        [customers_pdf.recency_days, np.log(customers_pdf.frequency), np.log1p(spend)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    centroids = np.stack(
        [points[customers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.99
    assert ((points - centroids[customers_pdf.segment]) ** 2).sum() < 0.4 * (
        points**2
    ).sum()
    assert (
        customers_pdf.groupby("segment").total_monetary.mean().is_monotonic_increasing
    )


@pytest.mark.parametrize("points", [1, 3, 5, 6])
def test_segment_count_matches_distinct_points_up_to_maximum(spark, points):
    rows = [
        (f"c{n}-{copy}", 10, 1, 3.0**n)
        for n in range(points)
        for copy in range(1 + 50 * (n == 0))
    ]
    segmented_df = segment_customers(
        spark.createDataFrame(
            [*rows, (None, 1, 1, 1.0), ("x", None, 1, 1.0)], CUSTOMERS_SCHEMA
        )
    )
    assert segmented_df.count() == len(rows)
    assert_rows_equal(
        segmented_df.select("segment").distinct(),
        [(segment,) for segment in range(min(points, 5))],
    )


@pytest.mark.parametrize(
    "shop", ["odd_shop", "small_shop", "medium_shop", "large_shop"]
)
def test_future_spend_model_beats_mean_baseline(fitted, request, shop):
    predictions_pdf = fitted[
        queries.future_spend_model, request.getfixturevalue(shop)
    ].toPandas()
    assert (predictions_pdf.predicted_spend >= 0).all()
    assert (
        (predictions_pdf.split == "test")
        == (predictions_pdf.snapshot_date.astype(str) == "2018-04-01")
    ).all()
    train_mean = predictions_pdf[predictions_pdf.split == "train"].future_spend.mean()
    for split in ["train", "test"] if shop == "large_shop" else ["train"]:
        split_pdf = predictions_pdf[predictions_pdf.split == split]
        assert ((split_pdf.predicted_spend - split_pdf.future_spend) ** 2).sum() < (
            (train_mean - split_pdf.future_spend) ** 2
        ).sum()


def test_holdout_spend_does_not_leak_into_predictions(spark, odd_shop, lake):
    snapshots_df = materialize(queries.churn_snapshots(spark, odd_shop))
    inflated_df = snapshots_df.withColumn(
        "future_spend", expr("future_spend + 1000 * int(snapshot_date = '2018-04-01')")
    )
    original_preds_df, inflated_preds_df = (
        predict_future_spend(df, RunLog.of(lake)).drop("future_spend")
        for df in (snapshots_df, inflated_df)
    )
    assert_rows_equal(original_preds_df, collect_sorted_rows(inflated_preds_df))
    assert [
        "rmse" in dict(run.run_metrics)
        for run in RunLog.of(lake).table.read().collect()
    ] == [True, True]


def test_future_spend_model_handles_all_zero_labels(spark, odd_shop, lake):
    snapshots_df = queries.churn_snapshots(spark, odd_shop).withColumn(
        "future_spend", lit(0.0)
    )
    predictions_df = predict_future_spend(materialize(snapshots_df), RunLog.of(lake))
    assert_rows_equal(predictions_df.select("predicted_spend").distinct(), [(0.0,)])


@pytest.mark.parametrize("shop", ["odd_shop", "large_shop"])
def test_approx_whale_detector_filters_exactly_on_threshold_near_p90(
    spark, request, shop
):
    data_dir = request.getfixturevalue(shop)
    top_spenders = queries.approx_whale_detector(spark, data_dir).collect()
    customers_df = queries.customer_360(spark, data_dir).dropna(
        subset=["customer_id", "total_monetary"]
    )
    totals, (threshold,) = customers_df.toPandas().total_monetary, {
        row.spend_threshold for row in top_spenders
    }
    assert (totals < threshold).sum() <= 0.901 * len(totals) + 1
    assert (totals <= threshold).sum() >= 0.899 * len(totals) - 1
    at_risk_df = customers_df.where(
        (col("total_monetary") >= threshold) & (col(churn.LABEL) == 1)
    )
    assert_rows_equal(
        at_risk_df.select("customer_id", "total_monetary", "recency_days"),
        [row[:3] for row in top_spenders],
    )
