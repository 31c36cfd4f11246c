"""Tests for the revenue and demand forecasts, and the cutoff that excludes incomplete trailing data."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, expr

from shoplore.plans.customers.value import repurchase_rates
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.orders import PURCHASE_TIME
from shoplore.plans.sales import forecasts, outlook, queries, totals
from shoplore.plans.sales.completeness import detect_incomplete_tail
from shoplore.plans.tracking.runs import RunLog
from shoplore.runtime import materialize
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.odd_shop import write_exports
from tests.side_by_side import run_queries


@pytest.fixture(scope="module")
def weeks(spark, large_shop):
    return materialize(queries.weekly_sales(spark, large_shop))


@pytest.fixture(scope="module")
def fitted(spark, large_shop):
    forecast_queries = (
        queries.demand_forecasts,
        queries.forecast_quality,
        queries.revenue_actual_vs_forecast,
    )
    return run_queries(spark, *[(query, large_shop) for query in forecast_queries])


@pytest.fixture(scope="module")
def stored_forecasts(fitted, large_shop):
    return fitted[queries.demand_forecasts, large_shop]


def sum_squared_errors(actual, predicted):
    return ((actual - predicted) ** 2).sum()


def create_shop_with_orders(spark, data_dir, timestamps):
    orders = [
        {"order_id": timestamp, "order_purchase_timestamp": timestamp}
        for timestamp in timestamps
    ]
    items = [
        {"order_id": timestamp, "order_item_id": "1", "price": "10"}
        for timestamp in timestamps
    ]
    return ShopDataset(
        spark, write_exports(data_dir, raw_orders=orders, raw_order_items=items)
    )


def test_iso_year_separates_weeks_at_year_boundary(spark, tmp_path):
    shop = create_shop_with_orders(
        spark, tmp_path, ["2017-01-01", "2017-12-31 23:59:59", "2018-08-20"]
    )
    assert_rows_equal(
        totals.weekly_sales(shop.orders, shop.items),
        [(2017, 52, 20.0, 2, date(2017, 1, 1))],
    )
    assert_rows_equal(
        totals.weekly_sales(shop.orders, shop.items, iso_year=True),
        [
            (2016, 52, 10.0, 1, date(2017, 1, 1)),
            (2017, 52, 10.0, 1, date(2017, 12, 31)),
        ],
    )


def test_forecast_beats_mean_baseline_on_holdout_weeks(weeks, stored_forecasts):
    test_df = weeks.where("week_start_date >= '2018-06-01'")
    assert_rows_equal(
        stored_forecasts.drop("prediction"),
        [(*week, "GBT_v1") for week in collect_sorted_rows(test_df)],
    )
    forecast_pdf = stored_forecasts.toPandas()
    train_mean = weeks.subtract(test_df).toPandas().total_sales.mean()
    assert sum_squared_errors(
        forecast_pdf.total_sales, forecast_pdf.prediction
    ) < sum_squared_errors(forecast_pdf.total_sales, train_mean)


def test_forecast_quality_metrics_match_mllib_evaluator(
    fitted, large_shop, weeks, stored_forecasts
):
    train_pdf = weeks.where("week_start_date < '2018-06-01'").toPandas()
    mean_price = train_pdf.total_sales.sum() / train_pdf.total_orders.sum()
    eval_df = stored_forecasts.withColumn("baseline", col("total_orders") * mean_price)
    metrics = [
        RegressionEvaluator(
            labelCol="total_sales", predictionCol=column, metricName=metric
        ).evaluate(eval_df)
        for column in ("prediction", "baseline")
        for metric in ("rmse", "r2")
    ]
    assert_rows_equal(
        fitted[queries.forecast_quality, large_shop],
        [(len(train_pdf), eval_df.count(), *metrics)],
    )
    assert metrics[1] > 0


def test_actual_vs_forecast_joins_all_weeks_to_stored_forecasts(
    fitted, large_shop, weeks, stored_forecasts
):
    predictions = dict(
        stored_forecasts.select("week_start_date", "prediction").collect()
    )
    expected = [
        (
            (
                week_start,
                sales,
                True,
                predictions[week_start],
                predictions[week_start] - sales,
            )
            if week_start in predictions
            else (week_start, sales, False, None, None)
        )
        for week_start, sales in weeks.select(
            "week_start_date", "total_sales"
        ).collect()
    ]
    assert_rows_equal(fitted[queries.revenue_actual_vs_forecast, large_shop], expected)


def test_empty_training_set_produces_no_forecasts(spark, tmp_path):
    shop = create_shop_with_orders(spark, tmp_path, ["2018-06-01", "2018-07-01"])
    assert queries.demand_forecasts(spark, shop.folder).isEmpty()
    metrics_df = forecasts.evaluate_weekly_model(
        forecasts.split_weekly_sales(shop.orders, shop.items)
    )
    assert_rows_equal(metrics_df, [(0, 2, None, None, None, None)])


def test_revenue_outlook_fits_training_data_and_stores_future_predictions(
    spark, medium_shop, lake
):
    features_df = queries.weekly_lag_features(spark, medium_shop)
    run_log = RunLog.of(lake)
    predictions_df = outlook.forecast_revenue(features_df, lake.gold, run_log)
    assert_rows_equal(
        predictions_df.drop("prediction"),
        collect_sorted_rows(features_df.select("week_start", "split", "total_sales")),
    )
    train_pdf = predictions_df.where("split = 'train'").toPandas()
    sales = train_pdf.total_sales
    assert (
        sum_squared_errors(sales, train_pdf.prediction)
        < sum_squared_errors(sales, sales.mean()) / 2
    )

    (run,) = run_log.table.read().collect()
    rescored_df = run_log.load_model(run.run_id, outlook.ARTIFACT).transform(
        features_df.where("split = 'future'")
    )
    assert {"r2", "rmse"} <= set(dict(run.run_metrics)) and rescored_df.count() == 4
    assert_rows_equal(
        lake.gold.read(outlook.REVENUE_OUTLOOK),
        collect_sorted_rows(rescored_df.select("week_start", "prediction")),
    )


@pytest.mark.parametrize("shop", ["odd_shop", "small_shop", "large_shop"])
def test_category_outlook_beats_mean_and_lag_baselines(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    demand = queries.category_weekly_demand(spark, data_dir).collect()
    units = {(row.category, row.week_start): row.units for row in demand}
    predictions_df = queries.category_demand_forecasts(spark, data_dir)
    expected_keys = [
        (category, week + timedelta(weeks=7))
        for category, week in units
        if week + timedelta(weeks=7) <= date(2018, 9, 10)
    ]
    assert_rows_equal(
        predictions_df.select("category", "week_start", "units"),
        [(*key, units.get(key)) for key in expected_keys],
    )

    forecast_pdf = predictions_df.toPandas()
    forecast_pdf["earlier"] = [
        units[category, week - timedelta(weeks=4)]
        for category, week in zip(forecast_pdf.category, forecast_pdf.week_start)
    ]
    train_pdf = forecast_pdf[forecast_pdf.split == "train"]
    test_pdf = forecast_pdf[forecast_pdf.split == "test"]
    assert (
        np.isfinite(forecast_pdf.predicted_units).all()
        and (forecast_pdf.predicted_units >= 0).all()
    )
    for baseline in (train_pdf.units.mean(), train_pdf.earlier):
        assert sum_squared_errors(
            train_pdf.units, train_pdf.predicted_units
        ) < sum_squared_errors(train_pdf.units, baseline)
    if shop == "large_shop":
        actual_units = test_pdf.units
        assert sum_squared_errors(
            actual_units, test_pdf.predicted_units
        ) < sum_squared_errors(actual_units, train_pdf.units.mean())


def test_stock_levels_cover_forecast_plus_safety_stock(spark):
    history_rows = [
        ("toys", "train", 100, 0.0),
        ("toys", "test", 13, 10.0),
        ("toys", "test", 7, 10.0),
    ]
    future_rows = [("toys", "future", None, 10.0), ("new", "future", None, 0.3)] * 4
    predictions_df = spark.createDataFrame(
        history_rows + future_rows,
        "category string, split string, units bigint, predicted_units double",
    )
    assert_rows_equal(
        outlook.stock_levels(predictions_df),
        [("toys", 40.0, 1.644853626951 * 3 * 2, 50), ("new", 1.2, None, 2)],
    )


def get_incomplete_tail(spark, orders_per_day):
    rows = [
        (date(2018, 1, 1) + timedelta(day), n, 10.0 * n)
        for day, n in enumerate(orders_per_day)
        if n
    ]
    daily_df = spark.createDataFrame(
        rows, "sale_date date, order_count bigint, total_sales double"
    )
    return detect_incomplete_tail(daily_df).first()


def test_tail_starts_at_volume_drop_and_cutoff_aligns_to_week_start(spark):
    tail = get_incomplete_tail(spark, [100] * 59 + [10, 0, 5, 0, 0, 3])
    assert (tail.incomplete_from, tail.forecast_cutoff) == (
        date(2018, 3, 1),
        date(2018, 2, 26),
    )
    assert (
        tail.tail_days,
        tail.tail_orders,
        tail.tail_sales,
        tail.usual_daily_orders,
    ) == (6, 18, 180, 100)


def test_cutoff_excludes_week_only_if_weekend_drop_is_significant(spark):
    low_volume, high_volume = (
        get_incomplete_tail(spark, [3 * scale] * 61 + [scale] * 2 + [0] * 13 + [1])
        for scale in (1, 100)
    )
    assert (
        low_volume.incomplete_from
        == high_volume.incomplete_from
        == high_volume.surely_from
        == date(2018, 3, 3)
    )
    assert high_volume.forecast_cutoff == date(2018, 2, 26)
    assert low_volume.forecast_cutoff == low_volume.surely_from == date(2018, 3, 5)


def test_late_outlier_order_does_not_shift_tail_start(spark):
    assert get_incomplete_tail(
        spark, [100] * 59 + [10] * 5 + [0] * 900 + [1]
    ).incomplete_from == date(2018, 3, 1)


@pytest.mark.parametrize(
    "orders_per_day",
    [[100] * 70, [100] * 30 + [5] * 20 + [100] * 20, [1, 0, 0] * 23 + [1]],
)
def test_steady_recovering_and_sparse_sales_have_no_incomplete_tail(
    spark, orders_per_day
):
    tail = get_incomplete_tail(spark, orders_per_day)
    assert (tail.incomplete_from, tail.forecast_cutoff) == (None, date(2018, 3, 12))


@pytest.mark.parametrize("shop", ["medium_shop", "large_shop"])
def test_sample_export_cutoff_matches_volume_drop(spark, request, shop):
    tail = queries.sales_tail_detection(spark, request.getfixturevalue(shop)).first()
    assert tail.forecast_cutoff == date(2018, 8, 20)


def test_outlier_dates_do_not_affect_volatility_or_repurchase_rates(spark, medium_shop):
    shop = ShopDataset(spark, medium_shop)
    timestamps_expr = f"explode(array(timestamp'1970-01-01', timestamp'2099-01-01')) AS {PURCHASE_TIME}"
    outliers_df = (
        spark.range(1)
        .selectExpr(timestamps_expr)
        .selectExpr("*", f"string({PURCHASE_TIME}) AS order_id")
    )
    orders_df = shop.orders.unionByName(outliers_df, allowMissingColumns=True)
    items_df = shop.items.unionByName(
        outliers_df.selectExpr("order_id", "9F AS price"), allowMissingColumns=True
    )
    compute_repurchase_rates = partial(repurchase_rates, customers=shop.customers)
    for build_report in (
        compute_repurchase_rates,
        lambda *dfs: totals.volatility(totals.daily_sales(*dfs)),
    ):
        assert_rows_equal(
            build_report(orders_df, items_df),
            collect_sorted_rows(build_report(shop.orders, shop.items)),
        )


def test_forecast_refresh_logs_model_and_run_without_holdout_leakage(
    spark, large_shop, lake, stored_forecasts
):
    shop = ShopDataset(spark, large_shop)
    run_log = RunLog.of(lake)
    price_factors_df = (
        shop.orders.where(f"{PURCHASE_TIME} >= '2018-06-11'")
        .selectExpr("order_id", "9F AS factor")
        .distinct()
    )
    inflated_df = shop.items.join(price_factors_df, "order_id", "left").withColumn(
        "price", expr("price * coalesce(factor, 1F)")
    )
    lake.silver.table("orders").overwrite(shop.orders)
    lake.silver.table("order_items").overwrite(inflated_df)
    refreshed_df = forecasts.refresh_forecasts(lake.silver, lake.gold, run_log)

    (run,) = run_log.table.read().collect()
    rescored_df = run_log.load_model(run.run_id, forecasts.ARTIFACT).transform(
        refreshed_df.drop("prediction")
    )
    for expected_df in (rescored_df, stored_forecasts):
        assert_rows_equal(
            refreshed_df.select("week_start_date", "prediction"),
            collect_sorted_rows(expected_df.select("week_start_date", "prediction")),
        )
    assert run.experiment == forecasts.EXPERIMENT and {
        ("maxIter", "50"),
        ("maxDepth", "5"),
    } <= set(run.run_params)
    for metric in ("rmse", "r2"):
        evaluator = RegressionEvaluator(labelCol="total_sales", metricName=metric)
        assert (
            evaluator.evaluate(stored_forecasts)
            != dict(run.run_metrics)[metric]
            == pytest.approx(evaluator.evaluate(refreshed_df))
        )


@pytest.mark.parametrize("name", [outlook.REVENUE_OUTLOOK, outlook.CATEGORY_OUTLOOK])
def test_outlook_stores_predictions_and_logs_run_without_holdout_leakage(
    spark, medium_shop, lake, name
):
    if name == outlook.REVENUE_OUTLOOK:
        forecast_fn, label, features_df = (
            outlook.forecast_revenue,
            "total_sales",
            queries.weekly_lag_features(spark, medium_shop),
        )
    else:
        forecast_fn, label = outlook.forecast_categories, "units"
        features_df = outlook.category_features(
            queries.category_weekly_demand(spark, medium_shop)
        )
    inflated_df = features_df.withColumn(
        label, expr(f"if(split = 'test', {label} * 9, {label})")
    )
    run_log = RunLog.of(lake)
    original_preds_df, inflated_preds_df = (
        forecast_fn(df, lake.gold, run_log).drop(label)
        for df in (features_df, inflated_df)
    )
    assert_rows_equal(inflated_preds_df, collect_sorted_rows(original_preds_df))
    assert_rows_equal(
        lake.gold.read(name),
        collect_sorted_rows(original_preds_df.where("split = 'future'").drop("split")),
    )
    first_run, second_run = run_log.table.read().orderBy("start_time").collect()
    assert (
        first_run.experiment == name
        and 0
        < dict(first_run.run_metrics)["rmse"]
        < dict(second_run.run_metrics)["rmse"]
    )
