"""Four-week-ahead forecasts that use only data available at forecast time."""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, sqrt, weekofyear, when

from shoplore.functions.dates import WEEK
from shoplore.operators.metrics import rmse
from shoplore.operators.sampling import time_split
from shoplore.operators.series import series_window, fill_gaps
from shoplore.plans.sales.forecasts import GBT_PARAMS, build_sales_regression
from shoplore.plans.sales.totals import last_week_start
from shoplore.plans.tracking.regression import RegressionPipeline
from shoplore.plans.tracking.runs import Run, RunLog
from shoplore.rules import HOLDOUT_START, SALES_CUTOFF
from shoplore.runtime import materialize
from shoplore.sources.tables import Database

# Each outlook uses the same name for its experiment and its gold table.
REVENUE_OUTLOOK = "revenue_outlook"
CATEGORY_OUTLOOK = "category_outlook"
ARTIFACT = "outlook-model"

HORIZON_WEEKS = 4
LAGS = range(HORIZON_WEEKS, HORIZON_WEEKS + 4)


def _lag_names(prefix: str) -> list[str]:
    return [f"{prefix}_lag_{lag}" for lag in LAGS]


def _with_lags(
    weeks: DataFrame,
    measure: str,
    prefix: str,
    by: Sequence[str],
    cutoff: date,
    holdout_start: date,
) -> DataFrame:
    """Extend weekly series through the forecast horizon and add lag features, dropping weeks with a missing lag."""
    horizon = last_week_start(cutoff) + HORIZON_WEEKS * WEEK
    series = fill_gaps(
        weeks.select(*by, "week_start", measure),
        "week_start",
        WEEK,
        through=horizon,
        by=by,
    )
    lags = {
        name: F.lag(measure, lag).over(series_window("week_start", by))
        for name, lag in zip(_lag_names(prefix), LAGS)
    }
    is_observed = col("week_start") < cutoff
    return time_split(
        series.withColumns(lags).dropna(subset=list(lags)), "week_start", holdout_start
    ).select(
        *by,
        "week_start",
        weekofyear("week_start").alias("week_of_year"),
        when(is_observed, col(measure)).alias(measure),
        *lags,
        when(is_observed, col("split")).otherwise("future").alias("split"),
    )


def revenue_features(
    weeks: DataFrame,
    *,
    cutoff: date = SALES_CUTOFF,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Extend `calendar_week_sales` four weeks past `cutoff`, adding sales lags of 4 to 7 weeks and a `split` column."""
    return _with_lags(weeks, "total_sales", "sales", (), cutoff, holdout_start)


def category_features(
    weeks: DataFrame,
    *,
    cutoff: date = SALES_CUTOFF,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Build per-category lag features for the units in `weekly_category_sales`, as in `revenue_features`."""
    return _with_lags(weeks, "units", "units", ["category"], cutoff, holdout_start)


def forecast_revenue(features: DataFrame, gold: Database, log: RunLog) -> DataFrame:
    """Fit gradient-boosted trees, score every row of `revenue_features` and write the future weeks to gold."""
    regression = build_sales_regression(
        ["week_of_year", *_lag_names("sales")], "week_start"
    )
    run = Run(REVENUE_OUTLOOK, "boosted_lags", GBT_PARAMS)
    predictions = regression.run(materialize(features), log, run, ARTIFACT)
    gold.table(REVENUE_OUTLOOK).overwrite(
        predictions.filter("split = 'future'").select("week_start", "prediction")
    )
    return predictions.select("week_start", "split", "total_sales", "prediction")


def forecast_categories(
    features: DataFrame, gold: Database, log: RunLog, *, ridge: float = 1e-4
) -> DataFrame:
    """Fit a linear model, score every row of `category_features` and write the future weeks to gold.

    The model is pooled with a per-category intercept, because small categories have too few sales to estimate lag and
    seasonal effects on their own. Unlike trees, a linear model can extrapolate growth beyond the training range.
    """
    seasonal_terms = "sin(2 * pi() * week_of_year / 52) AS season_sin, cos(2 * pi() * week_of_year / 52) AS season_cos"
    stages = [
        SQLTransformer(statement=f"SELECT *, {seasonal_terms} FROM __THIS__"),
        StringIndexer(
            inputCol="category", outputCol="category_number", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="category_number", outputCol="level"),
        VectorAssembler(
            inputCols=["level", "season_sin", "season_cos", *_lag_names("units")],
            outputCol="features",
        ),
        LinearRegression(labelCol="units", regParam=ridge),
    ]
    regression = RegressionPipeline(
        stages, ["category", "week_start"], "predicted_units", floor=0.0
    )
    run = Run(CATEGORY_OUTLOOK, "linear_lags", {"regParam": ridge})
    predictions = regression.run(materialize(features), log, run, ARTIFACT)
    forecasts = predictions.filter("split = 'future'").select(
        "category", "week_start", "predicted_units"
    )
    gold.table(CATEGORY_OUTLOOK).overwrite(forecasts)
    return predictions.select(
        "category", "week_start", "split", "units", "predicted_units"
    )


def stock_levels(forecasts: DataFrame, *, service_level: float = 0.95) -> DataFrame:
    """Compute the stock per category that covers the future weeks of `forecast_categories` at `service_level`.

    Safety stock assumes that the category's test errors are independent and normally distributed. Without test weeks,
    safety stock is null and the stock level is based on the forecast alone.
    """
    is_future = col("split") == "future"
    error_stddev = rmse("tested_units", "predicted_units") * sqrt(count_if(is_future))
    return (
        forecasts.withColumn("tested_units", expr("if(split = 'test', units, NULL)"))
        .groupBy("category")
        .agg(
            F.sum(when(is_future, col("predicted_units"))).alias("expected_units"),
            (error_stddev * NormalDist().inv_cdf(service_level)).alias("safety_units"),
        )
        .withColumn(
            "stock_units", expr("ceil(expected_units + zeroifnull(safety_units))")
        )
    )
