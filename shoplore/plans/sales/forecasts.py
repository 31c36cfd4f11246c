"""The weekly revenue model and forecasting job.

The model predicts a week's sales from that same week's line item count, so it measures how revenue tracks volume.
For forecasts of future weeks, see `outlook`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shoplore.operators.metrics import r_squared, rmse
from shoplore.operators.sampling import get_test_split, time_split, get_train_split
from shoplore.plans.ingest.silver import ORDER_ITEMS, ORDERS
from shoplore.plans.sales.totals import weekly_sales
from shoplore.plans.tracking.regression import RegressionPipeline
from shoplore.plans.tracking.runs import Run, RunLog
from shoplore.rules import HOLDOUT_START, SALES_CUTOFF, SEED
from shoplore.runtime import materialize
from shoplore.sources.tables import Database

EXPERIMENT = "demand_forecasting"
ARTIFACT = "forecasting-model"
FORECASTS_TABLE = "demand_forecasts"
MODEL_VERSION = "GBT_v1"

GBT_PARAMS = {"maxIter": 50, "maxDepth": 5}

_FEATURES = ("week_of_year", "total_orders")


def build_sales_regression(
    feature_cols: Sequence[str], date_col: str
) -> RegressionPipeline:
    """Build a gradient-boosted tree pipeline that predicts `total_sales` for a series keyed by `date_col`."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return RegressionPipeline(
        [assembler, GBTRegressor(labelCol="total_sales", seed=SEED, **GBT_PARAMS)],
        [date_col],
    )


def split_weekly_sales(
    orders: DataFrame,
    items: DataFrame,
    *,
    cutoff: date = SALES_CUTOFF,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Assign a time-based train/test split to the `weekly_sales` rows with a non-null total."""
    weeks = weekly_sales(orders, items, cutoff=cutoff).filter("total_sales IS NOT NULL")
    return time_split(weeks, "week_start_date", holdout_start)


def refresh_forecasts(
    silver: Database,
    gold: Database,
    log: RunLog,
    *,
    cutoff: date = SALES_CUTOFF,
    holdout_start: date = HOLDOUT_START,
    model_version: str = MODEL_VERSION,
    run_id: str | None = None,
) -> DataFrame:
    """Train on the weeks before `holdout_start` and write predictions for the holdout weeks to the gold table."""
    orders = silver.read(ORDERS.name)
    items = silver.read(ORDER_ITEMS.name)
    run = Run(
        EXPERIMENT,
        "weekly_sales",
        {**GBT_PARAMS, "cutoff": cutoff, "holdout_start": holdout_start},
        run_id,
    )
    weeks = materialize(
        split_weekly_sales(orders, items, cutoff=cutoff, holdout_start=holdout_start)
    )
    predictions = build_sales_regression(_FEATURES, "week_start_date").run(
        weeks, log, run, ARTIFACT
    )
    forecasts = (
        get_test_split(predictions).filter("prediction IS NOT NULL").drop("split")
    )
    return gold.table(FORECASTS_TABLE).overwrite(
        forecasts.withColumn("model_version", lit(model_version))
    )


def evaluate_weekly_model(weeks: DataFrame) -> DataFrame:
    """Evaluate the model on the `split_weekly_sales` holdout against a baseline using the mean training item price."""
    weeks = materialize(weeks)
    _, predictions = build_sales_regression(_FEATURES, "week_start_date").fit_predict(
        weeks
    )
    mean_price = (
        get_train_split(weeks)
        .selectExpr("sum(total_sales) / sum(total_orders)")
        .scalar()
    )
    comparison = predictions.withColumns(
        {
            "actual": expr("if(split = 'test', total_sales, NULL)"),
            "baseline": col("total_orders") * mean_price,
        }
    )
    return comparison.agg(
        expr("count_if(split = 'train') AS train_weeks"),
        expr("count_if(split = 'test') AS test_weeks"),
        rmse("actual", "prediction").alias("rmse"),
        r_squared("actual", "prediction").alias("r2"),
        rmse("actual", "baseline").alias("baseline_rmse"),
        r_squared("actual", "baseline").alias("baseline_r2"),
    )


def actual_vs_forecast(
    weeks: DataFrame, forecasts: DataFrame, *, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Left-join `weekly_sales` to the stored forecasts, sorted chronologically for plotting."""
    joined = weeks.join(
        forecasts.select("year", "week_of_year", "prediction"),
        ["year", "week_of_year"],
        "left",
    )
    return joined.orderBy("week_start_date").select(
        "week_start_date",
        expr("total_sales AS actual_sales"),
        (col("week_start_date") >= holdout_start).alias("is_held_out"),
        expr("prediction AS forecast_sales"),
        expr("prediction - total_sales AS forecast_error"),
    )
