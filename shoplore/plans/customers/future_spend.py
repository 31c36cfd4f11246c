"""Predictive customer value: each person's spend over the next 90 days."""

from datetime import date

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from shoplore.operators.sampling import time_split
from shoplore.plans.customers.features import SNAPSHOT_DATES
from shoplore.plans.tracking.regression import RegressionPipeline
from shoplore.plans.tracking.runs import Run, RunLog
from shoplore.rules import CHURN_DAYS

EXPERIMENT = "future_spend"
ARTIFACT = "future-spend-model"

# Older purchases are less predictive, so each feature also has a variant with exponential recency decay.
_RECENCY_DECAY_SQL = f"exp(-recency_days / {CHURN_DAYS})"
_FEATURE_EXPRS = {
    "orders": "frequency",
    "spend": "total_monetary",
    "freshness": _RECENCY_DECAY_SQL,
    "fresh_orders": f"frequency * {_RECENCY_DECAY_SQL}",
    "fresh_spend": f"total_monetary * {_RECENCY_DECAY_SQL}",
}
_RIDGE_PENALTY = 0.01


def predict_future_spend(
    snapshots: DataFrame, run_log: RunLog, *, holdout_start: date = SNAPSHOT_DATES[-1]
) -> DataFrame:
    """Train on the snapshots before `holdout_start`, log the run, and predict `future_spend` for all snapshots.

    The model is linear, so it fits in a single pass at any data size. `snapshots` is read multiple times.
    """
    split_df = time_split(snapshots, "snapshot_date", holdout_start)
    feature_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in _FEATURE_EXPRS.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURE_EXPRS), outputCol="features"),
        LinearRegression(
            labelCol="future_spend", solver="normal", regParam=_RIDGE_PENALTY
        ),
    ]
    regression = RegressionPipeline(
        stages, ["snapshot_date", "customer_unique_id"], "predicted_spend", floor=0.0
    )
    run = Run(
        EXPERIMENT,
        "linear_spend",
        {"regParam": _RIDGE_PENALTY, "holdout_start": holdout_start},
    )
    predictions = regression.run(split_df, run_log, run, ARTIFACT)
    return predictions.select(
        "snapshot_date",
        "customer_unique_id",
        "split",
        "future_spend",
        "predicted_spend",
    )
