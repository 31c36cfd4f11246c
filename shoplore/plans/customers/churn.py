"""Churn model: gradient-boosted trees that identify churned customers from spending features."""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from shoplore.operators.fitting import fit
from shoplore.operators.metrics import area_under_roc
from shoplore.operators.sampling import (
    get_test_split,
    random_split,
    split_sizes,
    get_train_split,
)
from shoplore.operators.scaling import standardize_features
from shoplore.plans.customers.features import CUSTOMER_360_TABLE
from shoplore.plans.tracking.runs import Run, RunLog
from shoplore.rules import SEED, HIGH_VALUE_SPEND_THRESHOLD
from shoplore.runtime import literal_rows
from shoplore.sources.tables import Database

EXPERIMENT = "churn_prediction"
ARTIFACT = "churn-model"
PREDICTIONS_TABLE = "churn_predictions"

# Recency and dates define the label, so using them as features would cause target leakage.
FEATURES = ("frequency", "total_monetary", "avg_basket_value", "total_items_bought")
LABEL = "churn_risk_label"

NUM_TREES = 20
MAX_DEPTH = 5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChurnTrainingResult:
    """The customers with their `split`, the logged run, and the fitted model (None if the training set is empty)."""

    customers: DataFrame
    run: Run
    model: PipelineModel | None


def filter_complete_customers(features: DataFrame) -> DataFrame:
    """Return the `customer_360` rows with no missing features, which requires at least one valid price."""
    return features.filter("total_monetary IS NOT NULL")


def scale_features(features: DataFrame) -> DataFrame:
    """Return the label and feature z-scores, computed over all customers with complete features."""
    feature_cols = {f"{name}_z": col(name) for name in FEATURES}
    return standardize_features(
        filter_complete_customers(features), feature_cols
    ).select("customer_id", *feature_cols, LABEL)


def single_feature_auc(features: DataFrame) -> DataFrame:
    """Compute each feature's univariate AUC. A value near 1 indicates leakage; near 0.5, no signal."""
    return area_under_roc(
        features, LABEL, [*FEATURES, "recency_days"]
    ).withColumnRenamed("column_name", "feature")


def score(model: PipelineModel | None, customers: DataFrame) -> DataFrame:
    """Add `churn_probability` and a 0/1 `prediction`. If `model` is None, they default to 0.5 and 0."""
    if model is None:
        scored = customers.withColumn("churn_probability", lit(0.5))
    else:
        probability = vector_to_array("probability")[1].alias("churn_probability")
        scored = model.transform(customers).select(*customers.columns, probability)
    return scored.withColumn("prediction", expr("int(churn_probability > 0.5)"))


def train(
    features: DataFrame,
    run_log: RunLog,
    *,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    run_id: str | None = None,
) -> ChurnTrainingResult:
    """Fit the scaler and classifier on a random 80% of the complete rows, save the model, and log the run.

    The logged metrics are the train and test sizes, the exact test AUC and the feature importances.
    """
    customers = random_split(filter_complete_customers(features), ["customer_id"])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        GBTClassifier(labelCol=LABEL, maxIter=trees, maxDepth=max_depth, seed=SEED),
    ]
    run = Run(
        EXPERIMENT, "boosted_churn", {"maxIter": trees, "maxDepth": max_depth}, run_id
    )
    model = fit(Pipeline(stages=stages), get_train_split(customers), ["customer_id"])
    run_log.save_model(run, ARTIFACT, model)

    test_metrics = area_under_roc(
        score(model, get_test_split(customers)), LABEL, ["churn_probability"]
    ).first()
    importances = (
        model.stages[-1].featureImportances.toArray()
        if model
        else [0.0] * len(FEATURES)
    )
    run.metrics.update(split_sizes(customers), auc=test_metrics.auc)
    run.metrics.update(
        {
            f"importance_{name}": float(importance)
            for name, importance in zip(FEATURES, importances)
        }
    )
    run_log.record(run)
    return ChurnTrainingResult(customers, run, model)


def build_report(result: ChurnTrainingResult) -> DataFrame:
    """Return one row per feature with its importance, plus the run's row counts and test AUC."""
    metrics = result.run.metrics
    run_summary = {
        "customer_count": metrics["train_rows"] + metrics["test_rows"],
        "test_count": metrics["test_rows"],
        "test_auc": metrics["auc"],
    }
    return literal_rows(
        result.customers.sparkSession,
        [
            {
                "feature": name,
                "importance": metrics[f"importance_{name}"],
                **run_summary,
            }
            for name in FEATURES
        ],
        "feature string, importance double, customer_count bigint, test_count bigint, test_auc double",
    )


def filter_high_value_at_risk(
    scored: DataFrame, *, valuable_spend: float = HIGH_VALUE_SPEND_THRESHOLD
) -> DataFrame:
    """Return the customers predicted to churn whose total spend exceeds `valuable_spend`."""
    at_risk = scored.filter(
        (col("prediction") == 1) & (col("total_monetary") > valuable_spend)
    )
    return at_risk.select(
        "customer_id", "total_monetary", "recency_days", "churn_probability"
    )


def get_top_spenders(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` at-risk customers by total spend."""
    return predictions.orderBy(desc("total_monetary"), "customer_id").limit(limit)


def refresh_predictions(
    gold: Database,
    run_log: RunLog,
    *,
    valuable_spend: float = HIGH_VALUE_SPEND_THRESHOLD,
    run_id: str | None = None,
) -> DataFrame:
    """Run the churn job: train on the feature table, score customers, and write the high-value ones at risk."""
    result = train(gold.read(CUSTOMER_360_TABLE), run_log, run_id=run_id)
    at_risk = filter_high_value_at_risk(
        score(result.model, result.customers), valuable_spend=valuable_spend
    )
    predictions = gold.table(PREDICTIONS_TABLE).overwrite(at_risk)
    for customer in get_top_spenders(predictions).collect():
        _log.info(
            "At risk: %s spent %.2f, last bought %s days ago, leaves with probability %.4f",
            *customer,
        )
    return predictions
