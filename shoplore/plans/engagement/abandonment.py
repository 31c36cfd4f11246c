"""Cart abandonment model: predicts the abandonment probability of a cart addition from the person's prior activity."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros, when

from shoplore.functions.dates import WEEK, midnight
from shoplore.operators.fitting import fit, with_prediction
from shoplore.operators.metrics import area_under_roc
from shoplore.operators.running import with_preceding_aggregates
from shoplore.operators.sampling import get_test_split, split_sizes, get_train_split
from shoplore.plans.engagement.interactions import PAIR_KEYS
from shoplore.plans.engagement.journeys import cart_outcomes
from shoplore.plans.orders import deduplicate_orders, with_person
from shoplore.plans.tracking.runs import Run, RunLog
from shoplore.rules import HOLDOUT_START, SALES_CUTOFF, SEED
from shoplore.runtime import materialize
from shoplore.sources.tables import Database

EXPERIMENT = "cart_abandonment"
ARTIFACT = "cart-abandonment-model"
SCORES_TABLE = "cart_abandonment_scores"

FEATURES = ("prior_events", "prior_product_events", "prior_orders")
SCORE_COLUMN = "abandon_probability"

# Trees differ only by per-node feature sampling. With bootstrapping, a tree could get no rows and would predict 0.
FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 5,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "2",
    "bootstrap": False,
}

# Buckets span 2^32 microseconds, so a task sorts about 72 minutes of one person's history.
_TIME_BUCKET_BITS = 32


def cart_features(
    orders: DataFrame, items: DataFrame, customers: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each cart addition with its outcome and the person's prior event, same-product event and order counts.

    Counts cover the full history strictly before the addition. Rows are deduplicated, and those with a null
    timestamp are dropped.
    """
    person_key = "customer_unique_id"
    valid_events = events.dropna(subset=[person_key, "event_timestamp"])
    deduped_events = materialize(
        valid_events.select(
            "event_id", *PAIR_KEYS, "event_type", "event_timestamp"
        ).distinct()
    )
    event_history = deduped_events.selectExpr(
        *PAIR_KEYS, "event_timestamp AS added_at", "false AS is_order"
    )
    order_history = with_person(
        deduplicate_orders(orders).filter("purchased_at IS NOT NULL"), customers
    )
    history = event_history.drop("product_id").union(
        order_history.selectExpr(person_key, "purchased_at", "true")
    )

    is_order = col("is_order")
    person_counts = _count_prior_rows(
        history, [person_key], {"prior_events": ~is_order, "prior_orders": is_order}
    )
    product_counts = _count_prior_rows(
        event_history.filter("product_id IS NOT NULL"),
        PAIR_KEYS,
        {"prior_product_events": ~is_order},
    )
    return (
        cart_outcomes(orders, items, customers, deduped_events)
        .join(person_counts, [person_key, "added_at"])
        .join(product_counts, [*PAIR_KEYS, "added_at"])
        .select("event_id", "added_at", *FEATURES, "abandoned")
    )


def refresh_scores(
    features: DataFrame,
    gold: Database,
    run_log: RunLog,
    *,
    holdout_start: date = HOLDOUT_START,
    cutoff: date = SALES_CUTOFF,
) -> DataFrame:
    """Train on the pre-holdout `cart_features`, save the model, log its test AUC and write every addition's score.

    A label is known only a week after the addition. The training set therefore ends a week before `holdout_start` to
    prevent leakage, and the test set a week before order data becomes incomplete at `cutoff`. The score is the mean
    abandonment rate in the random forest's matching leaves, or null if the training set is empty.
    """
    added_at = col("added_at")
    is_test = (added_at >= midnight(holdout_start)) & (
        added_at < midnight(cutoff - WEEK)
    )
    split = (
        when(added_at < midnight(holdout_start - WEEK), "train")
        .when(is_test, "test")
        .otherwise("unused")
    )
    additions = materialize(
        features.withColumns({"split": split, "label": col("abandoned").cast("int")})
    )

    run = Run(
        EXPERIMENT,
        "probability_forest",
        {**FOREST_PARAMS, "holdout_start": holdout_start, "cutoff": cutoff},
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    pipeline = Pipeline(
        stages=[assembler, RandomForestRegressor(seed=SEED, **FOREST_PARAMS)]
    )
    model = fit(pipeline, get_train_split(additions), ["event_id"])
    run_log.save_model(run, ARTIFACT, model)

    scored = with_prediction(model, additions, SCORE_COLUMN)
    run.metrics.update(
        split_sizes(additions),
        auc=area_under_roc(get_test_split(scored), "label", [SCORE_COLUMN]).first().auc,
    )
    run_log.record(run)
    return gold.table(SCORES_TABLE).overwrite(scored.drop("label"))


def _count_prior_rows(
    history: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the earlier rows that match each condition, per key and timestamp.

    Rows with the same key and timestamp are pre-aggregated into one before the sort.
    """
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    timestamp_counts = history.groupBy(*keys, "added_at").agg(*count_exprs)
    count_cols = {name: col(name) for name in conditions}
    prior_counts = with_preceding_aggregates(
        timestamp_counts,
        keys,
        unix_micros("added_at"),
        count_cols,
        F.sum,
        slot_bits=_TIME_BUCKET_BITS,
    )
    return prior_counts.fillna(0, list(conditions))
