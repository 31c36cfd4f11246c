"""Tests for recommender training, persistence and tuning, evaluated on held-out interactions."""

import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shoplore.operators.kernels import solve_block
from shoplore.plans.engagement.interactions import MATRIX_TABLE
from shoplore.plans.recommendations import queries
from shoplore.plans.tracking.runs import RunLog
from shoplore.runtime import materialize
from shoplore.sources.lakehouse import Lakehouse
from tests.comparing import assert_as_defined

INTERACTIONS_SCHEMA = (
    "customer_unique_id string, product_id string, interaction_strength bigint"
)


def collect_vectors(df, id_column):
    pdf = df.toPandas()
    return {
        entity_id: index for index, entity_id in enumerate(pdf[id_column])
    }, np.stack(pdf.features).astype(float)


def compute_relative_loss(user_vectors, item_vectors, split_df):
    """Return the implicit-feedback loss on the training pairs, relative to the loss of all-zero factors."""
    (user_index, user_factors), (item_index, item_factors) = user_vectors, item_vectors
    train_pdf = split_df.where("split = 'train'").toPandas()
    assert set(user_index) == set(train_pdf.customer_unique_id) and set(
        item_index
    ) == set(train_pdf.product_id)
    assert (
        user_factors.shape[1] == item_factors.shape[1] == 10
        and user_factors.min() >= 0
        and item_factors.min() >= 0
    )

    positives = train_pdf[train_pdf.interaction_strength > 0]
    scores = (
        user_factors[positives.customer_unique_id.map(user_index)]
        * item_factors[positives.product_id.map(item_index)]
    ).sum(1)
    confidence = 1 + positives.interaction_strength
    loss = ((user_factors.T @ user_factors) * (item_factors.T @ item_factors)).sum() + (
        confidence * (1 - scores) ** 2 - scores**2
    ).sum()
    return loss / confidence.sum()


@pytest.fixture(scope="module")
def lopsided_likes(spark):
    """Return skewed interactions in which user 0 and product 0 each account for a third of the pairs."""
    key_exprs = (
        "if(id % 3 = 0, 0, 1 + id % 997) AS person",
        "if(id % 3 = 1, 0, 1 + id % 1009) AS product",
    )
    return materialize(
        spark.range(2900).selectExpr(*key_exprs, "1 + id % 5 AS interaction_strength")
    )


def get_max_block_size(layout_df):
    return layout_df.groupBy("block").count().agg(F.max("count")).first()[0]


def test_solve_block_does_not_hold_sums_for_all_keys_in_memory():
    keys = np.arange(200_000)
    factors = np.random.default_rng(1).random((50, 10), np.float32)
    ratings = pa.table(
        {
            "key": keys,
            "partner": keys % 50,
            "strength": 1 + keys % 5,
            "is_split": keys == 7,
        }
    )
    vectors = pa.table({"key": range(50), "features": list(factors)})
    tracemalloc.start()
    try:
        result = solve_block(
            ratings, vectors, (factors.T @ factors)[np.triu_indices(10)], 0.1, 1
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes + result.nbytes < len(keys) * 66 * 8
    features, terms = (result[name].combine_chunks() for name in ("features", "terms"))
    assert features[50:].equals(features[:-50])
    assert terms.value_parent_indices().to_pylist() == [7] * 66
