"""Tests for product similarity with missing values and duplicate rows."""

import math

from shoplore.plans.engagement.interactions import aggregate_scores
from shoplore.plans.recommendations.affinity import similar_products
from tests.comparing import assert_rows_equal


def test_similarity_ignores_missing_values_and_non_positive_scores(spark):
    # All rows are synthetic test data.
    valid_rows = [
        ("ann", "a", 1),
        ("ann", "a", 1),
        ("ann", "b", 3),
        ("bo", "b", 5),
        ("cy", "alone", 1),
    ]
    invalid_rows = [
        (None, "a", 1),
        (None, "b", 1),
        ("ann", None, 1),
        ("ann", "nan", 1),
        ("bo", "a", 0),
        ("cy", "a", None),
    ]
    scores_df = spark.createDataFrame(
        valid_rows + invalid_rows,
        "customer_unique_id string, product_id string, score int",
    )
    cosine = 1 / math.sqrt(2)
    assert_rows_equal(
        similar_products(aggregate_scores(scores_df)),
        [("a", 1, "b", 1, cosine), ("b", 1, "a", 1, cosine)],
    )
    assert_rows_equal(similar_products(aggregate_scores(scores_df.limit(0))), [])
