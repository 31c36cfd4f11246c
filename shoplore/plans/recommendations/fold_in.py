"""Fold-in of factor vectors for users who were not in the model's training data."""

from pyspark.sql import DataFrame

from shoplore.operators.least_squares import best_vectors
from shoplore.plans.engagement.interactions import filter_positive_pairs
from shoplore.plans.recommendations.model import FactorModel
from shoplore.plans.recommendations.training import Settings


def fold_in(
    model: FactorModel,
    matrix: DataFrame,
    *,
    regularization: float = Settings.regularization
) -> DataFrame:
    """Return the optimal non-negative factor vector and its loss for each new user.

    Only users with a positive interaction with a product in the model are included. This is the user update of one
    training iteration, with the product factors held fixed.
    """
    user_key = "customer_unique_id"
    new_user_pairs = (
        filter_positive_pairs(matrix)
        .dropna(subset=user_key)
        .join(model.persons, user_key, "left_anti")
    )
    user_factors = best_vectors(
        new_user_pairs,
        user_key,
        model.products,
        "product_id",
        rank=model.rank,
        regularization=regularization,
    )
    return user_factors.withColumnRenamed("liked", "liked_products")
