"""Deterministic splits and samples based on row keys and a seed, independent of row order and file layout."""

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, when

from shoplore.functions.draws import uniform
from shoplore.operators.ranking import with_row_number
from shoplore.rules import SEED, TEST_FRACTION


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train").alias("split")


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter("split = 'train'")


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter("split = 'test'")


def split_sizes(df: DataFrame) -> dict[str, int]:
    """Return the training and test row counts."""
    sizes_df = df.selectExpr(
        "count_if(split = 'train') AS train_rows",
        "count_if(split = 'test') AS test_rows",
    )
    return sizes_df.first().asDict()


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Add a `split` column that is "test" with probability `test_fraction` and "train" otherwise, without a shuffle."""
    return df.select("*", _split_label(uniform("split", seed, *keys) < test_fraction))


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    stratum_col: str,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED
) -> DataFrame:
    """Add a `split` column so that each stratum's test count differs from its target by less than one row.

    Uses systematic sampling: rows are ordered by stratum, then randomly within each stratum. A row is assigned to the
    test split whenever floor(row number * `test_fraction`) increases.
    """
    fraction = Fraction(str(test_fraction))
    numbered_df = with_row_number(
        df, [stratum_col, uniform("split", seed, *keys), *keys], "_place", first=1
    )
    is_test = (
        col("_place") * fraction.numerator % fraction.denominator < fraction.numerator
    )
    return numbered_df.select(*df.columns, _split_label(is_test))


def time_split(df: DataFrame, date_col: str, holdout_start: date) -> DataFrame:
    """Add a `split` column that is "test" where `date_col` is on or after `holdout_start` and "train" otherwise."""
    return df.select("*", _split_label(col(date_col) >= lit(holdout_start)))


def exact_sample(df: DataFrame, key: str, size: int, *, seed: int = SEED) -> DataFrame:
    """Sample `size` distinct keys, or all keys if there are fewer, and return one row per key.

    Selects the keys with the smallest random draws, so duplicate rows do not increase a key's probability. Draws well
    above the expected cutoff are filtered out during the scan, so only about `size` rows are shuffled.
    """
    draws_df = df.filter(col(key).isNotNull()).withColumn(
        "_draw", uniform("sample", seed, key)
    )
    approx_key_count = draws_df.agg(approx_count_distinct(key)).first()[0]
    threshold = (1.3 * size + 6 * math.sqrt(size) + 1) / max(approx_key_count, 1)
    while True:
        candidates_df = draws_df.filter(col("_draw") < threshold).dropDuplicates([key])
        if threshold >= 1 or candidates_df.count() >= size:
            return candidates_df.orderBy("_draw", key).limit(size).drop("_draw")
        threshold *= 2
