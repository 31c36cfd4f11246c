"""Model quality as plain aggregates. Where MLlib's evaluators fail or give NaN, these give null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from shoplore.operators.ranking import unpivot_values, with_exclusive_prefix_sum
from shoplore.runtime import literal_rows


def _mean_squared_error(actual: str, predicted: str) -> Column:
    return avg(F.pow(col(predicted).cast("double") - col(actual), 2))


def rmse(actual: str, predicted: str) -> Column:
    """Aggregate: the root of the mean squared error."""
    return sqrt(_mean_squared_error(actual, predicted))


def r_squared(actual: str, predicted: str) -> Column:
    """Aggregate: the share of the variance of `actual` that is explained. Null if `actual` is constant."""
    return when(
        F.min(actual) < F.max(actual),
        1 - _mean_squared_error(actual, predicted) / var_pop(actual),
    )


def regression_metrics(
    rows: DataFrame, actual: str, predicted: str
) -> dict[str, float | None]:
    """R-squared and RMSE of some predictions."""
    return (
        rows.agg(
            r_squared(actual, predicted).alias("r2"),
            rmse(actual, predicted).alias("rmse"),
        )
        .first()
        .asDict()
    )


def area_under_roc(rows: DataFrame, label: str, scores: Sequence[str]) -> DataFrame:
    """The exact AUC of each score column against a 0/1 label: `column_name`, `positives`, `negatives`, `auc`.

    It is the share of positive-negative pairs in which the positive scores higher, ties counting half. The pairs are
    counted, not formed: each distinct score needs only the number of negatives below it.
    """
    counts = (
        unpivot_values(rows, scores, keep=[label])
        .groupBy("column_name", "value")
        .agg(
            count_if(col(label) == 1).alias("positives"),
            count_if(col(label) == 0).alias("negatives"),
        )
    )
    ranked = with_exclusive_prefix_sum(
        counts, "value", "negatives", "negatives_below", groups=["column_name"]
    )
    names = literal_rows(
        rows.sparkSession,
        [{"column_name": name} for name in scores],
        "column_name string",
    )
    won_pairs = F.sum(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    )
    return (
        ranked.unionByName(names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("positives")).alias("positives"),
            zeroifnull(F.sum("negatives")).alias("negatives"),
            try_divide(
                won_pairs, F.sum("positives").cast("double") * F.sum("negatives")
            ).alias("auc"),
        )
    )
