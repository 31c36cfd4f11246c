"""Customer retention reports. Most read `features`, the `customer_360` rows, more than once."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lit,
    percentile_approx,
    when,
)

from shoplore.operators.ranking import (
    exact_quantile,
    get_order_statistics,
    with_row_number,
)

# Whales are customers in the top spend decile.
WHALE_QUANTILE = 0.9

# Inclusive upper bounds of the bands; the last band is open-ended.
RECENCY_BANDS = (30, 90, 180)
FREQUENCY_BANDS = (1, 5)

# The approximate quantile has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def _band_label(column: str, lower_bound: int, upper_bounds: Sequence[int]) -> Column:
    value = col(column)
    label = when(value.isNull(), "unknown")
    for upper in upper_bounds:
        label = label.when(
            value <= upper,
            f"{lower_bound}-{upper}" if lower_bound < upper else str(upper),
        )
        lower_bound = upper + 1
    return label.otherwise(f"{lower_bound}+")


def _risk_band_columns(
    recency_bands: Sequence[int], frequency_bands: Sequence[int]
) -> list[Column]:
    return [
        _band_label("recency_days", 0, recency_bands).alias("recency_band"),
        _band_label("frequency", 1, frequency_bands).alias("frequency_band"),
    ]


def risk_distribution(
    features: DataFrame,
    *,
    recency_bands: Sequence[int] = RECENCY_BANDS,
    frequency_bands: Sequence[int] = FREQUENCY_BANDS,
) -> DataFrame:
    """Aggregate customer count, customer share, at-risk count and revenue by recency and frequency band."""
    band_totals = features.groupBy(
        _risk_band_columns(recency_bands, frequency_bands)
    ).agg(
        expr("count(*) AS customer_count"),
        expr("count_if(churn_risk_label = 1) AS at_risk_count"),
        expr("zeroifnull(sum(total_monetary)) AS total_revenue"),
    )
    global_window = Window.partitionBy()
    share = (col("customer_count") / F.sum("customer_count").over(global_window)).alias(
        "customer_share"
    )
    return band_totals.select(
        "recency_band",
        "frequency_band",
        "customer_count",
        share,
        "at_risk_count",
        "total_revenue",
    )


def backtest_risk_bands(
    snapshots: DataFrame,
    *,
    recency_bands: Sequence[int] = RECENCY_BANDS,
    frequency_bands: Sequence[int] = FREQUENCY_BANDS,
) -> DataFrame:
    """Compute observed churn rate and mean future spend per snapshot and band, to check that bands separate risk."""
    return snapshots.groupBy(
        "snapshot_date", *_risk_band_columns(recency_bands, frequency_bands)
    ).agg(
        expr("count(*) AS persons"),
        expr("avg(churned) AS churn_rate"),
        expr("avg(future_spend) AS avg_future_spend"),
    )


def find_at_risk_whales(
    features: DataFrame, *, quantile: float = WHALE_QUANTILE, exact: bool = True
) -> DataFrame:
    """Return at-risk customers whose spend is at or above the given quantile of all customers' spend.

    With `exact=False` the threshold is an approximate quantile, which needs a single scan instead of a sort.
    """
    spenders = features.dropna(subset=["customer_id", "total_monetary"])
    if exact:
        threshold = lit(exact_quantile(spenders, "total_monetary", quantile)).cast(
            "double"
        )
    else:
        threshold = spenders.agg(
            percentile_approx("total_monetary", quantile, _SKETCH_ACCURACY)
        ).scalar()
    return (
        spenders.withColumn("spend_threshold", threshold)
        .filter("churn_risk_label = 1 AND total_monetary >= spend_threshold")
        .select(
            "customer_id",
            "total_monetary",
            "frequency",
            "recency_days",
            "spend_threshold",
        )
    )


def build_call_list(
    features: DataFrame, customers: DataFrame, *, quantile: float = WHALE_QUANTILE
) -> DataFrame:
    """Assign each at-risk whale a call priority, highest spend first, and join their person id and location."""
    priority_order = [desc("total_monetary"), desc("recency_days"), "customer_id"]
    contact_cols = ["customer_unique_id", "customer_city", "customer_state"]
    return (
        with_row_number(
            find_at_risk_whales(features, quantile=quantile),
            priority_order,
            "call_priority",
            first=1,
        )
        .join(customers, "customer_id", "left")
        .select(
            "customer_id",
            "call_priority",
            "total_monetary",
            "recency_days",
            *contact_cols,
        )
    )


def rfm_scores(features: DataFrame, *, num_bins: int = 5) -> DataFrame:
    """Score customers from 1 to `num_bins` on recency, frequency and spend, by the fraction ranked strictly lower.

    Ties get equal scores. A score increases just above each quantile, so a few exact cut points replace a full
    ranking, and the customer rows themselves are neither sorted nor shuffled.
    """
    rfm_values = features.dropna(
        subset=["customer_id", "total_monetary", "recency_days"]
    ).selectExpr(
        "customer_id",
        "-recency_days AS recency_score",
        "frequency AS frequency_score",
        "total_monetary AS monetary_score",
    )
    score_cols = rfm_values.columns[1:]
    row_count = rfm_values.count()
    positions = [math.ceil(row_count * i / num_bins) - 1 for i in range(1, num_bins)]
    cut_points = (
        get_order_statistics(rfm_values, dict.fromkeys(score_cols, positions))
        if row_count
        else dict.fromkeys(score_cols, ())
    )
    scores = {
        name: sum(((col(name) > cut).cast("int") for cut in cut_points[name]), lit(1))
        for name in score_cols
    }
    return rfm_values.withColumns(scores).withColumn(
        "rfm_code", concat_ws("", *score_cols)
    )
