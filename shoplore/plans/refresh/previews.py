"""Post-refresh previews: the first rows of the stored tables, the weekly charts and the model metrics."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    min_by,
    row_number,
    struct,
    to_json,
)

from shoplore.plans.customers import churn
from shoplore.plans.customers.features import CUSTOMER_360_TABLE
from shoplore.plans.ingest.silver import CLICKSTREAM, ORDER_ITEMS, ORDERS
from shoplore.plans.recommendations.training import RECOMMENDATIONS_TABLE
from shoplore.plans.sales import forecasts
from shoplore.plans.sales.totals import weekly_sales
from shoplore.plans.tracking.runs import RunLog, newest_first
from shoplore.rules import HOLDOUT_START, SALES_CUTOFF
from shoplore.runtime import materialize
from shoplore.sources.lakehouse import Lakehouse

# The metrics to log for each experiment, with their number of decimal places.
_METRIC_DECIMALS = {
    churn.EXPERIMENT: {
        "auc": 4,
        **{f"importance_{name}": 4 for name in churn.FEATURES},
    },
    forecasts.EXPERIMENT: {"r2": 4, "rmse": 2},
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_log = logging.getLogger(__name__)


def show_previews(
    lake: Lakehouse, *, cutoff: date = SALES_CUTOFF, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Log the previews of a refreshed lakehouse and its latest metrics, and return the previewed rows.

    Nulls sort last and all columns act as tie-breakers, so previews are deterministic regardless of file layout.
    """
    silver, gold = lake.silver, lake.gold
    weekly_df = materialize(
        weekly_sales(
            silver.read(ORDERS.name), silver.read(ORDER_ITEMS.name), cutoff=cutoff
        )
    )
    chart_df = forecasts.actual_vs_forecast(
        weekly_df, gold.read(forecasts.FORECASTS_TABLE), holdout_start=holdout_start
    )
    asc, desc = asc_nulls_last, desc_nulls_last
    by_spend = [desc("total_monetary"), asc("customer_id")]
    by_user = [asc("customer_unique_id"), desc("prediction"), asc("product_id")]
    previews = [
        build_preview(
            "silver_clickstream",
            silver.read(CLICKSTREAM.name),
            [asc("event_id")],
            "event_id",
            10,
        ),
        build_preview(
            CUSTOMER_360_TABLE,
            gold.read(CUSTOMER_360_TABLE),
            by_spend,
            "customer_id",
            5,
        ),
        build_preview(
            churn.PREDICTIONS_TABLE,
            gold.read(churn.PREDICTIONS_TABLE),
            by_spend,
            "customer_id",
            10,
        ),
        build_preview(
            RECOMMENDATIONS_TABLE,
            gold.read(RECOMMENDATIONS_TABLE),
            by_user,
            "customer_unique_id",
            10,
        ),
        build_preview("weekly_sales", weekly_df, [asc("year"), asc("week_of_year")]),
        build_preview("revenue_actual_vs_forecast", chart_df, [asc("week_start_date")]),
    ]
    combined_df = materialize(reduce(DataFrame.unionByName, previews)).orderBy(
        "preview_name", "row_position"
    )
    for row in combined_df.collect():
        _log.info("%s %d: %s", row.preview_name, row.row_position, row.row_json)
    _log_metrics(RunLog.of(lake).table.read())
    return combined_df


def build_preview(
    name: str,
    df: DataFrame,
    order_by: Sequence[Column],
    id_column: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the first `limit` rows as JSON, numbered from 1. Omit `limit` only for tables with one row per week."""
    sort_keys = [*order_by, *map(asc_nulls_last, df.columns)]
    preview_df = df if limit is None else df.orderBy(sort_keys).limit(limit)
    week_start = (
        col("week_start_date") if "week_start_date" in df.columns else lit(None)
    )
    return preview_df.select(
        lit(name).alias("preview_name"),
        row_number().over(Window.orderBy(sort_keys)).alias("row_position"),
        (col(id_column) if id_column else lit(None)).cast("string").alias("row_id"),
        week_start.cast("date").alias("week_start_date"),
        to_json(struct(df.columns), _JSON_OPTIONS).alias("row_json"),
    )


def _log_metrics(runs: DataFrame) -> None:
    runs_by_experiment = runs.filter(col("experiment").isin(*_METRIC_DECIMALS)).groupBy(
        "experiment"
    )
    for experiment, metrics in sorted(
        runs_by_experiment.agg(min_by("run_metrics", newest_first())).collect()
    ):
        for name, value in metrics or []:
            if name in _METRIC_DECIMALS[experiment] and value is not None:
                _log.info(
                    "%s %s: %.*f",
                    experiment,
                    name,
                    _METRIC_DECIMALS[experiment][name],
                    value,
                )
