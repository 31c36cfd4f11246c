"""Operators for time series already aggregated to one row per day or week.

Series length is bounded by the date range regardless of input volume, so a window can safely span a whole series.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
)


def series_window(date_col: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by the `by` columns and ordered by `date_col`."""
    return Window.partitionBy(*by).orderBy(date_col)


def fill_gaps(
    df: DataFrame,
    date_col: str,
    step: timedelta,
    *,
    through: date | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add zero-filled rows for missing periods, from each series' first date to its last, or to `through` if later."""
    measure_cols = [name for name in df.columns if name != date_col and name not in by]
    last_gap_date = date_sub(
        lead(date_col).over(series_window(date_col, by)), step.days
    )
    gap_end = greatest(date_col, coalesce(last_gap_date, lit(through).cast("date")))
    periods = posexplode(
        sequence(date_col, "_gap_end", expr(f"INTERVAL {step.days} DAYS"))
    )
    return (
        df.withColumn("_gap_end", gap_end)
        .select(*by, *measure_cols, periods.alias("_step", date_col))
        .selectExpr(
            *by,
            date_col,
            *[f"if(_step = 0, {name}, 0) AS {name}" for name in measure_cols],
        )
        .fillna(0, measure_cols)
    )
