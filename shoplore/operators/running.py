"""Running aggregates that handle high-cardinality and skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, shiftright

from shoplore.operators.temporal import Aggregate


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    values: Mapping[str, Column],
    aggregate: Aggregate,
    *,
    slot_bits: int,
) -> DataFrame:
    """Add a column per entry in `values`, aggregated over rows with the same key and a strictly smaller `order_by`.

    `aggregate` must be `F.sum`, `F.min` or `F.max`, and yields null if there are no preceding rows. `order_by` must be
    a non-null long. Each key is split into buckets of 2 ** `slot_bits` consecutive `order_by` values, which are sorted
    in parallel. Only one row per bucket is combined to compute the initial values of later buckets. `df` is read twice.
    """
    bucket_cols = {
        "_slot": shiftright(order_by, slot_bits),
        "_offset": order_by.bitwiseAND((1 << slot_bits) - 1),
    }
    bucketed_df = df.withColumns({**bucket_cols, **values})

    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values_df = (
        bucketed_df.groupBy(*keys, "_slot")
        .agg(*[aggregate(name).alias(name) for name in values])
        .withColumns({name: aggregate(name).over(preceding_buckets) for name in values})
        .dropna(how="all", subset=list(values))
        .withColumn("_offset", lit(-1).cast("long"))
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_slot")
        .orderBy("_offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.unionByName(initial_values_df, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(preceding_rows) for name in values})
        .filter("_offset >= 0")
        .drop(*bucket_cols)
    )
