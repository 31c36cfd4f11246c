"""Exact global ranks, running totals and quantiles without an unpartitioned window.

Rows are range-partitioned and each partition is processed by its own task. Only the per-partition totals are
combined, to compute each partition's starting offset. Range bounds are sampled and vary between evaluations, so the
partitioned data is materialized before it is read twice.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from shoplore.runtime import materialize

# `monotonically_increasing_id` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, *, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `first`. `order_by` must uniquely identify each row."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    partitioned_df = materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_within": local_index})
    )
    sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=first,
    )
    row_number = expr(f"array({', '.join(map(str, offsets))})[_slice] + _within")
    return partitioned_df.select(*df.columns, row_number.alias(output_col))


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    name: str,
    *,
    groups: Sequence[str],
    few_groups: bool = True,
) -> DataFrame:
    """Add column `name` with the sum of `weight_col` over rows in the same group with a smaller `value_col`.

    `df` must have one row per group and value. Groups may be any size. Partition offsets are broadcast only if
    `few_groups` is set; otherwise the join uses the shuffle that the window already requires.
    """
    ranged_df = materialize(
        df.repartitionByRange(*groups, value_col).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = [*groups, "_slice"]
    # Groups are contiguous, so the number of offsets is at most the number of partitions plus groups.
    offsets_df = (
        ranged_df.groupBy(keys)
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *keys,
            _sum_preceding(
                weight_col, Window.partitionBy(*groups).orderBy("_slice")
            ).alias("_start"),
        )
    )
    total = col("_start") + _sum_preceding(
        weight_col, Window.partitionBy(keys).orderBy(value_col)
    )
    return ranged_df.join(
        broadcast(offsets_df) if few_groups else offsets_df, keys
    ).select(*df.columns, total.alias(name))


def _sum_preceding(weight_col: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def unpivot_values(
    df: DataFrame, columns: Sequence[str], *, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the numeric `columns` into (`column_name`, `value`) rows, dropping null values."""
    numeric_df = df.selectExpr(
        *keep, *[f"double({name}) AS {name}" for name in columns]
    )
    return numeric_df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )


def get_order_statistics(
    df: DataFrame, positions: Mapping[str, Sequence[int]]
) -> dict[str, list[float]]:
    """Return each column's values at the given zero-based positions in ascending order, ignoring nulls."""
    counts_df = (
        unpivot_values(df, list(positions)).groupBy("column_name", "value").count()
    )
    ranked_df = with_exclusive_prefix_sum(
        counts_df, "value", "count", "below", groups=["column_name"]
    )
    ranks = sorted(
        {
            position
            for column_positions in positions.values()
            for position in column_positions
        }
    )
    stats_df = ranked_df.withColumn("place", explode(lit(ranks))).filter(
        "place BETWEEN below AND below + count - 1"
    )
    values = {(row.column_name, row.place): row.value for row in stats_df.collect()}
    return {
        name: [values[name, position] for position in positions[name]]
        for name in positions
    }


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the linearly interpolated quantile of a column, or None if it has no non-null values.

    Spark's `percentile` returns the same result but collects every distinct value in a single task.
    """
    count = df.filter(col(column).isNotNull()).count()
    if not count:
        return None
    position = Fraction(str(probability)) * (count - 1)
    lower, upper = get_order_statistics(
        df, {column: [math.floor(position), math.ceil(position)]}
    )[column]
    return lower + (upper - lower) * float(position - math.floor(position))
