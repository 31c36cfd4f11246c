"""Time-based joins and aggregations that handle skewed keys.

A range join compares every pair of rows within a key, and a window partitioned by key sorts a hot key in a single
task. These operators avoid generating pairs and split each key's rows into time buckets that are processed in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from shoplore.functions.dates import MINUTE, shift_timestamp, time_bucket

Aggregate = Callable[[Column | str], Column]

# A key's time bucket is considered skewed, and too large for a single task, above this row count.
MAX_BUCKET_ROWS = 10_000

# Only the N largest skewed buckets are broadcast, as one integer each. Any other bucket holds under 1/N of all rows.
MAX_CROWDED_SLOTS = 100_000


def asof_join_forward(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    target_time: str,
    *,
    within: timedelta,
    slot: timedelta = MINUTE,
) -> DataFrame:
    """As-of join each probe to the earliest target with the same key in [`probe_time`, `probe_time` + `within`].

    Ties are broken by the remaining target columns in ascending order. Target columns are null for unmatched probes.
    Keys and timestamps must not be null.
    """
    value_cols = [
        name for name in targets.columns if name != target_time and name not in keys
    ]
    probe_df = probes.select(
        *keys,
        col(probe_time).alias("_time"),
        _non_key_struct(probes, keys).alias("_probe"),
    )
    target_df = targets.select(
        *keys,
        col(target_time).alias("_time"),
        struct(target_time, *value_cols).alias("_target"),
    )
    timeline_df = probe_df.unionByName(target_df, allowMissingColumns=True)
    timeline_df = timeline_df.withColumn("_slot", time_bucket("_time", slot))

    # Backfill each bucket that has a probe with the first target from later buckets. The window has one row per bucket.
    later_buckets = (
        Window.partitionBy(*keys)
        .orderBy(desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backfill_df = (
        timeline_df.groupBy(*keys, "_slot")
        .agg(F.min("_target").alias("_first"), count("_probe").alias("_probes"))
        .withColumn("_target", F.min("_first").over(later_buckets))
        .filter("_probes > 0 AND _target IS NOT NULL")
        .select(*keys, "_slot", "_target", col("_target")[target_time].alias("_time"))
    )

    lookahead_window = Window.partitionBy(*keys, "_slot").orderBy(desc("_time"))
    within_tolerance = col("_next")[target_time] <= shift_timestamp("_time", within)
    return (
        timeline_df.unionByName(backfill_df, allowMissingColumns=True)
        .withColumn("_next", F.min("_target").over(lookahead_window))
        .filter("_probe IS NOT NULL")
        .withColumn("_match", when(within_tolerance, col("_next")))
        .select(*keys, "_probe.*", "_match.*")
    )


def with_trailing_aggregates(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    *,
    length: timedelta,
    aggregates: Mapping[str, Aggregate],
    part: timedelta = MINUTE,
    slot_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add aggregates to each probe over the events with the same key in [`probe_time` - `length`, `probe_time`].

    `aggregates` maps event columns to `F.sum`, `F.min` or `F.max`; results are null if no events match. Probe rows must
    be distinct, and keys and timestamps must not be null.

    Each time bucket spans `length`, so a probe's interval covers a prefix of its own bucket and a suffix of the
    previous one, both computed as running aggregates. Buckets of up to `slot_rows` rows are sorted in a single task.
    In larger buckets, events are pre-aggregated by timestamp and sorted in sub-buckets of duration `part`, which costs
    three extra shuffles of those rows. Neither `slot_rows` nor `part` affects the result.
    """
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    endpoints = array(
        struct(col(probe_time).alias("_time"), lit(True).alias("_is_end")),
        struct(
            shift_timestamp(probe_time, -length).alias("_time"),
            lit(False).alias("_is_end"),
        ),
    )
    df = probes.select(
        *keys, _non_key_struct(probes, keys).alias("_probe"), inline(endpoints)
    ).unionByName(
        events.select(*keys, col(event_time).alias("_time"), *aggregates),
        allowMissingColumns=True,
    )
    regular_df, skewed_df = _split_skewed_buckets(
        df.withColumn("_slot", time_bucket("_time", length)), keys, slot_rows
    )
    preaggregated_df = (
        skewed_df.filter("_probe IS NULL")
        .groupBy(*keys, "_slot", "_time")
        .agg(*agg_exprs)
    )
    sub_bucketed_df = skewed_df.filter("_probe IS NOT NULL").unionByName(
        preaggregated_df, allowMissingColumns=True
    )
    sub_bucketed_df = sub_bucketed_df.withColumn("_part", time_bucket("_time", part))

    sub_bucket_window = Window.partitionBy(*keys, "_slot", "_part")
    prefix = sub_bucket_window.orderBy("_time")
    suffix = sub_bucket_window.orderBy(desc("_time"))
    running_aggs = {
        name: when(col("_is_end"), aggregate(name).over(prefix)).otherwise(
            aggregate(name).over(suffix)
        )
        for name, aggregate in aggregates.items()
    }
    affects_result = " OR ".join(
        ["_is_end", *(f"{name} IS NOT NULL" for name in aggregates)]
    )
    return (
        regular_df.unionByName(sub_bucketed_df, allowMissingColumns=True)
        .unionByName(
            _build_boundary_events(sub_bucketed_df, keys, aggregates),
            allowMissingColumns=True,
        )
        .withColumns(running_aggs)
        .filter(f"_probe IS NOT NULL AND ({affects_result})")
        .groupBy(*keys, "_probe")
        .agg(*agg_exprs)
        .select(*keys, "_probe.*", *aggregates)
    )


def merge_spans(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    *,
    gap: timedelta,
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart. An event is a zero-length interval.

    `aggregates` maps additional columns to `F.sum`, `F.min` or `F.max`. Intervals that start in the same time bucket of
    length `gap` always merge, so they are pre-aggregated before the shuffle. This leaves at most one row per bucket,
    even for a hot key.
    """
    agg_exprs = [F.min(start).alias(start), F.max(end).alias(end)]
    agg_exprs += [aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*keys, time_bucket(start, gap).alias("_slot"))
        .agg(*agg_exprs)
        .withColumn("_after_gap", col(start) > shift_timestamp(previous_max_end, gap))
        .withColumn("_span", count_if("_after_gap").over(window))
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def _split_skewed_buckets(
    df: DataFrame, keys: Sequence[str], slot_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows from regular buckets and rows from skewed buckets.

    Buckets are counted by hash to avoid shuffling the keys. At worst, a hash collision splits a bucket unnecessarily.
    """
    bucket_hash = F.hash(*keys, "_slot")
    sizes_df = (
        df.groupBy(bucket_hash.alias("_crowded"))
        .count()
        .filter(col("count") > slot_rows)
    )
    skewed_buckets_df = (
        sizes_df.orderBy(desc("count"), "_crowded")
        .limit(MAX_CROWDED_SLOTS)
        .select("_crowded")
    )
    flagged = df.join(
        broadcast(skewed_buckets_df), bucket_hash == col("_crowded"), "left"
    )
    return flagged.filter("_crowded IS NULL").drop("_crowded"), flagged.filter(
        "_crowded IS NOT NULL"
    ).drop("_crowded")


def _build_boundary_events(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Build a synthetic event at both ends of each sub-bucket that contains a probe.

    The two events hold the aggregates of the earlier and later sub-buckets in the same bucket.
    """

    def build_event(order_by: Column, timestamp: Column) -> Column:
        window = (
            Window.partitionBy(*keys, "_slot")
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        values = [
            aggregate(name).over(window).alias(name)
            for name, aggregate in aggregates.items()
        ]
        return struct(timestamp.alias("_time"), *values)

    sub_buckets_df = df.groupBy(*keys, "_slot", "_part").agg(
        count("_probe").alias("_probes"),
        F.min("_time").alias("_first"),
        F.max("_time").alias("_last"),
        *[aggregate(name).alias(name) for name, aggregate in aggregates.items()],
    )
    start_event = build_event(
        asc("_part"), shift_timestamp("_first", -timedelta.resolution)
    )
    end_event = build_event(
        desc("_part"), shift_timestamp("_last", timedelta.resolution)
    )
    boundaries_df = sub_buckets_df.withColumn(
        "_ends", array(start_event, end_event)
    ).filter("_probes > 0")
    return boundaries_df.select(*keys, "_slot", "_part", inline("_ends"))


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in rows.columns if name not in keys])
