"""Streaming tables that count each clickstream event exactly once, despite duplicate or late delivery."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    sequence,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoplore.functions.dates import (
    DAY,
    DEFAULT_GRANULARITY,
    PartitionGranularity,
    hour_start,
    shift_timestamp,
    utc_date,
)
from shoplore.operators.temporal import merge_spans
from shoplore.plans.engagement.interactions import event_score
from shoplore.plans.ingest.cleaning import clean_events
from shoplore.runtime import outlined
from shoplore.sources.tables import Database, Table
from shoplore.sources.upserts import append_new, merge, find_new_rows
from shoplore.streaming.runner import StreamRunner

EVENTS_TABLE = "unique_events"
HOURS_TABLE = "hourly_activity"
VISITS_TABLE = "visits"

VISIT_GAP = timedelta(minutes=30)

# Visits are partitioned by end time. The rare visits longer than a day go to a dedicated partition, so an event can
# only affect those and the visits that end within a day after it.
_LONG_VISITS_PARTITION = "long"

# Aggregates stored with each visit so that it can be merged with later events and other visits.
_VISIT_AGGREGATES = {
    "event_count": F.sum,
    "last_cart_at": F.max,
    "last_checkout_at": F.max,
    "batch_id": F.max,
}


def store_events(
    raw_events: DataFrame,
    database: Database,
    runner: StreamRunner,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
) -> StreamingQuery:
    """Clean and deduplicate incoming events, and append them to a table partitioned by event type and period."""
    table = database.table(EVENTS_TABLE, ["event_type", grain.column], raw_text=True)
    table.recover()
    events = clean_events(raw_events).select("*", grain.of("event_timestamp"))
    return runner.start(events, lambda batch, _: append_new(table, batch, "event_id"))


def track_hourly_activity(
    raw_events: DataFrame,
    database: Database,
    runner: StreamRunner,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
) -> StreamingQuery:
    """Maintain the event count, distinct visitor count and total interaction score per hour and event type.

    Distinct counts are not additive, so the hours affected by a batch are recomputed from the stored events.
    """
    seen = database.table(f"{HOURS_TABLE}_events", [grain.column])
    hourly_table = database.table(HOURS_TABLE)
    seen.recover()

    def process_batch(batch: DataFrame, _: int) -> None:
        append_new(seen, batch, "event_id")
        affected_hours = batch.select(
            "hour_start"
        ).distinct()  # Low cardinality, so safe to broadcast.
        hourly_counts = (
            seen.read_partitions(seen.partitions_of(batch))
            .join(broadcast(affected_hours), "hour_start", "left_semi")
            .groupBy("hour_start", "event_type")
            .agg(
                count("*").alias("event_count"),
                count_distinct("customer_unique_id").alias("visitors"),
                F.sum(event_score()).alias("total_score"),
            )
        )
        merge(hourly_table, hourly_counts, affected_hours)

    hour = hour_start("event_timestamp").alias("hour_start")
    period = grain.of("event_timestamp")
    events = clean_events(raw_events).filter("event_timestamp IS NOT NULL")
    return runner.start(
        events.select("event_id", hour, "event_type", "customer_unique_id", period),
        process_batch,
    )


def track_visits(
    raw_events: DataFrame,
    database: Database,
    runner: StreamRunner,
    grain: PartitionGranularity = DEFAULT_GRANULARITY,
    *,
    gap: timedelta = VISIT_GAP,
) -> StreamingQuery:
    """Sessionize each customer's events into visits, in which consecutive events are at most `gap` apart.

    `cart_left` flags a visit whose last add-to-cart is not followed by a checkout. New events are merged with nearby
    stored visits, so a late event can extend a visit or merge two, and earlier events are never reprocessed.
    """
    visits = database.table(VISITS_TABLE, [grain.column])
    seen = database.table(f"{VISITS_TABLE}_events", [grain.column])
    visits.recover()
    seen.recover()

    # Except for long visits, any visit that an event can be merged into ends within this date range.
    first_day = utc_date(shift_timestamp("event_timestamp", -gap)).alias("first_day")
    last_day = utc_date(shift_timestamp("event_timestamp", gap + DAY)).alias("last_day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            _filter_new_events(seen, batch) as unseen,
            outlined(database.spark, unseen, first_day, last_day) as (
                new_events,
                date_ranges,
            ),
        ):
            _upsert_visits(
                visits,
                _events_to_visits(new_events, batch_id, grain),
                date_ranges.values,
                batch_id,
                gap,
                grain,
            )
            seen.append(new_events.select("event_id", grain.column))

    required_columns = ["event_id", "customer_unique_id", "event_timestamp"]
    events = (
        clean_events(raw_events)
        .dropna(subset=required_columns)
        .select(*required_columns, "event_type", grain.of("event_timestamp"))
    )
    return runner.start(events, process_batch, read_once=True)


@contextmanager
def _filter_new_events(seen: Table, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the events not seen in earlier batches. The batch is materialized only if the `seen` table exists."""
    if not seen.exists():
        yield find_new_rows(seen, batch, "event_id")
        return
    with outlined(seen.spark, batch, *seen.partition_by) as (events, batch_summary):
        yield find_new_rows(seen, events, "event_id", batch_summary)


def _events_to_visits(
    events: DataFrame, batch_id: int, grain: PartitionGranularity
) -> DataFrame:
    """Convert each event to a single-event visit."""
    return events.selectExpr(
        "customer_unique_id",
        "event_timestamp AS visit_start",
        "event_timestamp AS visit_end",
        "1L AS event_count",
        "if(event_type = 'add_to_cart', event_timestamp, NULL) AS last_cart_at",
        "if(event_type = 'checkout_start', event_timestamp, NULL) AS last_checkout_at",
        f"{batch_id}L AS batch_id",
        grain.column,
    )


def _upsert_visits(
    visits: Table,
    new_visits: DataFrame,
    date_ranges: DataFrame,
    batch_id: int,
    gap: timedelta,
    grain: PartitionGranularity,
) -> None:
    if not visits.exists():
        visits.append(_merge_visits(new_visits, gap, grain))
        return
    is_current_batch = (col("batch_id") == batch_id).alias("is_own")
    with outlined(
        visits.spark,
        _read_nearby_visits(visits, new_visits, date_ranges, grain),
        grain.column,
        is_current_batch,
    ) as (existing, existing_summary):
        if not existing_summary.values.filter("is_own").isEmpty():
            return  # This batch was already applied before a restart.
        combined = new_visits.unionByName(existing.select(new_visits.columns))
        with outlined(
            visits.spark, _merge_visits(combined, gap, grain), grain.column
        ) as (merged, merged_summary):
            if partitions := visits.partitions_of(
                existing_summary.values.drop("is_own").unionByName(
                    merged_summary.values
                )
            ):
                unchanged = visits.read_partitions(partitions).join(
                    existing, ["customer_unique_id", "visit_start"], "left_anti"
                )
                visits.replace(unchanged.unionByName(merged), partitions)


def _merge_visits(
    visits: DataFrame, gap: timedelta, grain: PartitionGranularity
) -> DataFrame:
    merged = merge_spans(
        visits,
        ["customer_unique_id"],
        "visit_start",
        "visit_end",
        gap=gap,
        aggregates=_VISIT_AGGREGATES,
    )
    cart_abandoned = expr(
        "last_cart_at IS NOT NULL AND (last_checkout_at >= last_cart_at) IS NOT TRUE AS cart_left"
    )
    is_long = shift_timestamp("visit_start", DAY) < col("visit_end")
    period = when(is_long, _LONG_VISITS_PARTITION).otherwise(grain.of("visit_end"))
    return merged.select("*", cart_abandoned, period.alias(grain.column))


def _read_nearby_visits(
    visits: Table,
    events: DataFrame,
    date_ranges: DataFrame,
    grain: PartitionGranularity,
) -> DataFrame:
    """Read the visits of the customers in `events` from the long-visit partition and those covering `date_ranges`."""
    days = sequence("first_day", "last_day")
    periods = array_append(
        transform(days, lambda day: grain.of_day(day)), _LONG_VISITS_PARTITION
    )
    candidates = visits.read_partitions(
        visits.partitions_of(date_ranges.select(explode(periods).alias(grain.column)))
    )
    return candidates.join(
        events.select("customer_unique_id").distinct(),
        "customer_unique_id",
        "left_semi",
    )
