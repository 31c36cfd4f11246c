"""Date, time and partition period helpers that use UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing `timestamp`, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_size.total_seconds())


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift `timestamp` by an exact duration. Adding an interval would apply the session time zone's DST rules."""
    return timestamp_micros(unix_micros(timestamp) + delta // timedelta(microseconds=1))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR.seconds)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing `timestamp`."""
    return trunc(utc_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing `timestamp`."""
    return trunc(utc_date(timestamp), "month")


def midnight(day: date) -> Column:
    """Return the start of `day` in UTC as a timestamp literal, which allows predicate pushdown."""
    return lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def monday_of(day: date) -> date:
    """Return the Monday of the week containing `day`."""
    return day - timedelta(days=day.weekday())


class PartitionGranularity(Enum):
    """Time span of one table partition. The value is the length of the ISO date prefix used as the partition value."""

    YEAR = 4
    MONTH = 7
    DAY = 10

    @property
    def column(self) -> str:
        """The name of the partition column."""
        return f"period_{self.name.lower()}"

    def of(self, timestamp: Column | str) -> Column:
        """Return the partition value for `timestamp`, such as "2018-03". Values sort chronologically."""
        return self.of_day(utc_date(timestamp))

    def of_day(self, day: Column) -> Column:
        """Return the partition value for a date."""
        return substring(day.cast("string"), 1, self.value).alias(self.column)


# Choose DAY at table creation if monthly partitions would be too large to scan or rewrite for each batch.
DEFAULT_GRANULARITY = PartitionGranularity.MONTH
