"""Time buckets, stamps and clock parameters (all in the UTC session zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def utc(*args) -> dt.datetime:
    """A UTC instant; aware datetimes become exact timestamp literals in Spark."""
    return dt.datetime(*args, tzinfo=UTC)


def instant(value: dt.datetime | None) -> dt.datetime | None:
    """A timestamp collected from Spark, which is in the machine's zone, as a UTC instant.

    Without it, the hour that occurs twice when clocks go back is ambiguous.
    """
    return value.astimezone(UTC) if value is not None else None


# Mark used when the sink holds no rows yet.
DEFAULT_SINK_MARK = utc(2022, 7, 26, 15, 58, 36)
# First cursor of the change feed.
DEFAULT_FEED_CURSOR = utc(2022, 1, 1, 0, 0, 0)
# Text form of event times on the stream.
STREAM_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
KEY_FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
STREAM_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_day(ts: str | Column = "created_at") -> Column:
    """UTC calendar day of an event time."""
    return F.to_date(ts)


def event_hour(ts: str | Column = "created_at") -> Column:
    """UTC hour of day, 0 to 23."""
    return F.hour(ts)


def metric_time(dates: str = "dates", hours: str = "hours") -> Column:
    """Start of the fact row's hour: its day at midnight UTC plus ``hours`` hours."""
    return F.timestamp_add("HOUR", F.col(hours), F.col(dates).cast("timestamp"))


def batch_stamp(latest: Column) -> Column:
    """Stamp of a batch: its newest event time cut to the second, plus one second."""
    return F.date_trunc("second", latest) + F.expr("INTERVAL 1 SECOND")


def _parse(text: str | Column, pattern: str, form: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(form)))


def parse_stream_time(text: str | Column = "created_at") -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' with nothing around it; anything else is NULL.

    ``try_to_timestamp`` never raises, so a malformed time cannot stop a stream.
    """
    return _parse(text, STREAM_TIME_PATTERN, STREAM_TIME_FORMAT)


def parse_key_feed_time(text: str | Column = "created_at") -> Column:
    """Parse the times of the key feed, which have milliseconds; anything else is NULL."""
    return _parse(text, STREAM_TIME_PATTERN.replace(r"\z", r"\.[0-9]{3}\z"), KEY_FEED_TIME_FORMAT)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, microsecond fractions kept."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
