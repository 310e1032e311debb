"""Change feeds: publish new log rows as JSON messages and move a cursor.

``event_feed`` sends the seven event fields of tracked events newer than a
time cursor, as the stream load expects them.  ``key_feed`` sends every
column of rows whose time-UUID key is newer than a cursor, so rows written
late (old event time, new key) are still sent.  Either way the cursor is
stored only after the messages are published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.functions.json_codec import encode_event, encode_row
from hourglass.functions.time import DEFAULT_FEED_CURSOR, KEY_FEED_TIME_FORMAT, instant
from hourglass.functions.timeuuid import timeuuid_to_timestamp
from hourglass.operators.rollup import distinct_events
from hourglass.sources.feeds import CursorStore, publish


def feed_events(tracking: DataFrame, cursor) -> DataFrame:
    """Distinct tracked events after ``cursor``; unknown labels pass, NULL labels do not."""
    return distinct_events(
        tracking.where((F.col("created_at") > F.lit(cursor)) & F.col("custom_track").isNotNull())
    )


def feed_values(events: DataFrame) -> DataFrame:
    """Message values: JSON of the seven fields, time cut to the second, NULLs kept."""
    return events.select(encode_event().alias("value"), "created_at")


def event_feed(tracking: DataFrame, target: str, cursors: CursorStore, kafka_servers: str | None = None):
    """Publish events newer than the stored cursor; returns the cursor after the run.

    The newest time sent becomes the cursor.  With nothing new, nothing is
    sent and the cursor stays.
    """
    cursor, _ = cursors.get(DEFAULT_FEED_CURSOR)
    rows = tracking.where((F.col("created_at") > F.lit(cursor)) & F.col("custom_track").isNotNull())
    newest = instant(rows.agg(F.max("created_at")).first()[0])
    if newest is None:
        return cursor
    # Bound the send to the newest time found, so rows arriving meanwhile wait
    # for the next run instead of slipping under the new cursor.
    values = feed_values(feed_events(rows.where(F.col("created_at") <= F.lit(newest)), cursor))
    publish(values, target, kafka_servers)
    cursors.put(newest)
    return newest


def _newer_keys(cursor: Column, cursor_key: Column | None) -> Column:
    key_time = timeuuid_to_timestamp("create_time")
    newer = key_time > cursor
    if cursor_key is not None:
        newer = newer | ((key_time == cursor) & (F.col("create_time") > cursor_key))
    return newer


def key_feed_rows(tracking: DataFrame, cursor: Column, cursor_key: Column | None = None) -> DataFrame:
    """Distinct rows whose key time is after the cursor (or equal with a larger key)."""
    key_time = timeuuid_to_timestamp("create_time")
    rows = distinct_events(tracking.where(_newer_keys(cursor, cursor_key)))
    return rows.select(
        "create_time",
        key_time.alias("key_time"),
        encode_row(schemas.TRACKING.fieldNames(), {"created_at": KEY_FEED_TIME_FORMAT}).alias("value"),
    )


def key_feed(tracking: DataFrame, target: str, cursors: CursorStore, start, kafka_servers: str | None = None):
    """Publish rows with newer keys; store the newest (key time, key) pair as the cursor."""
    cursor, cursor_key = cursors.get(start)
    after = (F.lit(cursor), F.lit(cursor_key) if cursor_key else None)
    # The newest pair comes from the stored rows' keys alone (copies share
    # them), before any row is encoded.
    newest = (
        tracking.where(_newer_keys(*after))
        .agg(F.max(F.struct(timeuuid_to_timestamp("create_time").alias("key_time"), "create_time")).alias("m"))
        .first()["m"]
    )
    if newest is None:
        return cursor, cursor_key
    last_time, last_key = instant(newest["key_time"]), newest["create_time"]
    rows = key_feed_rows(tracking, *after)
    bounded = rows.where(
        (F.col("key_time") < F.lit(last_time))
        | ((F.col("key_time") == F.lit(last_time)) & (F.col("create_time") <= F.lit(last_key)))
    )
    publish(bounded.select("value"), target, kafka_servers)
    cursors.put(last_time, last_key)
    return last_time, last_key
