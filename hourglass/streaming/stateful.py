"""Stateful streaming over the message topic: windows, de-duplication, running totals.

State is bounded: hourly windows are dropped once no message can count for
them, the de-duplicator reads payloads of the last 24 hours (of arrival time)
only, and running totals keep one row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.ratios import guarded_ratio
from hourglass.functions.time import seconds_between
from hourglass.sources.tables import read_partitions, write_partitions
from hourglass.streaming.arrival import PROGRESS, settled_before
from hourglass.streaming.decode import MESSAGE_ID

LATE_AFTER_SECONDS = 3600


def lateness(decoded: DataFrame):
    return seconds_between("msg_ts", "ts")


WINDOW_KEY = ["window_start", "job_id", "publisher_id", "campaign_id", "group_id"]
WINDOW_COUNTS = ["clicks", "conversion", "qualified_application", "disqualified_application"]
WINDOW_SCHEMA = (
    "window_start timestamp, job_id long, publisher_id long, campaign_id int, group_id int, clicks long, conversion long, "
    "qualified_application long, disqualified_application long, spend double"
)


def hourly_counts(decoded: DataFrame) -> DataFrame:
    """Counts per event hour, job, publisher, campaign and group of a batch of messages.

    Only messages that reached the topic within an hour of their event time
    count; later ones belong to the late-data table.
    """
    timely = decoded.where(F.col("ts").isNotNull() & (lateness(decoded) <= LATE_AFTER_SECONDS))
    return timely.groupBy(F.date_trunc("hour", "ts").alias("window_start"), *WINDOW_KEY[1:]).agg(
        L.label_count(L.CLICK).alias("clicks"),
        L.label_count(L.CONVERSION).alias("conversion"),
        L.label_count(L.QUALIFIED).alias("qualified_application"),
        L.label_count(L.UNQUALIFIED).alias("disqualified_application"),
        F.coalesce(F.sum(L.click_bid()), F.lit(0.0)).cast("double").alias("spend"),
    )


class HourlyWindows:
    """Final hourly counts of a topic, each emitted once, under ``path``.

    An hour closes when every partition has delivered a message that arrived
    two hours or more after the hour began: whatever follows is late for it.
    Each micro-batch carries on only the hours still open, whatever event
    times single messages claim.  ``partitions`` is the topic's number of
    partitions; nothing closes before all of them have delivered.
    """

    def __init__(self, path: str, partitions: int):
        self.path, self.partitions = path, partitions
        self.schema = f"{WINDOW_SCHEMA}, closed boolean"

    def write(self, decoded: DataFrame, batch_id: int) -> None:
        """Add one micro-batch; a replayed one rewrites its own folder."""
        spark = decoded.sparkSession
        settled = settled_before(decoded, batch_id, f"{self.path}/progress", self.partitions)
        counts = hourly_counts(decoded)
        if batch_id > 0:
            before = spark.read.schema(self.schema).parquet(f"{self.path}/windows/batch_id={batch_id - 1}")
            counts = counts.unionByName(before.where("not closed").drop("closed"))
            counts = counts.groupBy(*WINDOW_KEY).agg(*(F.sum(c).alias(c) for c in [*WINDOW_COUNTS, "spend"]))
        ends = F.col("window_start") + F.expr("INTERVAL 2 HOURS")
        closed = ends <= F.lit(settled) if settled else F.lit(False)
        counts.withColumn("closed", closed).write.mode("overwrite").parquet(f"{self.path}/windows/batch_id={batch_id}")

    def read(self, spark: SparkSession, with_open: bool = False) -> DataFrame:
        """The closed hours; with ``with_open`` also the current counts of the others."""
        windows = spark.read.schema(f"{self.schema}, batch_id long").parquet(f"{self.path}/windows")
        wanted = F.col("closed")
        if with_open:  # every micro-batch repeats what is still open
            newest = windows.agg(F.max("batch_id")).first()[0]
            wanted = wanted | (F.col("batch_id") == F.lit(newest))
        return windows.where(wanted).select(*WINDOW_KEY, *WINDOW_COUNTS, "spend")


def late_messages(decoded: DataFrame) -> DataFrame:
    """Messages that reached the topic more than an hour after their event time."""
    late = decoded.where(F.col("ts").isNotNull() & (lateness(decoded) > LATE_AFTER_SECONDS))
    return late.select(
        *MESSAGE_ID, "job_id", "publisher_id", "custom_track", "ts", "msg_ts",
        lateness(decoded).alias("lateness_seconds"),
    )


def running_totals(decoded: DataFrame) -> DataFrame:
    """Headline totals over every message so far (bad and undated ones included)."""
    return decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        L.label_count(L.CLICK).alias("clicks"),
        L.label_count(L.CONVERSION).alias("applications"),
        L.label_count(L.QUALIFIED).alias("qualified"),
        F.coalesce(F.sum(L.click_bid()), F.lit(0.0)).cast("double").alias("spend"),
    )


def publisher_spend(decoded: DataFrame) -> DataFrame:
    """Running click count and spend per publisher and UTC day of the event."""
    clicks = decoded.where(L.is_label(L.CLICK) & F.col("ts").isNotNull())
    return clicks.groupBy("publisher_id", F.to_date("ts").alias("dates")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.sum("bid"), F.lit(0.0)).cast("double").alias("spend"),
    )


def job_funnel_counts(decoded: DataFrame) -> DataFrame:
    """Running funnel counts per job and UTC day of the event."""
    dated = decoded.where(F.col("ts").isNotNull())
    return dated.groupBy("job_id", F.to_date("ts").alias("dates")).agg(
        L.label_count(L.CLICK).alias("total_clicks"),
        L.label_count(L.CONVERSION).alias("total_apps"),
        L.label_count(L.QUALIFIED).alias("total_qualified"),
    )


def funnel_rates(counts: DataFrame) -> DataFrame:
    clicks, apps, qualified = F.col("total_clicks"), F.col("total_apps"), F.col("total_qualified")
    return counts.select(
        "job_id", "dates",
        clicks.cast("bigint").alias("total_clicks"),
        apps.cast("bigint").alias("total_apps"),
        qualified.cast("bigint").alias("total_qualified"),
        guarded_ratio(apps, clicks, 100.0).alias("conversion_rate"),
        guarded_ratio(qualified, apps, 100.0).alias("qualification_rate"),
    )


# --- de-duplication of redelivered messages ---------------------------------

DEDUP_HORIZON_SECONDS = 24 * 3600
MESSAGE_COLUMNS = ["msg_topic", "msg_partition", "msg_offset", "msg_ts", "msg_value"]
MESSAGES = "msg_topic string, msg_partition int, msg_offset long, msg_ts timestamp, msg_value binary"
SEEN = "payload string, last_ts timestamp, hour long, batch_id long"
# Width of the arrival-time buckets that split a payload's messages over tasks.
DEDUP_BUCKET_SECONDS = 60


def _payloads(messages: DataFrame) -> DataFrame:
    """Messages that can be copies, with a digest of their payload."""
    return messages.where(F.length("msg_value") > 0).withColumn("payload", F.sha2("msg_value", 256))


def first_deliveries(messages: DataFrame, seen: DataFrame, bucket_seconds: int = DEDUP_BUCKET_SECONDS) -> DataFrame:
    """The messages that repeat no earlier one.

    A message is a copy when an earlier message (by arrival time, partition,
    offset) carried the same non-empty payload at most 24 hours before it, so
    only the payload's previous message matters.  ``seen`` holds the last
    arrival (``last_ts``) of payloads before all of ``messages``.

    A payload's messages are split into buckets of arrival time, so that one
    repeated very often is spread over tasks.  The previous message is in the
    same bucket, or the last one of the payload's previous bucket, or ``seen``.
    """
    bucket = F.floor(F.unix_micros("msg_ts") / F.lit(bucket_seconds * 1_000_000))
    keyed = _payloads(messages).withColumn("bucket", bucket)
    in_bucket = Window.partitionBy("payload", "bucket").orderBy("msg_ts", "msg_partition", "msg_offset")
    by_bucket = Window.partitionBy("payload").orderBy("bucket")
    # One row per payload and bucket.
    buckets = keyed.groupBy("payload", "bucket").agg(F.max("msg_ts").alias("bucket_last"))
    buckets = buckets.withColumn("before", F.lag("bucket_last").over(by_bucket)).join(seen, "payload", "left")
    buckets = buckets.select("payload", "bucket", F.coalesce("before", "last_ts").alias("before"))
    linked = keyed.withColumn("previous", F.lag("msg_ts").over(in_bucket)).join(buckets, ["payload", "bucket"])
    previous = F.coalesce("previous", "before")
    first = previous.isNull() | (seconds_between("msg_ts", previous) > DEDUP_HORIZON_SECONDS)
    empty = messages.where("msg_value is null or length(msg_value) = 0")
    return linked.where(first).select(*MESSAGE_COLUMNS).unionByName(empty.select(*MESSAGE_COLUMNS))


class FirstDeliveries:
    """Writes each message of a topic once, without redelivered copies.

    Which of two equal messages came first is known only when every partition
    has been read past both, so each micro-batch judges the messages that
    arrived before the newest one of every partition, and holds the others
    back for the next.  Payload digests are appended by hour of arrival; a
    micro-batch reads the 24 hours before its first message.

    Everything is stored under ``path`` by batch id: a replayed micro-batch
    starts from what its first attempt saw and rewrites the same output.
    ``downstream`` also gets the first deliveries, with the batch id and the
    streaming query's id.
    """

    def __init__(self, path: str, partitions: int, downstream: Callable[[DataFrame, int, str], None] | None = None):
        self.path, self.partitions, self.downstream = path, partitions, downstream

    def write(self, batch: DataFrame, batch_id: int, query_id: str = "") -> None:
        spark, staged = batch.sparkSession, f"{self.path}/staged/batch_id={batch_id}"
        settled = settled_before(batch, batch_id, f"{self.path}/progress", self.partitions)
        messages = batch.select(*MESSAGE_COLUMNS)
        if batch_id > 0:
            messages = messages.unionByName(self._held(spark, batch_id - 1))
        ready = F.col("msg_ts") < F.lit(settled) if settled else F.lit(False)
        messages.withColumn("ready", ready).write.mode("overwrite").parquet(staged)
        self._judge(self._staged(spark, batch_id).where("ready"), batch_id, query_id)

    def finish(self, spark: SparkSession, query_id: str = "") -> None:
        """Judge what is held back, for a topic that has ended; no stream may go on after it."""
        progress = spark.read.schema(f"{PROGRESS}, batch_id long").parquet(f"{self.path}/progress")
        last = progress.agg(F.max("batch_id")).first()[0]
        if last is not None:
            self._judge(self._held(spark, last), last + 1, query_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGES).parquet(f"{self.path}/firsts")

    def _staged(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(f"{MESSAGES}, ready boolean").parquet(f"{self.path}/staged/batch_id={batch_id}")

    def _held(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._staged(spark, batch_id).where("not ready").drop("ready")

    def _judge(self, messages: DataFrame, batch_id: int, query_id: str) -> None:
        spark, firsts, seen_path = messages.sparkSession, f"{self.path}/firsts/batch_id={batch_id}", f"{self.path}/seen"
        start = messages.agg(F.floor(F.min(F.unix_micros("msg_ts")) / 3_600_000_000)).first()[0]
        hours = range(start - 24, start + 1) if start is not None else []
        seen = read_partitions(spark, seen_path, "hour", hours, SEEN).where(F.col("batch_id") < batch_id)
        seen = seen.groupBy("payload").agg(F.max("last_ts").alias("last_ts"))
        first_deliveries(messages, seen).write.mode("overwrite").parquet(firsts)
        hour = F.floor(F.unix_micros("msg_ts") / 3_600_000_000).alias("hour")
        digests = _payloads(messages).groupBy("payload", hour).agg(F.max("msg_ts").alias("last_ts"))
        write_partitions(digests.withColumn("batch_id", F.lit(batch_id)), seen_path, ["hour", "batch_id"])
        if self.downstream is not None:
            self.downstream(spark.read.schema(MESSAGES).parquet(firsts), batch_id, query_id)
