"""Credits applications on the message topic to the clicks that may have led to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.time import instant
from hourglass.sources.tables import read_partitions
from hourglass.streaming.decode import MESSAGE_ID, decode_messages
from hourglass.streaming.stateful import LATE_AFTER_SECONDS, lateness

PAIR = ["job_id", "publisher_id"]
CLICK_ORDER = ["ts", "msg_ts", "msg_partition", "msg_offset"]
EVENT = "msg_topic string, msg_partition int, msg_offset long, msg_ts timestamp, job_id long, publisher_id long, custom_track string, ts timestamp, bid double"
CREDITED = "msg_topic string, msg_partition int, msg_offset long, job_id long, publisher_id long, custom_track string, ts timestamp, clicks long, click_ts timestamp, click_bid double"
#: How long after a click an application can be credited to it.
CREDIT = dt.timedelta(hours=24)


def timely_events(messages: DataFrame) -> DataFrame:
    """Clicks and applications with a time, job and publisher that arrived within an hour."""
    decoded = decode_messages(messages).where("ts is not null and job_id is not null and publisher_id is not null")
    known = L.is_known()
    return decoded.where(known & (lateness(decoded) <= LATE_AFTER_SECONDS)).select(*[c.split()[0] for c in EVENT.split(", ")])


def credited(clicks: DataFrame, applications: DataFrame) -> DataFrame:
    """Each application with the number of clicks in the 24 hours up to it, and the latest of them.

    Clicks are counted up to the application and up to 24 hours before it; the
    difference is its own.  Counts run within hours and then over those hours,
    so no pairs are formed and a busy job is spread over tasks.
    """
    click = F.struct(*CLICK_ORDER, "bid").alias("click")
    application = F.struct(*MESSAGE_ID, *PAIR, "custom_track", "ts").alias("application")
    # At the same time, the start comes before clicks and the end after them.
    points = clicks.select(*PAIR, F.col("ts").alias("at"), F.lit(1).alias("step"), click)
    for step, at in ((0, F.col("ts") - F.lit(CREDIT)), (2, F.col("ts"))):
        probe = applications.select(*PAIR, at.alias("at"), F.lit(step).alias("step"), application)
        points = points.unionByName(probe, allowMissingColumns=True)
    points = points.withColumn("hour", F.date_trunc("hour", "at"))

    within = Window.partitionBy(*PAIR, "hour").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    running = points.select("*", F.count("click").over(within).alias("n"), F.max("click").over(within).alias("last"))
    earlier = Window.partitionBy(*PAIR).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy(*PAIR, "hour").agg(F.count("click").alias("n"), F.max("click").alias("last"))
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before")
    hours = hours.select(*PAIR, "hour", before, F.max("last").over(earlier).alias("last_before"))

    probes = running.where("application is not null").join(hours, [*PAIR, "hour"])
    upto, ends = F.col("n") + F.col("n_before"), F.col("step") == 2
    found = probes.groupBy("application").agg(
        F.sum(F.when(ends, upto).otherwise(-upto)).alias("clicks"),
        F.max(F.when(ends, F.coalesce("last", "last_before"))).alias("last"),
    )
    own = F.col("clicks") > 0
    return found.select("application.*", "clicks", F.when(own, F.col("last.ts")).alias("click_ts"), F.when(own, F.col("last.bid")).alias("click_bid"))


class Attribution:
    """Credited applications under ``path``, fed with first deliveries in their order of arrival.

    An application is written once, when an hour of arrivals has passed it and
    no click can be missing.  Until then it is held, as are clicks that later
    applications can be credited to.  A replayed micro-batch rewrites what its
    first attempt wrote.
    """

    def __init__(self, path: str):
        self.path = path
        self._newest: int | None = None

    def _held(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(EVENT).parquet(f"{self.path}/held/batch_id={batch_id}")

    def write(self, messages: DataFrame, batch_id: int, query_id: str = "") -> None:
        self._newest, events = batch_id, timely_events(messages)
        if batch_id > 0:
            events = events.unionByName(self._held(messages.sparkSession, batch_id - 1))
        events = events.persist()
        try:
            # Whatever follows arrives after this, and is at most an hour older.
            newest = instant(events.agg(F.max("msg_ts")).first()[0])
            complete = F.lit(newest - dt.timedelta(seconds=LATE_AFTER_SECONDS) if newest else None).cast("timestamp")
            clicks, waiting = events.where(L.is_label(L.CLICK)), events.where(~L.is_label(L.CLICK))
            ready = credited(clicks, waiting.where(F.col("ts") <= complete))
            ready.write.mode("overwrite").parquet(f"{self.path}/credited/batch_id={batch_id}")
            held = waiting.where(F.col("ts") > complete).unionByName(clicks.where(F.col("ts") > complete - F.lit(CREDIT)))
            held.write.mode("overwrite").parquet(f"{self.path}/held/batch_id={batch_id}")
        finally:
            events.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Settle what still waits after the last micro-batch, for a topic that has ended."""
        if self._newest is None:
            return
        events = self._held(spark, self._newest)
        rest = credited(events.where(L.is_label(L.CLICK)), events.where(~L.is_label(L.CLICK)))
        rest.write.mode("overwrite").parquet(f"{self.path}/credited/batch_id={self._newest + 1}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The applications credited so far."""
        return read_partitions(spark, f"{self.path}/credited", "batch_id", ["*"], f"{CREDITED}, batch_id long").drop("batch_id")
