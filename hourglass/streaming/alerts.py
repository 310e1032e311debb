"""Spend alerts over the message topic: once per campaign and day, while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.sources.tables import read_partitions, write_partitions
from hourglass.streaming.decode import decode_messages

KEY = ["campaign_id", "dates"]
ORDER = ["msg_ts", "msg_partition", "msg_offset"]
ALERT = "campaign_id int, dates date, msg_ts timestamp, msg_partition int, msg_offset long, spend double, batch_id long"
SPENT = "campaign_id int, dates date, spend double, batch_id long"


def priced_clicks(messages: DataFrame) -> DataFrame:
    """Clicks with a time, a campaign and a bid, however late they arrived."""
    clicks = decode_messages(messages).where(L.is_label(L.CLICK) & F.col("ts").isNotNull() & F.col("campaign_id").isNotNull() & F.col("bid").isNotNull())
    return clicks.select("campaign_id", F.to_date("ts").alias("dates"), *ORDER, "bid")


def first_over(clicks: DataFrame, spent: DataFrame, limit: float) -> DataFrame:
    """For each campaign and day, the click that first brings its spend above ``limit``.

    ``spent`` holds earlier spend.  Sums run within hours of arrival and then
    over those hours, so that a busy campaign is spread over tasks.
    """
    hour = F.date_trunc("hour", "msg_ts").alias("hour")
    within = Window.partitionBy(*KEY, "hour").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    running = clicks.select("*", hour).withColumn("running", F.sum("bid").over(within))
    hours = running.groupBy(*KEY, "hour").agg(F.sum("bid").alias("spend"))
    earlier = Window.partitionBy(*KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("spend").over(earlier), F.lit(0.0)) + F.coalesce("spent", F.lit(0.0))
    hours = hours.join(spent.withColumnRenamed("spend", "spent"), KEY, "left").select(*KEY, "hour", before.alias("before"))
    over = running.join(hours, [*KEY, "hour"]).withColumn("spend", F.col("before") + F.col("running")).where(F.col("spend") > limit)
    return over.groupBy(*KEY).agg(F.min(F.struct(*ORDER, "spend")).alias("first")).select(*KEY, "first.*")


class SpendAlerts:
    """An alert table under ``path``, fed with first deliveries in their order of arrival.

    What each micro-batch adds to a day's spend is stored by day, so later ones
    read only the days they touch.  A replayed micro-batch rewrites what its
    first attempt wrote.
    """

    def __init__(self, path: str, limit: float):
        self.path, self.limit = path, limit

    def write(self, messages: DataFrame, batch_id: int, query_id: str = "") -> None:
        spark, clicks = messages.sparkSession, priced_clicks(messages).persist()
        try:
            days = [str(row[0]) for row in clicks.select("dates").distinct().collect()]
            if not days:
                return
            earlier = F.col("batch_id") < batch_id
            spent = read_partitions(spark, f"{self.path}/spent", "dates", days, SPENT).where(earlier)
            alerted = read_partitions(spark, f"{self.path}/alerts", "dates", days, ALERT).where(earlier)
            alerts = first_over(clicks, spent.groupBy(*KEY).agg(F.sum("spend").alias("spend")), self.limit).join(alerted, KEY, "left_anti")
            write_partitions(alerts.withColumn("batch_id", F.lit(batch_id)), f"{self.path}/alerts", ["dates", "batch_id"])
            spend = clicks.groupBy(*KEY).agg(F.sum("bid").alias("spend"))
            write_partitions(spend.withColumn("batch_id", F.lit(batch_id)), f"{self.path}/spent", ["dates", "batch_id"])
        finally:
            clicks.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All alerts so far."""
        # There is no folder before the first alert.
        return read_partitions(spark, f"{self.path}/alerts", "dates", ["*"], ALERT).select(*KEY, *ORDER, "spend")
