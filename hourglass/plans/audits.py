"""Audits of the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.time import seconds_between

# Delay buckets of message arrival after the event time: name and lower bound
# in seconds (each bucket ends where the next begins).
DELAY_BUCKETS = [
    ("early", None),
    ("0-1m", 0),
    ("1-10m", 60),
    ("10-60m", 600),
    ("1-6h", 3600),
    ("6h+", 21600),
]


def delay_bucket(delay):
    expr = F.when(delay < 0, F.lit("early"))
    for (name, lo), (_, hi) in zip(DELAY_BUCKETS[1:], DELAY_BUCKETS[2:] + [(None, None)]):
        expr = expr.when(delay < hi, F.lit(name)) if hi is not None else expr.otherwise(F.lit(name))
    return expr


def message_lateness(decoded: DataFrame) -> DataFrame:
    """Messages with a parsed event time per arrival-delay bucket, all six buckets present."""
    delay = seconds_between("msg_ts", "ts")
    counts = (
        decoded.where(F.col("ts").isNotNull())
        .groupBy(delay_bucket(delay).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    spark = decoded.sparkSession
    buckets = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(DELAY_BUCKETS)], "bucket string, pos int")
    filled = F.broadcast(buckets).join(counts, "bucket", "left").select(
        "bucket", "pos", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )
    # Six rows reach this window.
    total = F.sum("messages").over(Window.partitionBy(F.lit(0)))
    share = F.when(total > 0, F.col("messages") / total).otherwise(F.lit(0.0))
    return filled.select("bucket", "messages", share.alias("share"), "pos").orderBy("pos").drop("pos")
