"""The message topic as a stream, from a broker or from stored messages.

Both forms give the same columns (``msg_topic``, ``msg_partition``,
``msg_offset``, ``msg_ts``, ``msg_key``, ``msg_value``), so every streaming
job runs unchanged on either.  The broker form needs the Kafka connector on
the classpath.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    starting_time: dt.datetime | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; offsets are tracked by the query's checkpoint.

    A new query begins at ``starting_offsets`` (``earliest`` or ``latest``) or,
    if given, with the messages that arrived from ``starting_time`` on.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if starting_time is not None:
        # A partition without messages since then begins at its end.
        reader = reader.option("startingTimestamp", str(int(starting_time.timestamp() * 1000)))
        reader = reader.option("startingOffsetsByTimestampStrategy", "latest")
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_ts"),
        F.col("topic").alias("msg_topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
