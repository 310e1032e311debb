"""How far a topic has been read, partition by partition.

A partition delivers its messages in order of arrival, but one micro-batch can
bring a month of one partition and nothing of another.  Only what lies before
the newest message of every partition can no longer change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.time import instant

PROGRESS = "msg_topic string, msg_partition int, newest timestamp"


def settled_before(batch: DataFrame, batch_id: int, path: str, partitions: int) -> dt.datetime | None:
    """The arrival time before which every message has been read.

    None until all ``partitions`` of the topic have delivered something.  Each
    micro-batch writes the newest arrival of every partition under its own id
    in ``path``, so a replayed one starts from what its first attempt saw.
    """
    spark = batch.sparkSession
    newest = batch.select("msg_topic", "msg_partition", F.col("msg_ts").alias("newest"))
    if batch_id > 0:
        newest = newest.unionByName(spark.read.schema(PROGRESS).parquet(f"{path}/batch_id={batch_id - 1}"))
    newest = newest.groupBy("msg_topic", "msg_partition").agg(F.max("newest").alias("newest"))
    newest.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    written = spark.read.schema(PROGRESS).parquet(f"{path}/batch_id={batch_id}")
    known, oldest = written.agg(F.count("*"), F.min("newest")).first()
    return instant(oldest) if known >= partitions else None
