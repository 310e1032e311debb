"""Message feeds: publish JSON values to a topic or a folder, and keep a cursor.

Offline, a feed is a folder of text files with one message value per line,
which a file stream consumes like a topic.  With a broker, the same values go
to a Kafka topic as unkeyed messages (the connector jar must be on the
classpath).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hourglass.functions.time import instant

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("cursor", T.TimestampType()),
        T.StructField("cursor_key", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)


def publish(values: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Publish the ``value`` column: one unkeyed message per row.

    ``target`` is a topic name when ``kafka_servers`` is given, else a folder.
    Writing a folder in ``append`` mode adds new files beside earlier sends.
    """
    if kafka_servers:
        (
            values.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", target)
            .save()
        )
    else:
        values.select("value").write.mode("append").text(target)


def new_topic(spark: SparkSession, folder: str) -> str:
    """An empty message folder, so that readers find it before the first message."""
    spark.createDataFrame([], "value string").write.text(folder)
    return folder


class CursorStore:
    """An append-only log of cursor positions under ``path``; the newest wins."""

    def __init__(self, spark: SparkSession, path: str, new: bool = False):
        self.spark = spark
        self.path = path
        self._rows: list | None = [] if new else None

    def _read(self) -> list:
        if self._rows is None:
            try:
                self._rows = self.spark.read.schema(CURSOR_SCHEMA).parquet(self.path).collect()
            except AnalysisException:  # no cursor stored yet
                self._rows = []
        return self._rows

    def get(self, default=None):
        rows = self._read()
        if not rows:
            return default, None
        last = max(rows, key=lambda r: r["seq"])
        return instant(last["cursor"]), last["cursor_key"]

    def put(self, cursor, cursor_key: str | None = None, messages: int = 0) -> None:
        seq = max((r["seq"] for r in self._read()), default=-1) + 1
        now = dt.datetime.now(dt.timezone.utc)
        row = (seq, cursor, cursor_key, messages, now)
        self.spark.createDataFrame([row], CURSOR_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self._rows = None
