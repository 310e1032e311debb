"""Running streaming queries and writing micro-batches exactly once.

``foreachBatch`` may replay a micro-batch after a failure.  Every writer here
derives its output location or load id from the batch id, so a replay
replaces what the first attempt wrote instead of adding to it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True, every: str = "5 seconds") -> StreamingQuery:
    """Start with a checkpoint; ``once`` drains what is available and stops.

    Without ``once`` the query triggers every ``every`` until stopped; a
    restart with the same checkpoint resumes after the last committed batch.
    """
    query = _started(writer, checkpoint, once, every)
    if once:
        query.awaitTermination()
    return query


def _started(writer: DataStreamWriter, checkpoint: str, once: bool, every: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)).start()


def for_each_batch(stream: DataFrame, write: Callable[[DataFrame, int, str], None], checkpoint: str, once: bool = True,
                   every: str = "5 seconds") -> StreamingQuery:
    """Run ``write`` on every micro-batch, with the batch's id and the query's.

    The checkpoint keeps the query's id over restarts, so both together name a
    micro-batch for good, even among several streams into one table.
    """
    query_id: Future[str] = Future()
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write(batch, batch_id, query_id.result()))
    query = _started(writer, checkpoint, once, every)
    query_id.set_result(query.id)
    if once:
        query.awaitTermination()
    return query


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key from a change log partitioned by ``batch_id``."""
    from pyspark.sql import functions as F

    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


class ChangeLog:
    """Latest value per key of a streaming aggregate run in ``update`` mode.

    Each micro-batch's changed rows are written under
    ``changes/batch_id=<id>`` (a replay rewrites its own folder).  Every
    ``snapshot_every`` batches the newest row per key is folded into
    ``snapshot/batch_id=<id>``, so a reader combines one snapshot with the
    changes after it instead of the whole history.
    """

    def __init__(self, path: str, keys: list[str], snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = keys
        self.snapshot_every = snapshot_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{self.path}/changes", batch_id)
        if self.keys and batch_id > 0 and batch_id % self.snapshot_every == 0:
            spark = batch.sparkSession
            snapshot = self._latest(spark, upto=batch_id)
            snapshot.withColumn("batch_id", _lit_long(batch_id)).write.mode("overwrite").parquet(
                f"{self.path}/snapshot/batch_id={batch_id}"
            )

    def _latest(self, spark, upto: int | None = None) -> DataFrame:
        from pyspark.sql import functions as F

        changes = spark.read.parquet(f"{self.path}/changes")
        snapshot_ids = self._snapshot_ids(spark, upto)
        if snapshot_ids:
            base = max(snapshot_ids)
            snapshot = spark.read.parquet(f"{self.path}/snapshot/batch_id={base}")
            changes = changes.where(F.col("batch_id") > base).unionByName(snapshot)
        if upto is not None:
            changes = changes.where(F.col("batch_id") <= upto)
        return latest_per_key(changes, self.keys) if self.keys else (
            changes.orderBy(F.col("batch_id").desc()).limit(1).drop("batch_id")
        )

    def _snapshot_ids(self, spark, upto: int | None) -> list[int]:
        from pyspark.sql import functions as F

        try:
            ids = spark.read.parquet(f"{self.path}/snapshot").select("batch_id").distinct()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # no snapshot folded yet
        if upto is not None:
            ids = ids.where(F.col("batch_id") < upto)
        return [r[0] for r in ids.collect()]

    def read(self, spark) -> DataFrame:
        """The newest row per key."""
        return self._latest(spark)


def _lit_long(value: int):
    from pyspark.sql import functions as F

    return F.lit(value).cast("bigint")
