"""Streaming loads into the hourly fact table.

* ``stream_to_fact``      messages -> decoded events -> per-batch roll-up -> fact;
* ``log_to_fact``         the growing log -> per-trigger batch load (with jobs) -> fact;
* ``quarantine_stream``   bad messages to a dead-letter table, good ones to the fact.

Each micro-batch becomes one load of the fact table, named after the query's
id and the batch's: a replayed batch rewrites its own load and is committed
once.  Empty micro-batches write nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.time import instant, parse_key_feed_time
from hourglass.operators import rollup
from hourglass.sources.fact_table import FactTable
from hourglass.sources.tables import read_partitions, write_partitions
from hourglass.streaming.decode import decode_messages, with_problem
from hourglass.streaming.sinks import for_each_batch, write_batch_partition

log = logging.getLogger(__name__)


def _batch_events(decoded: DataFrame) -> DataFrame:
    """Decoded messages as roll-up input: the parsed time stands in for the event time."""
    return decoded.select(F.col("ts").alias("created_at"), *[c for c in rollup.EVENT_COLUMNS if c != "created_at"])


def stream_fact_writer(table: FactTable, name: str):
    """Appends each non-empty micro-batch's roll-up as one load (for ``for_each_batch``)."""

    def write(batch: DataFrame, batch_id: int, query_id: str) -> None:
        if batch.isEmpty():
            return
        rows = table.append(rollup.microbatch_fact(_batch_events(batch)), f"{name}-{query_id}-{batch_id:012d}")
        log.info("stream %s batch %d: %d rows", name, batch_id, rows)

    return write


def stream_to_fact(messages: DataFrame, table: FactTable, checkpoint: str, name: str = "stream", once: bool = True,
                   every: str = "5 seconds"):
    """Consume the message stream into the fact table (no job lookup, zero-filled)."""
    return for_each_batch(decode_messages(messages), stream_fact_writer(table, name), checkpoint, once, every)


def key_feed_to_fact(messages: DataFrame, table: FactTable, checkpoint: str, once: bool = True, every: str = "5 seconds"):
    """Consume a feed of log rows, published by key time, into the fact table like the message stream."""
    decoded = decode_messages(messages, value="value", keep=[], parse_time=parse_key_feed_time)
    return for_each_batch(decoded, stream_fact_writer(table, "key-feed"), checkpoint, once, every)


LOADED_KEYS = "create_time string, dates date, batch_id long"


def log_fact_writer(table: FactTable, jobs: DataFrame, name: str):
    """Loads the events of each micro-batch that no earlier one has loaded.

    Copies of an event share its time, so the keys loaded so far are kept by
    event day, and a micro-batch is compared with its own days only.
    """

    def write(batch: DataFrame, batch_id: int, query_id: str) -> None:
        keys_path = f"{table.root}/loaded_keys/{name}-{query_id}"
        dated = rollup.distinct_events(batch.where(F.col("created_at").isNotNull())).withColumn("dates", F.to_date("created_at"))
        days = [row[0] for row in dated.select("dates").distinct().collect()]
        loaded = read_partitions(batch.sparkSession, keys_path, "dates", days, LOADED_KEYS)
        # A replayed micro-batch must not meet the keys of its first attempt.
        loaded = loaded.where(F.col("batch_id") < batch_id).select("create_time", "dates")
        events = dated.join(loaded, ["create_time", "dates"], "left_anti").persist()
        try:
            latest = instant(events.agg(F.max("created_at")).first()[0])
            if latest is None:
                return
            keys = events.select("create_time", "dates", F.lit(batch_id).alias("batch_id"))
            write_partitions(keys, keys_path, ["dates", "batch_id"])
            stamp = F.lit(latest.replace(microsecond=0)) + F.expr("INTERVAL 1 SECOND")
            facts = rollup.hourly_fact(events, jobs, stamp, L.BATCH_SOURCE)
            rows = table.append(facts, f"{name}-{query_id}-{batch_id:012d}", cursor=latest)
            log.info("log load %s batch %d: %d rows", name, batch_id, rows)
        finally:
            events.unpersist()

    return write


def log_to_fact(log_stream: DataFrame, jobs: DataFrame, table: FactTable, checkpoint: str, name: str = "log", once: bool = True,
                every: str = "5 seconds"):
    """Keep the job-enriched fact current from the growing log.

    Every event counts once, however late it or a copy of it arrives.
    """
    return for_each_batch(log_stream, log_fact_writer(table, jobs, name), checkpoint, once, every)


def quarantine_writer(table: FactTable, quarantine_path: str, name: str):
    """Route each batch: bad messages to the dead-letter table, good ones to the fact."""
    to_fact = stream_fact_writer(table, name)

    def write(batch: DataFrame, batch_id: int, query_id: str) -> None:
        judged = with_problem(batch).persist()
        try:
            bad = judged.where(F.col("reason").isNotNull()).select(
                "msg_topic", "msg_partition", "msg_offset", "reason", "raw", "msg_ts"
            )
            write_batch_partition(bad, quarantine_path, batch_id)
            to_fact(decode_messages(judged.where(F.col("reason").isNull())), batch_id, query_id)
        finally:
            judged.unpersist()

    return write


def quarantine_stream(messages: DataFrame, table: FactTable, quarantine_path: str, checkpoint: str,
                      name: str = "checked", once: bool = True):
    return for_each_batch(messages, quarantine_writer(table, quarantine_path, name), checkpoint, once)
