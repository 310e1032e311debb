"""Replay the topic from a chosen time, and put the result in the place of earlier stream loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.time import UTC
from hourglass.sources.fact_table import FactTable
from hourglass.streaming.decode import decode_messages
from hourglass.streaming.loads import stream_fact_writer
from hourglass.streaming.sinks import for_each_batch
from hourglass.streaming.stateful import FirstDeliveries


def replay(messages: DataFrame, table: FactTable, day: dt.date, partitions: int, work: str) -> DataFrame:
    """Load the messages from ``day`` on again; returns the stream rows now in the table.

    ``messages`` is the topic as a stream; a broker can be asked to start at
    that day, and earlier messages are skipped in any case.  Everything is
    rolled up in a table of its own under ``work`` first.  Only when the topic
    has been read does one commit replace the stream loads' rows of these days.
    Started again with the same ``work``, an interrupted replay goes on where it
    stopped.  Rows of batch loads, of earlier days and without a day stay.
    """
    start = dt.datetime.combine(day, dt.time(), tzinfo=UTC)
    staged = FactTable(table.spark, f"{work}/replayed")
    to_fact = stream_fact_writer(staged, "replay")

    def downstream(first: DataFrame, batch_id: int, query_id: str) -> None:
        to_fact(decode_messages(first).where(F.col("ts") >= F.lit(start)), batch_id, query_id)

    firsts = FirstDeliveries(f"{work}/messages", partitions, downstream)
    query = for_each_batch(messages.where(F.col("msg_ts") >= F.lit(start)), firsts.write, f"{work}/checkpoint")
    firsts.finish(table.spark, query.id)
    staged.refresh()
    stale = f"sources = '{L.STREAM_SOURCE}' AND dates >= DATE '{day}'"
    table.replace_where(stale, staged.read(), f"replay-{day}")
    return table.read().where(stale)
