"""Standalone entry points: scheduled incremental loads and long-running streams.

    python -m hourglass incremental --tables DIR --fact DIR [--every 5]
    python -m hourglass relational  --tables DIR --sink FILE [--every 5]
    python -m hourglass stream      --tables DIR --fact DIR --checkpoint DIR [--kafka HOSTS --topic NAME] [--start TIME]
    python -m hourglass continuous  --tables DIR --fact DIR --checkpoint DIR
    python -m hourglass feed        --tables DIR --target DIR_OR_TOPIC --cursor DIR [--by key] [--kafka HOSTS] [--every 5]
    python -m hourglass key-stream  --source DIR --fact DIR --checkpoint DIR

``incremental`` repeats one incremental run every ``--every`` seconds until
stopped; a failed run raises (the cursor only moves with a committed load, so
the next start resumes where the last good run ended).  ``relational`` does the
same into a database table.  ``--sink`` names a JSON file with Spark's JDBC
options (``url``, ``dbtable``, ``user`` and so on).  These two and ``feed`` take
the log from another source with ``--log``, a JSON file with its ``format`` and
that format's options, such as a path, or a keyspace and table.  ``stream`` consumes
the message topic into the fact table and ``continuous`` keeps the fact
current from the growing log; both run until stopped and resume from their
checkpoint.  ``feed`` publishes the log's new tracked events as JSON
messages every ``--every`` seconds, storing its cursor after each send.  With
``--by key`` it sends all columns of the rows with newer keys, late events
included, which ``key-stream`` consumes into the fact table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hourglass.functions.time import DEFAULT_FEED_CURSOR, DEFAULT_SINK_MARK
from hourglass.plans import loads
from hourglass.sources.fact_table import FactTable
from hourglass.sources.tables import Tables

log = logging.getLogger("hourglass")


def open_fact(spark: SparkSession, root: str, seed: str | None = None) -> FactTable:
    """The fact table at ``root``; created (adopting ``seed``) when it has no commits yet."""
    table = FactTable(spark, root)
    if not table.commits():
        table = loads.open_table(spark, root, seed)
    return table


def options_in(path: str | None) -> dict[str, str] | None:
    """A JSON file's object of options."""
    if path is None:
        return None
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def run_incremental(spark: SparkSession, tables_dir: str, fact_root: str, every: float, runs: int | None = None,
                    source: dict[str, str] | None = None) -> None:
    t = Tables.of(spark, tables_dir, source)
    table = open_fact(spark, fact_root, t.path("tracking_hourly"))
    done = 0
    while runs is None or done < runs:
        started = time.monotonic()
        table.refresh()
        load_id = loads.incremental_load(t.tracking(), t.job(), table)
        log.info("run %d: %s in %.2fs", done, load_id or "no new events", time.monotonic() - started)
        done += 1
        time.sleep(every)


def run_relational(spark: SparkSession, tables_dir: str, sink: dict[str, str], every: float, source: dict[str, str] | None = None) -> None:
    """Append new hours to a database table every ``every`` seconds, going on from its newest stamp."""
    from hourglass.sources.jdbc import append_jdbc, newest_batch_stamp

    t = Tables.of(spark, tables_dir, source)
    properties = {name: value for name, value in sink.items() if name not in ("url", "dbtable")}
    url, table = sink["url"], sink["dbtable"]
    while True:
        mark = newest_batch_stamp(spark, url, table, DEFAULT_SINK_MARK, properties)
        stamp = loads.load_by_stamp(t.tracking(), t.job(), mark, lambda facts: append_jdbc(facts, url, table, properties))
        log.info("relational run: %s", stamp or "no new events")
        time.sleep(every)


def run_feed(spark: SparkSession, tables_dir: str, target: str, cursor_dir: str, every: float,
             kafka_servers: str | None = None, runs: int | None = None, by_key: bool = False,
             source: dict[str, str] | None = None) -> None:
    """Publish new log rows every ``every`` seconds; the cursor moves after each send."""
    from hourglass.plans.change_feed import event_feed, key_feed
    from hourglass.sources.feeds import CursorStore

    t = Tables.of(spark, tables_dir, source)
    done = 0
    while runs is None or done < runs:
        cursors = CursorStore(spark, cursor_dir)
        if by_key:
            cursor, _ = key_feed(t.tracking(), target, cursors, DEFAULT_FEED_CURSOR, kafka_servers)
        else:
            cursor = event_feed(t.tracking(), target, cursors, kafka_servers)
        log.info("feed run %d: cursor at %s", done, cursor)
        done += 1
        time.sleep(every)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourglass")
    parser.add_argument("command", choices=["incremental", "relational", "stream", "continuous", "feed", "key-stream"])
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--log", help="JSON file saying where the log is, if not among the tables")
    parser.add_argument("--sink", help="JSON file with the JDBC options of the fact table in a database")
    parser.add_argument("--source", help="folder that a feed by key writes its messages to")
    parser.add_argument("--by", choices=["time", "key"], default="time", help="what the feed's cursor follows")
    parser.add_argument("--start", default="earliest", help="where a new stream begins: earliest, latest (Kafka only) or a UTC time, such as 2025-06-05T00:00")
    parser.add_argument("--fact", help="root folder of the fact table")
    parser.add_argument("--checkpoint", help="streaming checkpoint folder")
    parser.add_argument("--every", default="5", help="seconds between runs or triggers")
    parser.add_argument("--kafka", help="Kafka bootstrap servers; the topic is read or written there")
    parser.add_argument("--topic", default="ad_events", help="topic of the message stream")
    parser.add_argument("--target", help="feed target: a folder, or a topic with --kafka")
    parser.add_argument("--cursor", help="folder holding the feed's cursor")
    parser.add_argument("--max-files", type=int, help="new files taken per trigger by file streams (default: all)")
    parser.add_argument("--max-offsets", type=int, help="messages taken per trigger from Kafka (default: all)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"hourglass-{args.command}").getOrCreate()
    if args.command == "key-stream":
        if not (args.source and args.fact and args.checkpoint):
            parser.error("--source, --fact and --checkpoint are required for key-stream")
        from hourglass.session import use_utc
        from hourglass.streaming.loads import key_feed_to_fact

        use_utc(spark)
        messages = spark.readStream.schema("value string").text(args.source)
        key_feed_to_fact(messages, open_fact(spark, args.fact), args.checkpoint, once=False, every=f"{args.every} seconds").awaitTermination()
        return
    if not args.tables:
        parser.error("--tables is required")
    if args.command == "feed":
        if not (args.target and args.cursor):
            parser.error("--target and --cursor are required for the feed")
        run_feed(spark, args.tables, args.target, args.cursor, float(args.every), args.kafka, by_key=args.by == "key", source=options_in(args.log))
        return
    if args.command == "relational":
        if not args.sink:
            parser.error("--sink is required for relational")
        run_relational(spark, args.tables, options_in(args.sink), float(args.every), options_in(args.log))
        return
    if not args.fact:
        parser.error("--fact is required")
    if args.command == "incremental":
        run_incremental(spark, args.tables, args.fact, float(args.every), source=options_in(args.log))
        return
    if not args.checkpoint:
        parser.error("--checkpoint is required for streams")
    t = Tables.of(spark, args.tables)
    table = open_fact(spark, args.fact)
    every = f"{args.every} seconds"
    if args.command == "stream":
        from hourglass.sources.messages import kafka_stream
        from hourglass.streaming.loads import stream_to_fact

        named = args.start in ("earliest", "latest")
        since = None if named else dt.datetime.fromisoformat(args.start).replace(tzinfo=dt.timezone.utc)
        if args.kafka:
            offsets = args.start if named else "earliest"
            messages = kafka_stream(spark, args.kafka, args.topic, offsets, args.max_offsets, since)
        elif args.start == "latest":
            parser.error("stored messages can be read from the earliest or from a time")
        else:
            messages = t.stream("tracking_messages", args.max_files)
            messages = messages if since is None else messages.where(F.col("msg_ts") >= F.lit(since))
        query = stream_to_fact(messages, table, args.checkpoint, once=False, every=every)
    else:
        from hourglass.streaming.loads import log_to_fact

        query = log_to_fact(t.stream("tracking", args.max_files), t.job(), table, args.checkpoint, once=False, every=every)
    log.info("started %s every %s", query.name or query.id, every)
    query.awaitTermination()


if __name__ == "__main__":
    main()
