"""Streaming loads: totals match the batch roll-up, and restarts neither lose nor repeat."""

import tempfile

from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.operators import rollup
from hourglass.sources.fact_table import FactTable
from hourglass.sources.tables import Tables, file_stream
from hourglass.streaming.decode import decode_messages
from hourglass.streaming.loads import stream_to_fact

KEYS = schemas.FACT_KEYS
MEASURES = ["spend_hour", *schemas.FACT_COUNTS]


def summed(df):
    return {
        tuple(r[:6]): tuple(r[6:])
        for r in df.groupBy(*KEYS).agg(*[F.sum(c).cast("double") for c in MEASURES]).collect()
    }


def split_messages(spark, t, parts):
    """The stored messages written as several files, to be consumed one file per trigger."""
    folder = tempfile.mkdtemp(prefix="topic-")
    msgs = t.messages().withColumn("part", F.pmod(F.col("msg_offset"), F.lit(parts)))
    for p in range(parts):
        msgs.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_stream_totals_survive_restart(spark, small):
    t = Tables.of(spark, small)
    folder = split_messages(spark, t, 3)
    expected = summed(rollup.microbatch_fact(
        decode_messages(t.messages()).select(F.col("ts").alias("created_at"), *rollup.EVENT_COLUMNS[1:])
    ))
    work = tempfile.mkdtemp(prefix="stream-")
    table = FactTable.create(spark, work + "/fact")
    stream = file_stream(spark, folder, schemas.MESSAGES, max_files_per_trigger=1)
    stream_to_fact(stream, table, work + "/ckpt")
    table.refresh()
    assert len(table.commits()) == 3
    assert summed(table.read()) == expected
    # A restart with nothing new commits nothing and changes no total.
    stream_to_fact(file_stream(spark, folder, schemas.MESSAGES, 1), table, work + "/ckpt")
    table.refresh()
    assert len(table.commits()) == 3
    assert summed(table.read()) == expected


def test_windowed_hourly_counts_only_timely_messages(spark, small):
    from hourglass import jobs

    t = Tables.of(spark, small)
    got = jobs.stream_windowed_hourly(spark, small)
    decoded = decode_messages(t.messages())
    timely = decoded.where(
        F.col("ts").isNotNull() & ((F.unix_micros("msg_ts") - F.unix_micros("ts")) <= 3_600_000_000)
    )
    assert got.agg(F.sum("clicks")).first()[0] == timely.where(F.col("custom_track") == "click").count()
    assert got.count() == got.select("window_start", "job_id", "publisher_id", "campaign_id", "group_id").distinct().count()


def test_dedup_matches_definition(spark, small):
    """First deliveries equal a brute-force reading of the copy rule."""
    import pandas as pd

    from hourglass import jobs

    t = Tables.of(spark, small)
    got = {tuple(r) for r in jobs.stream_dedup(spark, small).collect()}
    pdf = t.messages().select("msg_topic", "msg_partition", "msg_offset", "msg_ts", "msg_value").toPandas()
    pdf = pdf.sort_values(["msg_ts", "msg_partition", "msg_offset"])
    last = {}
    keep = set()
    for r in pdf.itertuples(index=False):
        v = r.msg_value
        if v is None or len(v) == 0:
            keep.add((r.msg_topic, r.msg_partition, r.msg_offset))
            continue
        v = bytes(v)
        prev = last.get(v)
        if prev is None or (r.msg_ts - prev) > pd.Timedelta(hours=24):
            keep.add((r.msg_topic, r.msg_partition, r.msg_offset))
        last[v] = r.msg_ts
    assert got == keep


def test_log_stream_counts_copies_once_across_batches(spark, small):
    """Copies of an event written to different files (and triggers) still count once."""
    from hourglass.jobs import _summed
    from hourglass.plans import loads
    from hourglass.streaming.loads import log_to_fact

    t = Tables.of(spark, small)
    folder = tempfile.mkdtemp(prefix="log-")
    rows = t.tracking()
    # Each stored row goes to a file chosen by its position among its copies,
    # so the second copy of an event always lands in a later file.
    from pyspark.sql import Window

    nth = F.row_number().over(Window.partitionBy("create_time").orderBy(F.lit(0))) - 1
    ranked = rows.withColumn("copy", nth).withColumn("part", F.col("copy") + F.pmod(F.xxhash64("create_time"), F.lit(2)))
    for p in range(4):
        ranked.where(F.col("part") == p).drop("copy", "part").coalesce(1).write.mode("append").parquet(folder)
    work = tempfile.mkdtemp(prefix="cont-")
    table = FactTable.create(spark, work + "/fact")
    log_to_fact(file_stream(spark, folder, schemas.TRACKING, max_files_per_trigger=1), t.job(), table, work + "/ckpt")
    table.refresh()
    assert len(table.commits()) >= 2
    batch = FactTable.create(spark, tempfile.mkdtemp(prefix="one-") + "/fact")
    loads.load_all(t.tracking(), t.job(), batch)
    want = {tuple(r) for r in _summed(batch.read(), "bigint", with_company=True).collect()}
    got = {tuple(r) for r in _summed(table.read(), "bigint", with_company=True).collect()}
    assert got == want


def test_replayed_quarantine_batch_is_written_once(spark, small):
    from hourglass.streaming.loads import quarantine_writer

    t = Tables.of(spark, small)
    work = tempfile.mkdtemp(prefix="replay-")
    table = FactTable.create(spark, work + "/fact")
    write = quarantine_writer(table, work + "/bad", "checked")
    batch = t.messages()
    write(batch, 3, "query")
    write(batch, 3, "query")
    assert len(table.commits()) == 1
    assert spark.read.parquet(work + "/bad").count() == spark.read.parquet(work + "/bad/batch_id=3").count()


def test_change_log_snapshots_keep_the_latest_rows(spark):
    from hourglass.streaming.sinks import ChangeLog

    # Running counts per key, made up for the test: key "a" changes in every batch.
    log = ChangeLog(tempfile.mkdtemp(prefix="changes-"), ["k"], snapshot_every=2)
    for batch_id in range(5):
        rows = [("a", batch_id)] + ([("b", 10 + batch_id)] if batch_id in (0, 3) else [])
        log.write(spark.createDataFrame(rows, "k string, n long"), batch_id)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [("a", 4), ("b", 13)]


def by_partition(spark, t):
    """The topic with one partition per file, so that a trigger reads a whole partition and no other."""
    folder = tempfile.mkdtemp(prefix="partitions-")
    for row in t.messages().select("msg_partition").distinct().orderBy("msg_partition").collect():
        t.messages().where(F.col("msg_partition") == row[0]).coalesce(1).write.mode("append").parquet(folder)
    return file_stream(spark, folder, schemas.MESSAGES, max_files_per_trigger=1)


def test_windows_and_copies_do_not_depend_on_the_triggers(spark, small):
    from hourglass import jobs
    from hourglass.streaming.sinks import for_each_batch, start
    from hourglass.streaming.stateful import FirstDeliveries, HourlyWindows

    t = Tables.of(spark, small)
    partitions = t.messages().select("msg_partition").distinct().count()
    work = tempfile.mkdtemp(prefix="triggers-")
    windows = HourlyWindows(work + "/windows", partitions)
    start(decode_messages(by_partition(spark, t)).writeStream.foreachBatch(windows.write), work + "/c1")
    want = sorted(map(str, jobs.stream_windowed_hourly(spark, small).collect()))
    assert sorted(map(str, windows.read(spark, with_open=True).collect())) == want
    assert 0 < windows.read(spark).count() < len(want)  # the last hours stay open

    firsts = FirstDeliveries(work + "/firsts", partitions)
    for_each_batch(by_partition(spark, t), firsts.write, work + "/c2")
    firsts.finish(spark)
    ids = ["msg_topic", "msg_partition", "msg_offset"]
    got = firsts.read(spark).select(ids)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, jobs.stream_dedup(spark, small).collect()))


def test_two_streams_share_a_table(spark, small):
    t = Tables.of(spark, small)
    work = tempfile.mkdtemp(prefix="two-")
    table = FactTable.create(spark, work + "/fact")
    for name in ("a", "b"):
        stream_to_fact(t.stream("tracking_messages"), table, f"{work}/{name}")
    once = t.messages().transform(decode_messages).where("custom_track = 'click'").count()
    assert table.read().agg(F.sum("clicks")).first()[0] == 2 * once
