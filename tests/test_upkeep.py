"""Jobs that keep stored tables right: repairs, refreshes, replays, alerts and feeds, run again and interrupted."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.functions.time import utc
from hourglass.operators import rollup, sketches
from hourglass.plans import loads, traffic_quality
from hourglass.plans.archive import ArchivedLog
from hourglass.plans.change_feed import key_feed
from hourglass.plans.dashboard import Summaries
from hourglass.plans.repair import repair
from hourglass.plans.reports import job_funnel, marketing_roi
from hourglass.sources.fact_table import FactTable
from hourglass.sources.feeds import CursorStore, new_topic
from hourglass.sources.tables import Tables, file_stream
from hourglass.streaming import replay as replays
from hourglass.streaming.alerts import SpendAlerts
from hourglass.streaming.attribution import Attribution
from hourglass.streaming.loads import key_feed_to_fact
from hourglass.streaming.recovery import Recovery
from hourglass.streaming.sinks import for_each_batch
from hourglass.streaming.stateful import FirstDeliveries
from tests.test_streams import summed

DAY = dt.date(2025, 6, 5)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def in_turns(spark, t):
    """The topic in three files: one partition whole, then the others up to a day and from it on."""
    folder = tempfile.mkdtemp(prefix="topic-")
    first, early = F.col("msg_partition") == 0, F.col("msg_ts") < F.lit(utc(2025, 6, 15))
    for part in (first, ~first & early, ~first & ~early):
        t.messages().where(part).coalesce(1).write.mode("append").parquet(folder)
    return folder


def seeded(spark, t):
    return loads.open_table(spark, tempfile.mkdtemp(prefix="fact-") + "/fact", t.path("tracking_hourly"))


def test_repaired_days_agree_with_the_log(spark, small):
    t = Tables.of(spark, small)
    table = seeded(spark, t)
    before = table.read()
    changed = [r["dates"] for r in repair(t.tracking(), t.job(), table, tempfile.mkdtemp(prefix="staging-")).collect()]
    assert changed
    others = F.col("dates").isNull() | ~F.col("dates").isin(changed)
    assert rows(table.read().where(others)) == rows(before.where(others))
    day = changed[0]
    events = rollup.distinct_events(t.tracking().where(F.to_date("created_at") == F.lit(day)))
    expected = loads.batch_fact(events, t.job(), loads.newest_time(events))
    assert rows(table.read().where(F.col("dates") == F.lit(day))) == rows(rollup.to_fact_schema(expected))
    assert repair(t.tracking(), t.job(), table, tempfile.mkdtemp(prefix="staging-")).count() == 0


def test_refreshed_summaries_equal_new_ones(spark, small):
    t = Tables.of(spark, small)
    summaries = Summaries(spark, tempfile.mkdtemp(prefix="summaries-"))
    summaries.refresh(t.fact().where(F.col("updated_at") <= F.lit(utc(2025, 6, 7))), t.publishers())

    def files():
        stored = summaries.job_days().select("dates", F.input_file_name().alias("file")).distinct().collect()
        return {(r["dates"], r["file"]) for r in stored}

    before = files()
    touched = {r["dates"] for r in summaries.refresh(t.fact(), t.publishers()).collect()}
    assert {d for d, _ in before ^ files()} <= touched < {d for d, _ in before} | touched
    columns = ["publisher_id", "dates", "total_spend", "cpc", "cpa", "cpql"]
    assert rows(summaries.publisher_days().select(columns)) == rows(marketing_roi(t.fact(), t.publishers()).select(columns))
    assert rows(summaries.job_days().select("job_id", "dates", "total_clicks")) == rows(job_funnel(t.fact()).select("job_id", "dates", "total_clicks"))
    assert summaries.refresh(t.fact(), t.publishers()).count() == 0


def test_alerts_do_not_depend_on_triggers_and_restarts(spark, small):
    t = Tables.of(spark, small)

    def alerts(folder, stop_after=None):
        work, seen = tempfile.mkdtemp(prefix="alerts-"), []
        table = SpendAlerts(work, 20.0)

        def write(messages, batch_id, query_id):
            table.write(messages, batch_id, query_id)
            seen.append(batch_id)
            if len(seen) == stop_after:
                raise RuntimeError("stopped for the test")

        firsts = FirstDeliveries(work + "/messages", t.messages().select("msg_topic", "msg_partition").distinct().count(), write)
        stream = file_stream(spark, folder, schemas.MESSAGES, max_files_per_trigger=1)
        if stop_after:
            with pytest.raises(Exception, match="stopped for the test"):
                for_each_batch(stream, firsts.write, work + "/checkpoint")
        firsts.finish(spark, for_each_batch(stream, firsts.write, work + "/checkpoint").id)
        return rows(table.read(spark))

    whole = alerts(t.path("tracking_messages"))
    assert whole and alerts(in_turns(spark, t), stop_after=2) == whole


def test_a_replay_goes_on_after_a_stop_and_can_be_repeated(spark, small, monkeypatch):
    t = Tables.of(spark, small)
    folder, table, work = in_turns(spark, t), seeded(spark, t), tempfile.mkdtemp(prefix="replay-")
    partitions = t.messages().select("msg_topic", "msg_partition").distinct().count()
    stale = (F.col("sources") == "Kafka") & (F.col("dates") >= F.lit(DAY))
    kept = rows(table.read().where(~F.coalesce(stale, F.lit(False))))

    def run(work):
        return summed(replays.replay(file_stream(spark, folder, schemas.MESSAGES, 1), table, DAY, partitions, work))

    plain = replays.stream_fact_writer

    def failing(staged, name):
        def write(batch, batch_id, query_id):
            plain(staged, name)(batch, batch_id, query_id)
            if batch_id == 1:
                raise RuntimeError("stopped for the test")

        return write

    before = rows(table.read())
    with monkeypatch.context() as patch:
        patch.setattr(replays, "stream_fact_writer", failing)
        with pytest.raises(Exception, match="stopped for the test"):
            run(work)
    assert rows(table.read()) == before
    first = run(work)
    assert first and run(tempfile.mkdtemp(prefix="replay-")) == first
    assert rows(table.read().where(~F.coalesce(stale, F.lit(False)))) == kept


def test_key_feed_reaches_the_fact_table_once(spark, small):
    t = Tables.of(spark, small)
    work = tempfile.mkdtemp(prefix="keys-")
    topic, table = new_topic(spark, work + "/topic"), FactTable.create(spark, work + "/fact")
    half = F.col("created_at") < F.lit(utc(2025, 6, 20))
    for log in (t.tracking().where(half), t.tracking(), t.tracking()):
        key_feed(log, topic, CursorStore(spark, work + "/cursor"), utc(2025, 6, 8))
        key_feed_to_fact(spark.readStream.schema("value string").text(topic), table, work + "/checkpoint")
        table.refresh()
    sent = spark.read.text(topic).select(F.get_json_object("value", "$.create_time").alias("create_time")).distinct()
    events = rollup.distinct_events(t.tracking()).join(sent, "create_time", "left_semi")
    assert len(table.commits()) == 2 and summed(table.read()) == summed(rollup.microbatch_fact(events))


def test_compacted_loads_leave_the_log(spark):
    table = FactTable.create(spark, tempfile.mkdtemp(prefix="fact-") + "/fact", log_bucket=4)
    fact = spark.createDataFrame([(1, DAY, 3, utc(2025, 6, 6))], "job_id long, dates date, clicks int, updated_at timestamp")
    for n in range(9):
        table.append(fact, f"stream-a-{n:012d}", cursor=utc(2025, 6, n + 1))
        if n % 3 == 2:
            loads.compact(table)
    opened = FactTable(spark, table.root, log_bucket=4)
    assert len(opened.commits()) < 9 and not opened.append(fact, f"stream-a-{8:012d}")
    assert opened.cursor()[0] == utc(2025, 6, 9) and opened.mark(None) == utc(2025, 6, 6)
    assert rows(opened.read()) == rows(table.read())


def test_reach_is_close_to_exact_counts(spark, medium):
    log = Tables.of(spark, medium).tracking()
    daily = sketches.daily_job_sketches(log)
    events = log.where("created_at is not null and publisher_id is not null and job_id is not null")
    seen = events.select("publisher_id", F.to_date("created_at").alias("day"), "job_id").distinct().toPandas()
    off = []
    for r in sketches.reach(daily, 7, 30).collect():
        own = seen[(seen.publisher_id == r["publisher_id"]) & (seen.day <= r["dates"])]
        for n in (7, 30):
            exact = own[own.day > r["dates"] - dt.timedelta(days=n)].job_id.nunique()
            off.append(abs(r[f"jobs_{n}"] - exact) / exact)
    assert np.mean(np.array(off) <= 0.05) >= 0.95 and max(off) <= 0.15
    between = sketches.reach_between(daily, dt.date(2025, 6, 3), dt.date(2025, 6, 4)).collect()
    for r in between:
        exact = seen[(seen.publisher_id == r["publisher_id"]) & seen.day.between(dt.date(2025, 6, 3), dt.date(2025, 6, 4))].job_id.nunique()
        assert abs(r["jobs"] - exact) <= 0.15 * exact


def test_lead_cost_ranges_hold_the_middle_of_resamples(spark):
    draw = np.random.default_rng(1)
    kinds = {1: [("click", 3)] * 40 + [("click", None)] * 5 + [("qualified", 9)] * 12, 2: [("click", 2)] * 20, 3: [("click", 5)] * 9 + [("qualified", None)] * 2}
    events = [(f"{p}-{i}", utc(2025, 6, 1), bid, track, p) for p, all_events in kinds.items() for i, (track, bid) in enumerate(all_events)]
    log = spark.createDataFrame(events + events[:7], "create_time string, created_at timestamp, bid int, custom_track string, publisher_id long")
    found = {r["publisher_id"]: r for r in traffic_quality.cpql_confidence(log).collect()}
    assert rows(traffic_quality.cpql_confidence(log)) == rows(spark.createDataFrame(list(found.values())))
    assert (found[1]["leads"], found[1]["spend"], found[1]["cpql"]) == (12, 120, 10.0)
    assert found[2][3:] == (None, None, None)
    for p, all_events in kinds.items():
        price = np.array([bid or 0 if track == "click" else 0 for track, bid in all_events])
        lead = np.array([track == "qualified" for track, _ in all_events])
        picked = draw.integers(0, len(price), (20000, len(price)))
        leads = lead[picked].sum(axis=1)
        cost = np.where(leads > 0, price[picked].sum(axis=1) / np.maximum(leads, 1), np.inf)
        low, high = (np.inf if found[p][c] is None else found[p][c] for c in ("low", "high"))
        assert np.mean(cost <= low) >= 0.01 and np.mean(cost < low) <= 0.04
        assert np.mean(cost >= high) >= 0.01 and np.mean(cost > high) <= 0.04


def test_bursts_end_after_the_gap(spark):
    times = [0, 30, 60, 90.5, 110, 300, 300, 1000]  # minutes after ten in the evening
    log = [(str(i), utc(2025, 6, 1, 22) + dt.timedelta(minutes=m), i, "click", 1, 2) for i, m in enumerate(times)]
    schema = "create_time string, created_at timestamp, bid int, custom_track string, job_id long, publisher_id long"
    found = traffic_quality.click_bursts(spark.createDataFrame(log + log[:2], schema)).orderBy("started_at").collect()
    assert [(r["clicks"], r["spend"]) for r in found] == [(3, 3), (2, 7), (2, 11)]


def test_archived_days_leave_the_log_once(spark, small, monkeypatch):
    tracking = Tables.of(spark, small).tracking()
    late = F.crc32(F.col("create_time").cast("binary")) % 3 == 0
    log = ArchivedLog(spark, tempfile.mkdtemp(prefix="log-"))
    log.append(tracking.where(~late))
    with monkeypatch.context() as patch:  # the archive is written, but the run isn't recorded
        patch.setattr(log, "_archived", lambda days: log.undefined)
        with pytest.raises(AttributeError):
            log.archive_old_days()
    assert log.archive().isEmpty() and log.log().count() == tracking.where(~late).count()
    first = log.archive_old_days().collect()
    assert first and log.archive_old_days().isEmpty()
    # The rest arrives late, with copies of what was archived before.
    log.append(tracking)
    second = log.archive_old_days().collect()
    assert log.archive_old_days().isEmpty()
    kept, archived = log.log().distinct(), log.archive()
    assert kept.join(archived, "create_time", "left_semi").isEmpty()
    assert rows(kept.union(archived)) == rows(tracking.distinct())
    assert sum(r["events"] for r in first + second) == archived.count()


def test_recovered_messages_are_loaded_once(spark):
    # Payloads made up for the test.
    good = '"job_id": 1, "custom_track": "click", "bid": 2, "campaign_id": 3, "group_id": null, "publisher_id": 4'
    payloads = [
        '{"created_at": "2025-06-01T10:00:00.25Z", %s}' % good,
        '{"created_at": 1748772000250, %s}' % good,
        '{"created_at": "2025-06-01 10:00:00", "job_id": "-7", "bid": "12", "custom_track": null, "campaign_id": 1}',
        '{"created_at": "2025-06-01 10:00:00", "campaign_id": "3000000000"}',
        '{"created_at": "2025-06-01 10:00:00", "job_id": " 7"}',
        '{"created_at": "2025-06-01 10:00:00", "job_id": 7.5}',
        '{"created_at": "2025-02-30T10:00:00Z", %s}' % good,
        '{"created_at": "2025-06-01", %s}' % good,
        '{"created_at": 99999999999999999999, %s}' % good,
        '{"created_at": 9223372036854775807, %s}' % good,
        '{"created_at": "2025-06-01T10:00:00Z", "custom_track": 5}',
        '{"created_at": "2025-06-01T10:00:00Z"} x', "[]", "", None,
    ]
    bad = spark.createDataFrame([("t", 0, i, "bad", p) for i, p in enumerate(payloads)], "msg_topic string, msg_partition int, msg_offset long, reason string, raw string")
    work = tempfile.mkdtemp(prefix="recovery-")
    table = FactTable.create(spark, work + "/fact")
    recovery = Recovery(spark, work + "/recovered", table)
    assert recovery.run(bad.where("msg_offset <> 1")) and recovery.run(bad) and not recovery.run(bad)
    found = {r["msg_offset"]: r for r in recovery.recovered().withColumn("micros", F.unix_micros("ts")).collect()}
    assert sorted(found) == [0, 1, 2] and found[0]["micros"] == found[1]["micros"] == 1748772000250000
    assert (found[2]["job_id"], found[2]["bid"], found[2]["campaign_id"]) == (-7, 12.0, 1)
    assert table.read().agg(F.sum("clicks")).first()[0] == 2
    assert recovery.still_bad(bad).count() == len(payloads) - 3


def test_attribution_does_not_depend_on_triggers_and_restarts(spark, small):
    t = Tables.of(spark, small)
    partitions = t.messages().select("msg_topic", "msg_partition").distinct().count()

    def applications(folder, stop_after=None):
        work, seen = tempfile.mkdtemp(prefix="credited-"), []
        attribution = Attribution(work)

        def write(messages, batch_id, query_id):
            attribution.write(messages, batch_id, query_id)
            seen.append(batch_id)
            if len(seen) == stop_after:
                raise RuntimeError("stopped for the test")

        firsts = FirstDeliveries(work + "/messages", partitions, write)
        stream = file_stream(spark, folder, schemas.MESSAGES, max_files_per_trigger=1)
        if stop_after:
            with pytest.raises(Exception, match="stopped for the test"):
                for_each_batch(stream, firsts.write, work + "/checkpoint")
        firsts.finish(spark, for_each_batch(stream, firsts.write, work + "/checkpoint").id)
        attribution.finish(spark)
        return rows(attribution.read(spark))

    whole = applications(t.path("tracking_messages"))
    assert whole and applications(in_turns(spark, t), stop_after=2) == whole
