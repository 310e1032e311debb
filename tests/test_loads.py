"""Invariants of the batch loads and the fact-table sink."""

import tempfile

from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.functions.time import instant
from hourglass.operators import rollup
from hourglass.plans import loads
from hourglass.sources.fact_table import FactTable
from hourglass.sources.tables import Tables

MEASURES = ["spend_hour", *schemas.FACT_COUNTS]


def totals(df):
    row = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in MEASURES]).first()
    return tuple(row)


def fresh_table(spark, t, seed=True):
    root = tempfile.mkdtemp(prefix="fact-") + "/fact"
    return loads.open_table(spark, root, t.path("tracking_hourly") if seed else None)


def test_incremental_rerun_appends_nothing(spark, small):
    t = Tables.of(spark, small)
    table = fresh_table(spark, t)
    before = table.read().count()
    first = loads.incremental_load(t.tracking(), t.job(), table)
    assert first is not None
    added = table.read_load(first)
    mark = table.mark(None)
    assert added.where(F.col("updated_at") > F.lit(mark)).count() == 0
    assert loads.incremental_load(t.tracking(), t.job(), table) is None
    assert table.read().count() == before + added.count()
    # The next cursor is the exact newest event time loaded, stored with the commit.
    newest = t.tracking().where(F.col("created_at") > F.lit(table.commits()[0]["stamp"])).agg(F.max("created_at")).first()[0]
    assert table.cursor()[0] == instant(newest)


def test_catch_up_totals_equal_one_load(spark, small):
    t = Tables.of(spark, small)
    one = fresh_table(spark, t)
    load_id = loads.incremental_load(t.tracking(), t.job(), one)
    many = fresh_table(spark, t)
    ids = loads.catch_up(t.tracking(), t.job(), many, tempfile.mkdtemp(prefix="staging-"))
    assert len(ids) > 1
    assert totals(many.read_loads(ids)) == totals(one.read_load(load_id))
    # Each run stamps its own rows; stamps grow run by run.
    stamps = [c["stamp"] for c in many.commits()[1:]]
    assert stamps == sorted(stamps) and len(set(stamps)) == len(stamps)
    # Resuming finds nothing left.
    assert loads.catch_up(t.tracking(), t.job(), many, tempfile.mkdtemp(prefix="staging-")) == []


def test_replayed_load_is_written_once(spark, small):
    t = Tables.of(spark, small)
    table = fresh_table(spark, t, seed=False)
    facts = rollup.microbatch_fact(rollup.distinct_events(t.tracking()))
    assert table.append(facts, "batch-7") > 0
    assert table.append(facts, "batch-7") == 0
    assert table.read().count() == facts.count()


def test_day_restatement_is_repeatable(spark, small):
    import datetime as dt

    t = Tables.of(spark, small)
    table = fresh_table(spark, t)
    day = dt.date(2025, 6, 5)
    others = table.read().where(F.col("dates").isNull() | (F.col("dates") != F.lit(day)))
    loads.restate_day(t.tracking(), t.job(), table, day)
    first = sorted(map(tuple, table.read().collect()), key=str)
    loads.restate_day(t.tracking(), t.job(), table, day)
    second = sorted(map(tuple, table.read().collect()), key=str)
    assert first == second
    assert totals(table.read().where(F.col("dates").isNull() | (F.col("dates") != F.lit(day)))) == totals(others)
    assert {r.sources for r in table.read().where(F.col("dates") == F.lit(day)).collect()} == {"Cassandra"}


def test_compaction_keeps_totals_and_one_row_per_key(spark, small):
    t = Tables.of(spark, small)
    table = fresh_table(spark, t)
    without_repeats = t.fact().distinct()
    loads.compact(table)
    out = table.read()
    assert out.count() == out.select(*schemas.FACT_KEYS).distinct().count()
    assert totals(out) == totals(without_repeats)


def test_merge_twice_changes_nothing(spark, small):
    t = Tables.of(spark, small)
    table = fresh_table(spark, t)
    loads.merge_increment(t.tracking(), t.job(), table)
    first = sorted(map(tuple, table.read().collect()), key=str)
    table.refresh()
    loads.merge_increment(t.tracking(), t.job(), table)
    assert sorted(map(tuple, table.read().collect()), key=str) == first


def test_company_backfill_changes_only_missing_companies(spark, small):
    t = Tables.of(spark, small)
    table = fresh_table(spark, t)
    before = t.fact()
    loads.backfill_company(table, t.job())
    after = table.read()
    assert after.count() == before.count()
    assert totals(after) == totals(before)
    assert after.where(F.col("company_id").isNull()).count() <= before.where(F.col("company_id").isNull()).count()


def test_incremental_plan_pushes_the_mark_and_broadcasts_jobs(spark, small):
    t = Tables.of(spark, small)
    mark = loads.DEFAULT_SINK_MARK
    plan = loads.batch_fact(loads.events_after(t.tracking(), mark), t.job(), mark)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(created_at" in plan or "created_at" in plan.split("PushedFilters")[1]
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan


def test_dashboard_filters_reach_the_scan(spark, small):
    from hourglass.plans import reports

    t = Tables.of(spark, small)
    plan = reports.kpi_total_clicks(t.fact())._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "updated_at" in pushed
    assert "ReadSchema: struct<clicks:bigint,updated_at:timestamp>" in plan
    roi = reports.marketing_roi_panel(t.fact(), t.publishers())._jdf.queryExecution().executedPlan().toString()
    assert "dates" in roi.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "Python" not in plan and "Python" not in roi


def test_log_reports_read_only_their_columns(spark, small):
    from hourglass import jobs

    plan = jobs.bid_range_audit(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<" in plan and "group_id" not in plan and "created_at" not in plan


def test_commit_log_checkpoints_keep_every_commit(spark, small):
    """With three versions per log bucket, a reader sees all commits from checkpoints and buckets."""
    t = Tables.of(spark, small)
    root = tempfile.mkdtemp(prefix="log-") + "/fact"
    table = FactTable.create(spark, root, log_bucket=3)
    facts = rollup.microbatch_fact(rollup.distinct_events(t.tracking()))
    total = 0
    for i in range(8):
        total += table.append(facts.where(F.col("hours") == i), f"batch-{i}")
    fresh = FactTable(spark, root, log_bucket=3)
    assert [c["version"] for c in fresh.commits()] == list(range(8))
    assert fresh._latest_checkpoint() == 2
    assert fresh.read().count() == total
    assert fresh.append(facts.where(F.col("hours") == 0), "batch-0") == 0


def test_a_load_writes_few_files_per_day(spark, medium):
    import glob

    t = Tables.of(spark, medium)
    table = fresh_table(spark, t, seed=False)
    loads.load_all(t.tracking(), t.job(), table)
    days = glob.glob(f"{table.loads_path}/load_id=full/dates=*")
    files = [len(glob.glob(f"{d}/*.parquet")) for d in days]
    assert len(days) >= 28
    assert max(files) <= 2


def test_quarantine_lanes_split_distinct_events(spark, small):
    from hourglass import jobs

    t = Tables.of(spark, small)
    quarantined = jobs.tracking_quarantine(spark, small)
    out = quarantined.sparkSession.read.parquet(quarantined.inputFiles()[0].split("/lane=")[0])
    clean = out.where(F.col("lane") == "clean")
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert out.count() == t.tracking().select("create_time").distinct().count()
    assert out.select("create_time").distinct().count() == out.count()
    assert out.where(F.col("lane") == "quarantine").count() == quarantined.count()


def test_a_load_after_a_merge_takes_nothing_twice(spark, small, tmp_path):
    t = Tables(spark, small)
    table = loads.open_table(spark, str(tmp_path / "fact"))
    half = t.tracking().where("created_at < timestamp'2025-06-15'")
    loads.incremental_load(half, t.job(), table)
    loads.merge_increment(t.tracking(), t.job(), table)
    before = table.read().agg(F.sum("clicks")).first()[0]
    assert loads.incremental_load(t.tracking(), t.job(), table) is None
    assert table.read().agg(F.sum("clicks")).first()[0] == before


def test_restating_a_day_without_events_clears_it(spark, small):
    import datetime
    import tempfile

    from hourglass.plans import loads as batch_loads
    from hourglass.sources.tables import Tables as SourceTables

    t, day = SourceTables.of(spark, small), datetime.date(2025, 6, 5)
    table = batch_loads.open_table(spark, tempfile.mkdtemp(prefix="restate-") + "/fact", t.path("tracking_hourly"))
    before = table.read().where(f"dates is null or dates <> date'{day}'").count()
    batch_loads.restate_day(t.tracking().where("false"), t.job(), table, day)
    assert table.read().where(f"dates = date'{day}'").count() == 0
    assert table.read().count() == before


def test_late_loads_leave_the_cursor_where_it_was(spark, small):
    import datetime as dt

    from hourglass.sources.tables import file_stream
    from hourglass.streaming.loads import log_to_fact

    t = Tables.of(spark, small)
    work = tempfile.mkdtemp(prefix="halves-")
    middle = dt.datetime(2025, 6, 15, tzinfo=dt.timezone.utc)
    table = FactTable.create(spark, work + "/fact")
    for half in (F.col("created_at") >= F.lit(middle), F.col("created_at") < F.lit(middle)):
        t.tracking().where(half).write.mode("append").parquet(work + "/log")
        log_to_fact(file_stream(spark, work + "/log", schemas.TRACKING), t.job(), table, work + "/checkpoint")
        table.refresh()
    before = totals(table.read())
    assert loads.incremental_load(spark.read.parquet(work + "/log"), t.job(), table) is None
    assert totals(table.read()) == before


def test_loads_that_go_on_from_the_newest_stamp(spark, small, tmp_path):
    t = Tables.of(spark, small)
    log, sink = t.tracking(), f"{tmp_path}/sink"
    times = log.select(F.percentile_approx(F.col("created_at").cast("double"), [0.3, 0.7], 10_000)).first()[0]
    mark = loads.DEFAULT_SINK_MARK
    # The log grows between runs and ends in the middle of a second; the last event only completes the one before it.
    last = log.agg(F.max("created_at") + F.expr("interval 1 minute")).first()[0]
    end = log.limit(1).withColumn("created_at", F.lit(last)).select(log.columns)
    for grown in [log.where(F.col("created_at").cast("double") <= time) for time in times] + [log, log.union(end)]:
        for _ in range(2):  # the second run finds nothing
            stamp = loads.load_by_stamp(grown, t.job(), mark, lambda facts: facts.write.mode("append").parquet(sink))
            mark = stamp or mark
        assert stamp is None
    newest = spark.read.parquet(sink).agg(F.max("updated_at")).first()[0]
    assert instant(newest) == mark
    whole = rollup.hourly_fact(rollup.distinct_events(log.where(F.col("created_at").isNotNull())), t.job(), F.current_timestamp())
    assert totals(spark.read.parquet(sink)) == totals(whole)
    assert loads.load_by_stamp(log.limit(0), t.job(), mark, lambda facts: None) is None
