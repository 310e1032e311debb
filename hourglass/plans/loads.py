"""Batch loads into the hourly fact table.

* ``load_all``            roll the whole log up as one batch;
* ``incremental_load``    load only events newer than the sink's mark or stored cursor;
* ``load_by_stamp``       the same into a table that keeps no cursor, such as a relational one;
* ``catch_up``            load the backlog one day of events per run;
* ``restate_day``         rebuild one day from the log and swap it in;
* ``compact`` / ``merge_increment`` / ``backfill_company``  table maintenance.

Every load first reduces the log to one row per event (a shuffle on the
event key, which spreads evenly), then runs the conditional hourly aggregate
(partial aggregation before its shuffle) and joins the job's company onto the
already-reduced rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.functions import labels as L
from hourglass.functions.time import DEFAULT_SINK_MARK, instant
from hourglass.operators import rollup
from hourglass.operators.enrich import bounded_broadcast, job_companies
from hourglass.sources.fact_table import FactTable

log = logging.getLogger(__name__)
DAY = dt.timedelta(days=1)


def stamp_after(latest: dt.datetime) -> dt.datetime:
    """Batch stamp: ``latest`` cut to the second, plus one second."""
    return latest.replace(microsecond=0) + dt.timedelta(seconds=1)


def newest_time(events: DataFrame, column: str = "created_at"):
    """Newest non-NULL event time, or None for an empty batch (one value to the driver)."""
    return instant(events.agg(F.max(column)).first()[0])


def rows_after(tracking: DataFrame, mark, until=None) -> DataFrame:
    """Stored rows with ``mark < created_at [<= until]``; NULL times never qualify.

    The time filter is pushed into the Parquet scan.
    """
    cond = F.col("created_at") > F.lit(mark)
    if until is not None:
        cond = cond & (F.col("created_at") <= F.lit(until))
    return tracking.where(cond)


def events_after(tracking: DataFrame, mark, until=None) -> DataFrame:
    """Distinct events after the mark (copies removed after the pushed filter)."""
    return rollup.distinct_events(rows_after(tracking, mark, until))


def batch_fact(events: DataFrame, jobs: DataFrame, latest: dt.datetime) -> DataFrame:
    """Fact rows for one batch of distinct events whose newest time is ``latest``."""
    return rollup.hourly_fact(events, jobs, F.lit(stamp_after(latest)))


def _until(tracking: DataFrame, latest: dt.datetime | None) -> DataFrame:
    """Rows up to the newest time found; later ones are left for the next run.

    Undated rows stay.  A source may grow between two reads of one load.
    """
    if latest is None:
        return tracking
    return tracking.where(F.col("created_at").isNull() | (F.col("created_at") <= F.lit(latest)))


def load_all(tracking: DataFrame, jobs: DataFrame, table: FactTable, load_id: str = "full") -> int:
    """Roll the whole log up as one batch and append it as one load."""
    latest = newest_time(tracking)
    events = rollup.distinct_events(_until(tracking, latest))
    stamp = F.lit(stamp_after(latest)) if latest is not None else F.current_timestamp()
    return table.append(rollup.hourly_fact(events, jobs, stamp), load_id, cursor=latest)


def incremental_load(
    tracking: DataFrame,
    jobs: DataFrame,
    table: FactTable,
    default_mark: dt.datetime = DEFAULT_SINK_MARK,
) -> str | None:
    """One incremental run; returns the committed load id, or None when idle.

    Events are read after the stored cursor (the exact newest event time of
    the previous run) or, before any run, after the sink's high-water mark.
    Nothing is written for an empty batch.  The cursor is stored with the
    load's commit, so it moves only after the rows are written.
    """
    stored = table.cursor()
    start = stored[0] if stored else table.mark(default_mark)
    latest = newest_time(rows_after(tracking, start))  # copies share their time
    if latest is None:
        log.info("incremental load: no events after %s", start)
        return None
    events = events_after(tracking, start, latest)
    load_id = f"inc-{_ts_id(start)}-{_ts_id(latest)}"
    rows = table.append(batch_fact(events, jobs, latest), load_id, cursor=latest)
    log.info("incremental load %s: %d rows, events up to %s", load_id, rows, latest)
    return load_id


def load_by_stamp(
    tracking: DataFrame,
    jobs: DataFrame,
    mark: dt.datetime,
    append: Callable[[DataFrame], None],
) -> dt.datetime | None:
    """One incremental run that goes on from the newest batch stamp in the sink.

    ``append`` adds the fact rows to the sink; the returned stamp is the next
    run's ``mark``, and None means that nothing was appended.  A stamp is a whole
    second after the events it covers, so a run takes whole seconds only, from
    the mark on.  The second of the newest event may still be filling and waits
    until a later event arrives.
    """
    time = F.col("created_at")
    latest = newest_time(tracking.where(time >= F.lit(mark)))
    if latest is None:
        return None
    complete = tracking.where((time >= F.lit(mark)) & (time < F.lit(latest.replace(microsecond=0))))
    newest = newest_time(complete)
    if newest is None:
        return None
    append(batch_fact(rollup.distinct_events(complete), jobs, newest))
    return stamp_after(newest)


def catch_up(
    tracking: DataFrame,
    jobs: DataFrame,
    table: FactTable,
    staging_root: str,
    default_mark: dt.datetime = DEFAULT_SINK_MARK,
    span: dt.timedelta = DAY,
) -> list[str]:
    """Load the backlog after the cursor as successive runs of at most ``span``.

    Run k takes the events in ``(c_k, c_k + span]`` and its cursor
    ``c_{k+1}`` is the newest of them; an empty span skips to the next event.
    The backlog is de-duplicated and staged once, by event day, in a new
    folder under ``staging_root`` (which also cuts lineage).  Run windows are
    found from the staged times, and all runs are written by one job, each as
    its own load; their commits follow in run order.  A stop before the commit
    leaves nothing visible, and a rerun resumes from the stored cursor.
    """
    spark = tracking.sparkSession
    stored = table.cursor()
    start = stored[0] if stored else table.mark(default_mark)
    backlog = events_after(tracking, start).select(*rollup.EVENT_COLUMNS)
    # Staged by event day, so each run's window query reads one or two days.
    backlog = backlog.withColumn("day", F.to_date("created_at"))
    staging_path = f"{staging_root.rstrip('/')}/backlog-{uuid.uuid4().hex}"
    backlog.write.partitionBy("day").parquet(staging_path)
    staged = spark.read.schema(backlog.schema).parquet(staging_path)
    times = staged.select("created_at", "day")

    def newest_in(lo, hi):
        # The day predicate prunes staged partitions; the time predicate is exact.
        days = (F.col("day") >= F.to_date(F.lit(lo))) & (F.col("day") <= F.to_date(F.lit(hi)))
        return newest_time(times.where(days & (F.col("created_at") > F.lit(lo)) & (F.col("created_at") <= F.lit(hi))))

    windows = []  # (lo, newest) per run
    lo = start
    while True:
        newest = newest_in(lo, lo + span)
        if newest is None:
            later = times.where((F.col("day") >= F.to_date(F.lit(lo))) & (F.col("created_at") > F.lit(lo)))
            nxt = instant(later.agg(F.min("created_at")).first()[0])
            if nxt is None:
                break
            newest = newest_in(lo, nxt - dt.timedelta(microseconds=1) + span)
        windows.append((lo, newest))
        lo = newest
    if not windows:
        return []

    runs = spark.createDataFrame(
        [(_run_id(a, b), a, b, stamp_after(b)) for a, b in windows],
        "load_id STRING, lo TIMESTAMP, hi TIMESTAMP, stamp TIMESTAMP",
    )
    # Each run spans at most a day or two of calendar days: join on the day,
    # then check the exact window, so the join stays an equi-join.
    run_days = runs.withColumn("day", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))))
    tagged = staged.join(
        F.broadcast(run_days.withColumnRenamed("day", "run_day")),
        (F.col("day") == F.col("run_day"))
        & (F.col("created_at") > F.col("lo"))
        & (F.col("created_at") <= F.col("hi")),
    )
    facts = per_run_fact(tagged, jobs).hint("rebalance", "load_id", "dates")
    facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "load_id", "dates"
    ).parquet(table.loads_path)
    ids = [_run_id(a, b) for a, b in windows]
    written = {r["load_id"]: r["count"] for r in table.read_loads_with_id(ids).groupBy("load_id").count().collect()}
    table.commit_loads([(_run_id(a, b), written.get(_run_id(a, b), 0), stamp_after(b), b) for a, b in windows])
    return ids


def _run_id(lo: dt.datetime, hi: dt.datetime) -> str:
    return f"run-{_ts_id(lo)}-{_ts_id(hi)}"


def per_run_fact(tagged: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hourly fact rows per run, each stamped with its run's stamp."""
    extra = ["load_id", "stamp"]
    measures = rollup.fact_measures(rollup.track_pivot(tagged, extra_keys=extra), extra=extra)
    enriched = measures.join(bounded_broadcast(job_companies(jobs)), "job_id", "left")
    stamped = enriched.withColumn("updated_at", F.col("stamp")).withColumn("sources", F.lit(L.BATCH_SOURCE))
    return rollup.to_fact_schema(stamped, keep=["load_id"])


def restate_day(tracking: DataFrame, jobs: DataFrame, table: FactTable, day: dt.date) -> str:
    """Rebuild one UTC day of the fact from the log and swap it in with one commit.

    A day without events in the log ends up without rows.

    Rows of other days, and rows without a day, are left as they are.  The
    scan keeps only that day's events (a pushed range filter).
    """
    lo = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    day_rows = tracking.where((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(lo + DAY)))
    events = rollup.distinct_events(day_rows)
    latest = newest_time(day_rows)
    load_id = f"day-{day.isoformat()}-{_ts_id(latest)}"
    facts = batch_fact(events, jobs, latest) if latest else tracking.sparkSession.createDataFrame([], schemas.FACT)
    table.replace_day(day, facts, load_id)
    return load_id


# --- maintenance -------------------------------------------------------------


def compacted(fact: DataFrame) -> DataFrame:
    """One row per hourly key: rows appended twice count once, partial rows add up.

    NULL keys are their own value.  Measures are sums that stay NULL when every
    part is NULL; the company is the largest known one, the stamp the latest,
    and ``sources`` the sorted distinct tags joined by ','.  ``bid_set`` is the
    click-weighted mean of the stored means, rounded to 2 decimals.
    """
    distinct_rows = fact.dropDuplicates()
    weighted = F.when(F.col("bid_set").isNotNull() & (F.col("clicks") > 0), F.col("bid_set") * F.col("clicks"))
    weight = F.when(F.col("bid_set").isNotNull() & (F.col("clicks") > 0), F.col("clicks"))
    out = distinct_rows.groupBy(*schemas.FACT_KEYS).agg(
        F.sum("spend_hour").cast("double").alias("spend_hour"),
        *[F.sum(c).cast("bigint").alias(c) for c in schemas.FACT_COUNTS],
        F.max("company_id").alias("company_id"),
        F.max("updated_at").alias("updated_at"),
        F.array_join(F.array_sort(F.collect_set("sources")), ",").alias("sources"),
        F.round(F.sum(weighted) / F.sum(weight), 2).alias("bid_set"),
    )
    return out.select(*[c for c in schemas.FACT.fieldNames()])


def merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` fact rows into compacted ``old`` rows by hourly key.

    One union and one aggregate (no join): measures add, NULL only when both
    sides are absent; the new company wins when known; the newer stamp wins.
    """
    tagged = old.select(*schemas.FACT.fieldNames(), F.lit(False).alias("_new")).unionByName(
        rollup.to_fact_schema(new).select(*schemas.FACT.fieldNames(), F.lit(True).alias("_new"))
    )
    out = tagged.groupBy(*schemas.FACT_KEYS).agg(
        F.sum("spend_hour").cast("double").alias("spend_hour"),
        *[F.sum(c).cast("bigint").alias(c) for c in schemas.FACT_COUNTS],
        F.coalesce(
            F.max(F.when(F.col("_new"), F.col("company_id"))),
            F.max(F.when(~F.col("_new"), F.col("company_id"))),
        ).alias("company_id"),
        F.max("updated_at").alias("updated_at"),
        F.array_join(F.array_sort(F.collect_set("sources")), ",").alias("sources"),
        F.max(F.when(F.col("_new"), F.col("bid_set"))).alias("bid_set"),
    )
    return out.select(*schemas.FACT.fieldNames())


def compact(table: FactTable, load_id: str = "compaction") -> int:
    """Replace the table's rows with their compacted form in one commit."""
    return table.replace(compacted(table.read()), load_id)


def merge_increment(
    tracking: DataFrame,
    jobs: DataFrame,
    table: FactTable,
    default_mark: dt.datetime = DEFAULT_SINK_MARK,
) -> str | None:
    """Upsert new events into the compacted table in one commit.

    Events are new after the stored cursor or, before any load, after the
    sink's mark.  The commit moves the cursor to the newest merged event, so
    neither another merge nor a load takes the same events again.
    """
    stored = table.cursor()
    mark = stored[0] if stored else table.mark(default_mark)
    latest = newest_time(rows_after(tracking, mark))
    if latest is None:
        return None
    merge_id = f"merge-{_ts_id(mark)}-{_ts_id(latest)}"
    if any((c["load_id"] or "").startswith(merge_id + "-v") for c in table.commits()):
        return merge_id
    events = events_after(tracking, mark, latest)
    old = compacted(table.read())
    table.replace(merged(old, batch_fact(events, jobs, latest)), merge_id, cursor=latest)
    return merge_id


def with_backfilled_company(fact: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fill NULL ``company_id`` from the job table; nothing else changes."""
    looked_up = job_companies(jobs).withColumnRenamed("company_id", "_job_company")
    joined = fact.join(bounded_broadcast(looked_up), "job_id", "left")
    return joined.select(
        *[
            F.coalesce(F.col("company_id"), F.col("_job_company")).alias("company_id")
            if c == "company_id"
            else F.col(c)
            for c in schemas.FACT.fieldNames()
        ]
    )


def backfill_company(table: FactTable, jobs: DataFrame, load_id: str = "company-backfill") -> int:
    """Rewrite the table with companies filled, in one commit."""
    return table.replace(with_backfilled_company(table.read(), jobs), load_id)


def _ts_id(value) -> str:
    return value.strftime("%Y%m%dT%H%M%S%f") if value is not None else "none"


def open_table(spark: SparkSession, root: str, seed_path: str | None = None) -> FactTable:
    """A new fact table at ``root``, starting from ``seed_path`` when given."""
    table = FactTable.create(spark, root)
    if seed_path:
        table.adopt(seed_path)
    return table
