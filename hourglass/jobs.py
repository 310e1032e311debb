"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function reads the tables it needs from ``tables_dir`` (one Parquet
dataset per table), does its work on Spark, writes what it writes under a
fresh folder of the session's ``spark.checkpoint.dir`` (inputs stay
read-only), and returns the job's result as a DataFrame.  Where a job writes a
table, the returned DataFrame reads back what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.functions.time import utc
from hourglass.functions.timeuuid import timeuuid_to_timestamp
from hourglass.operators import quality, rollup, sketches
from hourglass.operators.enrich import impute_job_keys as impute
from hourglass.operators.rollup import distinct_events
from hourglass.plans import audits, loads, log_reports, models, reports, traffic_quality
from hourglass.plans.archive import ArchivedLog
from hourglass.plans.change_feed import event_feed, key_feed
from hourglass.plans.dashboard import Summaries
from hourglass.plans.repair import repair
from hourglass.plans.source_merge import merged_sources
from hourglass.session import new_work_dir
from hourglass.sources.fact_table import FactTable
from hourglass.sources.feeds import CursorStore, new_topic
from hourglass.sources.tables import Tables, write_partitions
from hourglass.streaming import stateful
from hourglass.streaming.alerts import SpendAlerts
from hourglass.streaming.attribution import Attribution
from hourglass.streaming.decode import decode_messages
from hourglass.streaming.loads import key_feed_to_fact, log_to_fact, quarantine_stream, stream_fact_writer, stream_to_fact
from hourglass.streaming.recovery import Recovery
from hourglass.streaming.replay import replay
from hourglass.streaming.sinks import ChangeLog, for_each_batch, start

BATCH_FACT_COLUMNS = rollup.BATCH_COLUMNS
QUARANTINE = "msg_topic string, msg_partition int, msg_offset long, reason string, raw string, msg_ts timestamp, batch_id long"


def _batch_rows(df: DataFrame) -> DataFrame:
    """Fact rows as a batch load returns them (integer spend)."""
    return df.select(
        *[F.col(c).cast("bigint").alias(c) if c == "spend_hour" else F.col(c) for c in BATCH_FACT_COLUMNS]
    )


def _empty_batch(spark: SparkSession) -> DataFrame:
    return _batch_rows(spark.createDataFrame([], schemas.FACT))


def _summed(df: DataFrame, spend_type: str, with_company: bool = False) -> DataFrame:
    """Appended rows added up per hourly key (sums stay NULL when all parts are)."""
    aggs = [F.sum("spend_hour").cast(spend_type).alias("spend_hour")]
    aggs += [F.sum(c).cast("bigint").alias(c) for c in schemas.FACT_COUNTS]
    if with_company:
        aggs.append(F.max("company_id").alias("company_id"))
    return df.groupBy(*schemas.FACT_KEYS).agg(*aggs)


def _fact_in_work_dir(spark: SparkSession, job: str, seed: str | None = None) -> FactTable:
    return loads.open_table(spark, new_work_dir(spark, job) + "/fact", seed)


# --- batch loads -------------------------------------------------------------


def hourly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the whole log up into hourly fact rows as one batch load."""
    t = Tables.of(spark, tables_dir)
    table = _fact_in_work_dir(spark, "hourly_fact")
    loads.load_all(t.tracking(), t.job(), table)
    return _batch_rows(table.read())


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run on top of the stored fact table; returns the appended rows."""
    t = Tables.of(spark, tables_dir)
    table = _fact_in_work_dir(spark, "incremental_load", t.path("tracking_hourly"))
    load_id = loads.incremental_load(t.tracking(), t.job(), table)
    if load_id is None:
        return _empty_batch(spark)
    return _batch_rows(table.read_load(load_id))


def incremental_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the stored fact table up one day of events per run; returns the totals appended."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "incremental_catch_up")
    table = loads.open_table(spark, work + "/fact", t.path("tracking_hourly"))
    ids = loads.catch_up(t.tracking(), t.job(), table, work + "/staging")
    return _summed(table.read_loads(ids), "bigint")


def day_restatement(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """Restate one day of the stored fact table from the log; returns the new rows of that day."""
    t = Tables.of(spark, tables_dir)
    table = _fact_in_work_dir(spark, "day_restatement", t.path("tracking_hourly"))
    loads.restate_day(t.tracking(), t.job(), table, day)
    return _batch_rows(table.read().where(F.col("dates") == F.lit(day)))


def fact_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored fact table into one row per hourly key."""
    t = Tables.of(spark, tables_dir)
    table = _fact_in_work_dir(spark, "fact_compaction", t.path("tracking_hourly"))
    loads.compact(table)
    return table.read().select(*schemas.FACT_KEYS, *[c for c in schemas.FACT.fieldNames() if c not in schemas.FACT_KEYS])


def fact_merge_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the events after the mark into the compacted fact table."""
    t = Tables.of(spark, tables_dir)
    table = _fact_in_work_dir(spark, "fact_merge_increment", t.path("tracking_hourly"))
    loads.merge_increment(t.tracking(), t.job(), table)
    return table.read().select(
        *schemas.FACT_KEYS, "spend_hour", *schemas.FACT_COUNTS, "company_id", "updated_at"
    )


def sink_company_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing companies in the stored fact table from the job table."""
    t = Tables.of(spark, tables_dir)
    table = _fact_in_work_dir(spark, "sink_company_backfill", t.path("tracking_hourly"))
    loads.backfill_company(table, t.job())
    return table.read().select(*BATCH_FACT_COLUMNS)


def microbatch_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole log rolled up as one micro-batch of the stream load."""
    t = Tables.of(spark, tables_dir)
    return rollup.microbatch_fact(rollup.distinct_events(t.tracking()))


# --- reports over the fact table ---------------------------------------------


def kpi_total_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline: clicks stored by loads stamped in the selected range."""
    return reports.kpi_total_clicks(Tables.of(spark, tables_dir).fact())


def kpi_total_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline: applications (conversions only) stored by loads in the selected range."""
    return reports.kpi_total_applications(Tables.of(spark, tables_dir).fact())


def kpi_total_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline: click spend stored by loads in the selected range."""
    return reports.kpi_total_spend(Tables.of(spark, tables_dir).fact())


def hourly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and application volume per event hour and load stamp (the trend view)."""
    return reports.hourly_trend(Tables.of(spark, tables_dir).fact())


def hourly_trend_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend view's points for loads in the selected range, in time order."""
    return reports.hourly_trend_panel(Tables.of(spark, tables_dir).fact())


def hourly_trend_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trend point per event hour, adding up every load that wrote it."""
    return reports.hourly_trend_merged(Tables.of(spark, tables_dir).fact())


def marketing_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and cost per click, application and qualified lead per publisher and day."""
    t = Tables.of(spark, tables_dir)
    return reports.marketing_roi(t.fact(), t.publishers())


def marketing_roi_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher-days of the trailing week, cheapest qualified lead first."""
    t = Tables.of(spark, tables_dir)
    return reports.marketing_roi_panel(t.fact(), t.publishers())


def job_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, applications, qualified applications and conversion rates per job and day."""
    return reports.job_funnel(Tables.of(spark, tables_dir).fact())


def top_jobs_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 job-days of the trailing week with the most clicks."""
    return reports.top_jobs_panel(Tables.of(spark, tables_dir).fact())


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, what batch loads and stream loads wrote, to spot gaps or double counting."""
    return reports.source_reconciliation(Tables.of(spark, tables_dir).fact())


def sink_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table's latest load stamp (the default mark when it is empty)."""
    return reports.sink_high_water_mark(Tables.of(spark, tables_dir).fact())


# --- reports straight from the log -----------------------------------------------


def source_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest event time in the log."""
    return log_reports.source_high_water_mark(Tables.of(spark, tables_dir).tracking())


def batch_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stamp a batch of the whole log would carry: newest time cut to the second, plus one."""
    return log_reports.batch_stamp(Tables.of(spark, tables_dir).tracking())


def daily_summary_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks, applications, leads, spend and active jobs and publishers, from the log."""
    return log_reports.daily_summary(Tables.of(spark, tables_dir).tracking())


def roi_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher cost efficiency per day computed from the log, without a fact table."""
    t = Tables.of(spark, tables_dir)
    return log_reports.roi_from_log(t.tracking(), t.publishers())


def funnel_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion funnel per job and day computed from the log."""
    return log_reports.funnel_from_log(Tables.of(spark, tables_dir).tracking())


def top_jobs_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-clicked jobs of the log's last seven days."""
    return log_reports.top_jobs_from_log(Tables.of(spark, tables_dir).tracking())


def company_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, clicks and applications per employer and day, through each job's company."""
    t = Tables.of(spark, tables_dir)
    return log_reports.company_daily_spend(t.tracking(), t.job())


def campaign_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, applications, disqualifications, spend and cost per click per campaign and day."""
    return log_reports.campaign_daily_performance(Tables.of(spark, tables_dir).tracking())


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each publisher's clicks by hour of day, with shares, for time-of-day bidding."""
    return log_reports.hour_of_day_profile(Tables.of(spark, tables_dir).tracking())


def publisher_tier_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and cost per qualified lead per declared quality and traffic tier."""
    return log_reports.publisher_tier_spend(Tables.of(spark, tables_dir).tracking())


def spend_since_last_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that go on costing click money since their last application."""
    t = Tables.of(spark, tables_dir)
    return log_reports.spend_since_last_application(t.tracking(), t.job())


def bid_range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers whose click bids fall outside their declared range, to catch pricing errors."""
    return log_reports.bid_range_audit(Tables.of(spark, tables_dir).tracking())


def publisher_profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known publisher with its declared bid range, lead quality and traffic tier."""
    t = Tables.of(spark, tables_dir)
    return log_reports.publisher_profile_lookup(t.tracking(), t.publishers())


def distinct_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct publisher ids of the master table."""
    return log_reports.distinct_publishers(Tables.of(spark, tables_dir).publishers())


def weighted_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable, traffic-weighted publisher for every job, for test traffic splits."""
    t = Tables.of(spark, tables_dir)
    return log_reports.weighted_assignment(t.job(), t.publishers())


def impute_job_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs with missing group and campaign filled by a deterministic rule."""
    return impute(Tables.of(spark, tables_dir).job())


# --- checks on the log -------------------------------------------------------------


def tracking_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the log breaking each data rule, so a load can be judged before it runs."""
    t = Tables.of(spark, tables_dir)
    return quality.validation_report(t.tracking(), t.job(), t.publishers())


def tracking_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the log into clean and quarantined events (one write); returns the quarantined keys."""
    t = Tables.of(spark, tables_dir)
    out = new_work_dir(spark, "tracking_quarantine")
    judged = quality.with_quarantine_reason(t.tracking())
    lane = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    judged = judged.withColumn("lane", lane)
    judged.write.partitionBy("lane").parquet(out)
    quarantined = spark.read.schema(judged.schema).parquet(out).where(F.col("lane") == "quarantine")
    return quarantined.select("create_time", "reason")


def orphan_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job and publisher ids used by events but missing from their dimensions, with their traffic."""
    t = Tables.of(spark, tables_dir)
    return quality.orphan_keys(t.tracking(), t.job(), t.publishers())


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log keys stored more than once, with their copy counts."""
    return quality.duplicate_keys(Tables.of(spark, tables_dir).tracking())


def tracking_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log back with each event once; returns the written table."""
    t = Tables.of(spark, tables_dir)
    out = new_work_dir(spark, "tracking_dedup")
    distinct_events(t.tracking()).write.parquet(out)
    return spark.read.schema(schemas.TRACKING).parquet(out)


def track_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct label text with its row count and whether the roll-up tracks it."""
    return quality.label_profile(Tables.of(spark, tables_dir).tracking())


def timeuuid_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time embedded in each distinct time-UUID key (NULL for invalid keys)."""
    return quality.key_times(Tables.of(spark, tables_dir).tracking())


def timeuuid_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, repeatable time-UUID keys for events whose key is not a valid one."""
    return quality.backfilled_keys(Tables.of(spark, tables_dir).tracking())


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events written after the sink's mark but stamped before it: what an event-time cursor loses."""
    t = Tables.of(spark, tables_dir)
    mark = t.fact().agg(F.max("updated_at")).scalar()
    return quality.late_events(t.tracking(), mark)


# --- change feeds ------------------------------------------------------------------


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish tracked events after the first cursor to a message folder."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "change_feed")
    cursor = event_feed(t.tracking(), new_topic(spark, work + "/topic"), CursorStore(spark, work + "/cursor", new=True))
    return _published(spark, work + "/topic").select("value", F.lit(cursor).cast("timestamp").alias("cursor"))


def _published(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("value string").text(folder)


def timeuuid_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish rows whose key time is after the cursor, all columns as JSON."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "timeuuid_change_feed")
    key_feed(t.tracking(), new_topic(spark, work + "/topic"), CursorStore(spark, work + "/cursor", new=True), utc(2025, 6, 8))
    values = _published(spark, work + "/topic")
    return values.select(
        F.get_json_object("value", "$.create_time").alias("create_time"),
        timeuuid_to_timestamp(F.get_json_object("value", "$.create_time")).alias("key_time"),
        "value",
    )



# --- streams -----------------------------------------------------------------------


def stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode stored messages (the same expressions the streaming queries use)."""
    decoded = decode_messages(Tables.of(spark, tables_dir).messages(), keep=["msg_topic", "msg_partition", "msg_offset"])
    return decoded


def stream_to_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a fresh fact table; returns appended totals per key."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_to_sink")
    table = FactTable.create(spark, work + "/fact")
    stream_to_fact(t.stream("tracking_messages"), table, work + "/checkpoint", "stream")
    table.refresh()
    return _summed(table.read(), "double")


def continuous_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into a fresh job-enriched fact table; returns appended totals per key."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "continuous_load")
    table = FactTable.create(spark, work + "/fact")
    log_to_fact(t.stream("tracking"), t.job(), table, work + "/checkpoint", "log")
    table.refresh()
    return _summed(table.read(), "bigint", with_company=True)


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic, routing bad messages to a dead-letter table; returns that table."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "message_quarantine")
    table = FactTable.create(spark, work + "/fact")
    quarantine_stream(t.stream("tracking_messages"), table, work + "/quarantine", work + "/checkpoint")
    bad = spark.read.schema(QUARANTINE).parquet(work + "/quarantine")
    return bad.select("msg_topic", "msg_partition", "msg_offset", "reason", "raw")


def _decoded_stream(t: Tables) -> DataFrame:
    return decode_messages(t.stream("tracking_messages"))


def _partitions(t: Tables) -> int:
    """How many partitions the topic's messages come from."""
    return t.messages().select("msg_topic", "msg_partition").distinct().count()


def stream_windowed_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly windows over the topic: the final ones, and the counts of those still open."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_windowed_hourly")
    windows = stateful.HourlyWindows(work + "/hours", _partitions(t))
    start(_decoded_stream(t).writeStream.foreachBatch(windows.write), work + "/checkpoint")
    return windows.read(spark, with_open=True)


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deliveries of each payload over the topic; returns their message ids."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_dedup")
    firsts = stateful.FirstDeliveries(work + "/messages", _partitions(t))
    for_each_batch(t.stream("tracking_messages"), firsts.write, work + "/checkpoint")
    firsts.finish(spark)
    return firsts.read(spark).select("msg_topic", "msg_partition", "msg_offset")


def stream_fact_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream first deliveries into a fresh fact table; returns appended totals per key."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_fact_deduplicated")
    table = FactTable.create(spark, work + "/fact")
    to_fact = stream_fact_writer(table, "dedup")

    def downstream(messages: DataFrame, batch_id: int, query_id: str) -> None:
        to_fact(decode_messages(messages), batch_id, query_id)

    firsts = stateful.FirstDeliveries(work + "/messages", _partitions(t), downstream)
    query = for_each_batch(t.stream("tracking_messages"), firsts.write, work + "/checkpoint")
    firsts.finish(spark, query.id)
    table.refresh()
    return _summed(table.read(), "double")


def _running(spark: SparkSession, result: DataFrame, work: str, keys: list[str]) -> DataFrame:
    """Run a streaming aggregate in update mode into a change log; returns the latest rows."""
    log = ChangeLog(work + "/changes", keys)
    start(result.writeStream.outputMode("update").foreachBatch(log.write), work + "/checkpoint")
    return log.read(spark)


def stream_kpi_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running headline totals over the topic, updated every micro-batch."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_kpi_totals")
    out = _running(spark, stateful.running_totals(_decoded_stream(t)), work, [])
    return out.select(*[F.col(c).cast("bigint") for c in ["messages", "clicks", "applications", "qualified"]],
                      F.col("spend").cast("double"))


def stream_publisher_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running click spend per publisher and day over the topic, for budget pacing."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_publisher_spend")
    out = _running(spark, stateful.publisher_spend(_decoded_stream(t)), work, ["publisher_id", "dates"])
    return out.select("publisher_id", "dates", F.col("clicks").cast("bigint"), F.col("spend").cast("double"))


def stream_job_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A live conversion funnel per job and day over the topic."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_job_funnel")
    out = _running(spark, stateful.job_funnel_counts(_decoded_stream(t)), work, ["job_id", "dates"])
    return stateful.funnel_rates(out)


def stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route late messages to a late-data table (exactly-once file sink); returns it."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_late_events")
    late = stateful.late_messages(_decoded_stream(t))
    start(late.writeStream.format("parquet").option("path", work + "/late").outputMode("append"), work + "/checkpoint")
    return spark.read.schema(late.schema).parquet(work + "/late")


def change_feed_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the change feed to a folder, stream it into a fresh fact table; returns totals."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "change_feed_to_fact")
    event_feed(t.tracking(), new_topic(spark, work + "/topic"), CursorStore(spark, work + "/cursor", new=True))
    table = FactTable.create(spark, work + "/fact")
    messages = spark.readStream.schema("value string").text(work + "/topic")
    decoded = decode_messages(messages, value="value", keep=[])
    for_each_batch(decoded, stream_fact_writer(table, "feed"), work + "/checkpoint")
    table.refresh()
    return _summed(table.read(), "double")


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after their event time messages reached the topic, in delay buckets."""
    return audits.message_lateness(decode_messages(Tables.of(spark, tables_dir).messages()))


# --- sketches and models -----------------------------------------------------------


def approx_bid_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile click bid per publisher."""
    return sketches.bid_quantiles(Tables.of(spark, tables_dir).tracking())


def approx_distinct_jobs_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct jobs per publisher and day."""
    return sketches.distinct_jobs_per_publisher(Tables.of(spark, tables_dir).tracking())


def approx_top_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most-clicked jobs of the whole log with their click counts."""
    return sketches.top_clicked_jobs(Tables.of(spark, tables_dir).tracking())


def publisher_quality_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers clustered into quality tiers by cost per click and qualified-lead rate."""
    t = Tables.of(spark, tables_dir)
    return models.publisher_quality_clusters(t.tracking(), t.publishers())


def conversion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned application propensity for every observed job-publisher pair."""
    t = Tables.of(spark, tables_dir)
    pairs, _ = models.conversion_propensity(t.tracking(), t.job())
    return pairs


def job_tier_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every job classified hot, ordinary or dead from its funnel behaviour."""
    return models.job_tier_classification(Tables.of(spark, tables_dir).tracking())


def hourly_click_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day clicks per publisher and hour from the hourly history."""
    t = Tables.of(spark, tables_dir)
    return models.hourly_click_forecast(t.fact(), t.tracking())


def fact_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the fact table breaking each rule (repeats, missing days, empty measures, ...)."""
    return quality.fact_validation_report(Tables.of(spark, tables_dir).fact())


def publisher_spend_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher hours whose click spend is far from the recent same-hour baseline."""
    return log_reports.publisher_spend_anomalies(Tables.of(spark, tables_dir).tracking())


# --- upkeep of stored tables ---------------------------------------------------


def dashboard_refresh(spark: SparkSession, tables_dir: str, refreshed: dt.datetime = utc(2025, 6, 7)) -> DataFrame:
    """Bring summaries that were stored at ``refreshed`` up to date; returns the days rewritten."""
    t = Tables.of(spark, tables_dir)
    summaries = Summaries(spark, new_work_dir(spark, "dashboard_refresh"))
    summaries.refresh(t.fact().where(F.col("updated_at") <= F.lit(refreshed)), t.publishers())
    return summaries.refresh(t.fact(), t.publishers())


def fact_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the days on which the stored fact table contradicts the log; returns what changed."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "fact_repair")
    table = loads.open_table(spark, work + "/fact", t.path("tracking_hourly"))
    return repair(t.tracking(), t.job(), table, work + "/rebuilt")


def batch_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a fact table for dashboards in which traffic loaded twice counts once."""
    t = Tables.of(spark, tables_dir)
    out, merged = new_work_dir(spark, "batch_stream_merge"), merged_sources(t.fact(), t.job())
    write_partitions(merged, out, ["dates"])
    return spark.read.schema(merged.schema).parquet(out).select(*merged.columns)


def publisher_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct jobs each publisher reached in a week and a month, from stored daily sketches."""
    t = Tables.of(spark, tables_dir)
    out, daily = new_work_dir(spark, "publisher_reach"), sketches.daily_job_sketches(t.tracking())
    write_partitions(daily, out, ["dates"])
    return sketches.reach(spark.read.schema(daily.schema).parquet(out), 7, 30)


def click_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of clicks that one publisher sends to one job, to check for bots and double charging."""
    return traffic_quality.click_bursts(Tables.of(spark, tables_dir).tracking())


def cpql_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per qualified lead with its range of chance, before budget moves between publishers."""
    return traffic_quality.cpql_confidence(Tables.of(spark, tables_dir).tracking())


def stream_spend_alerts(spark: SparkSession, tables_dir: str, limit: float = 100.0) -> DataFrame:
    """Alert once when a campaign's click spend for a day passes its limit; returns the alert table."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_spend_alerts")
    alerts = SpendAlerts(work, limit)
    firsts = stateful.FirstDeliveries(work + "/messages", _partitions(t), alerts.write)
    query = for_each_batch(t.stream("tracking_messages"), firsts.write, work + "/checkpoint")
    firsts.finish(spark, query.id)
    return alerts.read(spark)


def stream_replay(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """Replay the topic from a day on in place of the earlier stream loads; returns the new totals."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_replay")
    table = loads.open_table(spark, work + "/fact", t.path("tracking_hourly"))
    return _summed(replay(t.stream("tracking_messages"), table, day, _partitions(t), work), "double")


def timeuuid_feed_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish log rows by key time and stream them into a fresh fact table; returns totals."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "timeuuid_feed_to_fact")
    key_feed(t.tracking(), new_topic(spark, work + "/topic"), CursorStore(spark, work + "/cursor", new=True), utc(2025, 6, 8))
    table = FactTable.create(spark, work + "/fact")
    key_feed_to_fact(spark.readStream.schema("value string").text(work + "/topic"), table, work + "/checkpoint")
    table.refresh()
    return _summed(table.read(), "double")


def log_archive(spark: SparkSession, tables_dir: str, keep_days: int = 14) -> DataFrame:
    """Move the log's old days into an archive by day; returns the days that gained events."""
    log = ArchivedLog(spark, new_work_dir(spark, "log_archive"))
    log.append(Tables.of(spark, tables_dir).tracking())
    return log.archive_old_days(keep_days)


def quarantine_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load quarantined messages whose only fault is a known other notation; returns them as events."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "quarantine_recovery")
    table = FactTable.create(spark, work + "/fact")
    quarantine_stream(t.stream("tracking_messages"), table, work + "/quarantine", work + "/checkpoint")
    table.refresh()
    recovery = Recovery(spark, work + "/recovered", table)
    recovery.run(spark.read.schema(QUARANTINE).parquet(work + "/quarantine"))
    return recovery.recovered()


def stream_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit each application on the topic to the clicks that may have led to it."""
    t = Tables.of(spark, tables_dir)
    work = new_work_dir(spark, "stream_click_attribution")
    attribution = Attribution(work + "/applications")
    firsts = stateful.FirstDeliveries(work + "/messages", _partitions(t), attribution.write)
    query = for_each_batch(t.stream("tracking_messages"), firsts.write, work + "/checkpoint")
    firsts.finish(spark, query.id)
    attribution.finish(spark)
    return attribution.read(spark)
