"""Reports computed straight from the raw event log.

Each report first reduces the log to one row per event (copies share their
key), then aggregates once on its own grouping.  Where a report needs a
dimension attribute, it aggregates first and joins the reduced rows, so a
dimension lookup never touches every event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.ratios import guarded_ratio, ratio_or_null
from hourglass.functions.time import event_day, utc
from hourglass.operators.enrich import bounded_broadcast, job_companies, with_publisher_name
from hourglass.operators.rollup import distinct_events
from hourglass.plans.reports import funnel_measures, roi_measures

# Publisher profiles the traffic model declares: bid range, lead quality and
# traffic tier by publisher id; every other id gets the default profile.
PUBLISHER_PROFILES = {
    1: (1, 5, "LOW", "HIGH"),
    2: (20, 50, "HIGH", "LOW"),
    4: (1, 3, "LOW", "HIGH"),
    5: (10, 20, "MED", "MED"),
}
DEFAULT_PROFILE = (5, 10, "MED", "MED")
# Traffic weight of each traffic tier.
TRAFFIC_WEIGHTS = {"HIGH": 10, "MED": 5, "LOW": 2}

TOP_JOBS_AS_OF = dt.date(2025, 7, 1)


def _profile_field(publisher_id: Column, index: int) -> Column:
    expr = None
    for pid, profile in PUBLISHER_PROFILES.items():
        expr = (F.when if expr is None else expr.when)(publisher_id == F.lit(pid), F.lit(profile[index]))
    return expr.otherwise(F.lit(DEFAULT_PROFILE[index]))


def profile_columns(publisher_id: Column) -> list[Column]:
    """bid_low, bid_high, quality, traffic and weight for a publisher id column."""
    traffic = _profile_field(publisher_id, 3)
    weight = None
    for tier, w in TRAFFIC_WEIGHTS.items():
        weight = (F.when if weight is None else weight.when)(traffic == F.lit(tier), F.lit(w))
    return [
        _profile_field(publisher_id, 0).cast("int").alias("bid_low"),
        _profile_field(publisher_id, 1).cast("int").alias("bid_high"),
        _profile_field(publisher_id, 2).alias("quality"),
        traffic.alias("traffic"),
        weight.cast("int").alias("weight"),
    ]


def publisher_profile_lookup(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Every publisher id seen in the log or the master table, with its profile."""
    ids = (
        tracking.select("publisher_id")
        .where(F.col("publisher_id").isNotNull())
        .distinct()
        .unionByName(publishers.select(F.col("id").alias("publisher_id")).where(F.col("publisher_id").isNotNull()))
        .distinct()
    )
    named = with_publisher_name(ids, publishers)
    return named.select("publisher_id", "publisher_name", *profile_columns(F.col("publisher_id")))


def distinct_publishers(publishers: DataFrame) -> DataFrame:
    return publishers.select(F.col("id").alias("publisher_id")).where(F.col("publisher_id").isNotNull()).distinct()


def weighted_assignment(jobs: DataFrame, publishers: DataFrame) -> DataFrame:
    """Give every job a publisher, repeatably, in proportion to traffic weights.

    Publisher i (ascending ids) owns ``[W_<i, W_<i + w_i)`` of ``[0, W)``; a job
    takes the owner of ``md5(job id)[:8] mod W``.  Each publisher's integers
    are expanded into rows (at most 10 per publisher) so jobs meet them in a
    broadcast equi-join; ``W`` enters as a scalar subquery.
    """
    weighted = distinct_publishers(publishers).select(
        "publisher_id", profile_columns(F.col("publisher_id"))[4]
    )
    # The master table is a small dimension; one ordered window over it.
    ordered = Window.orderBy("publisher_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = weighted.select(
        "publisher_id",
        (F.sum("weight").over(ordered) - F.col("weight")).alias("lo"),
        F.sum("weight").over(ordered).alias("hi"),
    )
    slots = ranges.select("publisher_id", F.explode(F.sequence(F.col("lo"), F.col("hi") - 1)).alias("slot"))
    total = weighted.agg(F.sum("weight")).scalar()
    digest = F.conv(F.substring(F.md5(F.col("id").cast("string")), 1, 8), 16, 10).cast("bigint")
    job_slots = jobs.select(F.col("id").alias("job_id"), F.pmod(digest, total).alias("slot"))
    return job_slots.join(bounded_broadcast(slots), "slot").select("job_id", "publisher_id")


def daily_summary(tracking: DataFrame) -> DataFrame:
    """Per UTC day: label counts, click spend, and distinct active jobs and publishers."""
    events = distinct_events(
        tracking.where(F.col("created_at").isNotNull()), "created_at", "job_id", "publisher_id", "custom_track", "bid"
    )
    # Distinct counts multiply their input, so they get one row per day, job and publisher.
    per_pair = events.groupBy(event_day("created_at").alias("dates"), "job_id", "publisher_id").agg(
        L.label_count(L.CLICK).alias("clicks"),
        L.label_count(L.CONVERSION).alias("applications"),
        L.label_count(L.QUALIFIED).alias("qualified"),
        L.label_count(L.UNQUALIFIED).alias("disqualified"),
        F.sum(L.click_bid()).alias("spend"),
    )
    return per_pair.groupBy("dates").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["clicks", "applications", "qualified", "disqualified"]],
        F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend"),
        F.countDistinct("job_id").cast("bigint").alias("jobs"),
        F.countDistinct("publisher_id").cast("bigint").alias("publishers"),
    )


def roi_from_log(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Publisher cost efficiency per day straight from the log.

    Summing the hourly roll-up per (publisher, day) equals aggregating the
    dated events per (publisher, day) directly, so one aggregate does it.
    """
    events = distinct_events(tracking.where(F.col("created_at").isNotNull()), "publisher_id", "created_at", "custom_track", "bid")
    per_day = events.groupBy("publisher_id", event_day("created_at").alias("dates")).agg(
        F.sum(L.click_bid()).alias("total_spend"),
        L.label_count(L.CLICK).alias("C"),
        L.label_count(L.CONVERSION).alias("A"),
        L.label_count(L.QUALIFIED).alias("Q"),
    )
    return roi_measures(with_publisher_name(per_day, publishers))


def funnel_from_log(tracking: DataFrame) -> DataFrame:
    """Conversion funnel per job and day straight from the log (NULL when a count is 0)."""
    events = distinct_events(tracking.where(F.col("created_at").isNotNull()), "job_id", "created_at", "custom_track")
    per_day = events.groupBy("job_id", event_day("created_at").alias("dates")).agg(
        F.nullif(L.label_count(L.CLICK), F.lit(0)).alias("total_clicks"),
        F.nullif(L.label_count(L.CONVERSION), F.lit(0)).alias("total_apps"),
        F.nullif(L.label_count(L.QUALIFIED), F.lit(0)).alias("total_qualified"),
    )
    return funnel_measures(per_day)


def top_jobs_from_log(tracking: DataFrame, as_of: dt.date = TOP_JOBS_AS_OF, days: int = 7, n: int = 20) -> DataFrame:
    """The ``n`` jobs with most clicks since ``as_of - days``, ranked 1..n."""
    since = utc(*(as_of - dt.timedelta(days=days)).timetuple()[:3])
    events = distinct_events(
        tracking.where((F.col("created_at") >= F.lit(since)) & F.col("job_id").isNotNull()), "job_id", "custom_track"
    )
    per_job = events.groupBy("job_id").agg(
        L.label_count(L.CLICK).cast("bigint").alias("clicks"),
        L.label_count(L.CONVERSION).cast("bigint").alias("applications"),
        L.label_count(L.QUALIFIED).cast("bigint").alias("qualified"),
    )
    order = [F.col("clicks").desc(), F.col("job_id").asc()]
    top = per_job.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def company_daily_spend(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Spend, clicks and applications per employer and day.

    Events are reduced per (job, day) first; the company lookup joins those
    rows, and a second aggregate adds jobs up per company.
    """
    events = distinct_events(tracking.where(F.col("created_at").isNotNull()), "job_id", "created_at", "custom_track", "bid")
    per_job = events.groupBy("job_id", event_day("created_at").alias("dates")).agg(
        L.label_count(L.CLICK).alias("clicks"),
        L.label_count(L.CONVERSION).alias("conversion"),
        L.label_count(L.QUALIFIED).alias("qualified_application"),
        F.sum(L.click_bid()).alias("spend"),
    )
    with_company = per_job.join(bounded_broadcast(job_companies(jobs)), "job_id", "left")
    return with_company.groupBy("company_id", "dates").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversion").cast("bigint").alias("conversion"),
        F.sum("qualified_application").cast("bigint").alias("qualified_application"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend"),
        F.count("job_id").cast("bigint").alias("jobs"),
    )


def campaign_daily_performance(tracking: DataFrame) -> DataFrame:
    """Clicks, applications, disqualifications and spend per campaign and day."""
    events = distinct_events(tracking.where(F.col("created_at").isNotNull()), "campaign_id", "created_at", "custom_track", "bid")
    out = events.groupBy("campaign_id", event_day("created_at").alias("dates")).agg(
        L.label_count(L.CLICK).cast("bigint").alias("clicks"),
        L.label_count(L.CONVERSION).cast("bigint").alias("conversion"),
        L.label_count(L.QUALIFIED).cast("bigint").alias("qualified_application"),
        L.label_count(L.UNQUALIFIED).cast("bigint").alias("disqualified_application"),
        F.coalesce(F.sum(L.click_bid()), F.lit(0)).cast("bigint").alias("spend"),
    )
    return out.withColumn("cpc", ratio_or_null(F.col("spend"), F.col("clicks")))


def hour_of_day_profile(tracking: DataFrame) -> DataFrame:
    """Each publisher's clicks by UTC hour of day, with its share of the publisher's clicks."""
    clicks = distinct_events(
        tracking.where(L.is_label(L.CLICK) & F.col("created_at").isNotNull()), "publisher_id", "created_at"
    )
    per_hour = clicks.groupBy("publisher_id", F.hour("created_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("clicks")
    )
    # At most 24 rows per publisher reach this window.
    publisher_total = F.sum("clicks").over(Window.partitionBy("publisher_id"))
    return per_hour.select(
        "publisher_id",
        F.col("hour_of_day").cast("int"),
        F.col("clicks").cast("bigint"),
        (F.col("clicks") / publisher_total).alias("share"),
    )


def publisher_tier_spend(tracking: DataFrame) -> DataFrame:
    """Spend and cost per qualified lead per publisher quality and traffic tier.

    Events are reduced per publisher first; tiers are then added up from at
    most one row per publisher.
    """
    events = distinct_events(tracking.where(F.col("publisher_id").isNotNull()), "publisher_id", "custom_track", "bid")
    per_pub = events.groupBy("publisher_id").agg(
        L.label_count(L.CLICK).alias("clicks"),
        L.label_count(L.CONVERSION).alias("applications"),
        L.label_count(L.QUALIFIED).alias("qualified"),
        F.sum(L.click_bid()).alias("spend"),
    )
    profile = profile_columns(F.col("publisher_id"))
    tiers = per_pub.select("*", profile[2], profile[3]).groupBy("quality", "traffic").agg(
        F.count(F.lit(1)).cast("bigint").alias("publishers"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("applications").cast("bigint").alias("applications"),
        F.sum("qualified").cast("bigint").alias("qualified"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend"),
    )
    return tiers.withColumn("cpql", ratio_or_null(F.col("spend"), F.col("qualified")))


def bid_range_audit(tracking: DataFrame) -> DataFrame:
    """Publishers whose click bids fall outside their declared range."""
    clicks = distinct_events(
        tracking.where(L.is_label(L.CLICK) & F.col("bid").isNotNull() & F.col("publisher_id").isNotNull()),
        "publisher_id", "bid",
    )
    profile = profile_columns(F.col("publisher_id"))
    ranged = clicks.select("publisher_id", "bid", profile[0], profile[1])
    out = ranged.groupBy("publisher_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks"),
        F.count_if(F.col("bid") < F.col("bid_low")).cast("bigint").alias("below"),
        F.count_if(F.col("bid") > F.col("bid_high")).cast("bigint").alias("above"),
        F.min("bid").cast("int").alias("min_bid"),
        F.max("bid").cast("int").alias("max_bid"),
    )
    return out.select(
        "publisher_id", "clicks", "below", "above",
        ((F.col("below") + F.col("above")) / F.col("clicks")).alias("out_share"),
        "min_bid", "max_bid",
    )


def spend_since_last_application(tracking: DataFrame, jobs: DataFrame) -> DataFrame:
    """Clicks and spend of every job since somebody last applied to it.

    Qualified and unqualified leads follow from an application, so they count
    as one.  A job nobody applied to has all its clicks here; a job without a
    click after its last application has no row.
    """
    dated = tracking.where(F.col("created_at").isNotNull() & F.col("job_id").isNotNull())
    applied = dated.where(L.is_known() & ~L.is_label(L.CLICK))
    last = applied.groupBy("job_id").agg(F.max("created_at").alias("last_application_at"))
    clicks = distinct_events(dated.where(L.is_label(L.CLICK)), "job_id", "created_at", "bid")
    idle = clicks.join(bounded_broadcast(last), "job_id", "left").where(
        F.col("last_application_at").isNull() | (F.col("created_at") > F.col("last_application_at"))
    )
    per_job = idle.groupBy("job_id", "last_application_at").agg(
        F.min("created_at").alias("since"),
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.sum("bid"), F.lit(0)).cast("bigint").alias("spend"),
    )
    return per_job.join(bounded_broadcast(job_companies(jobs)), "job_id", "left").select(
        F.col("job_id").cast("bigint"), F.col("company_id").cast("int"), "last_application_at", "since", "clicks", "spend"
    )


def source_high_water_mark(tracking: DataFrame, column: str = "created_at") -> DataFrame:
    """Newest event time in the log, to the microsecond (NULL when no row has one)."""
    return tracking.agg(F.max(column).alias("latest"))


def batch_stamp(tracking: DataFrame, column: str = "created_at") -> DataFrame:
    """Stamp of a batch of all rows: newest time cut to the second plus one second."""
    newest = F.max(column)
    stamp = F.date_trunc("second", newest) + F.expr("INTERVAL 1 SECOND")
    return tracking.agg(F.coalesce(stamp, F.current_timestamp()).alias("stamp"))


def publisher_spend_anomalies(
    tracking: DataFrame, baseline_days: int = 7, min_baseline: int = 3, threshold: float = 3.0
) -> DataFrame:
    """Hours whose click spend departs sharply from the publisher's recent same-hour spend.

    Hourly click spend per publisher is compared with the same hour of day on
    the previous ``baseline_days`` days that had spend (at least
    ``min_baseline`` of them); an hour is flagged when its spend lies
    ``threshold`` standard deviations or more from that mean.  The window runs
    over one publisher's hour of day, at most one row per day.
    """
    clicks = distinct_events(
        tracking.where(L.is_label(L.CLICK) & F.col("created_at").isNotNull() & F.col("publisher_id").isNotNull()),
        "publisher_id", "created_at", "bid",
    )
    hourly = clicks.groupBy("publisher_id", F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.coalesce(F.sum("bid"), F.lit(0)).cast("double").alias("spend")
    )
    day_number = F.datediff(F.to_date("hour_start"), F.lit("1970-01-01"))
    keyed = hourly.withColumn("day_number", day_number).withColumn("hour_of_day", F.hour("hour_start"))
    previous = (
        Window.partitionBy("publisher_id", "hour_of_day").orderBy("day_number").rangeBetween(-baseline_days, -1)
    )
    scored = keyed.select(
        "publisher_id", "hour_start", "spend",
        F.avg("spend").over(previous).alias("baseline_mean"),
        F.stddev_samp("spend").over(previous).alias("baseline_std"),
        F.count("spend").over(previous).alias("baseline_hours"),
    )
    z = F.when(F.col("baseline_std") > 0, (F.col("spend") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where(
        (F.col("baseline_hours") >= min_baseline) & (F.col("baseline_std") > 0) & (F.abs(z) >= threshold)
    ).select(
        "publisher_id", "hour_start", "spend", "baseline_mean", "baseline_std",
        F.col("baseline_hours").cast("bigint"), z.alias("z_score"),
    )
