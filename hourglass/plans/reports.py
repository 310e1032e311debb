"""Dashboard views and panels over the hourly fact table.

The fact table holds partial aggregates (one row per load and hourly key), so
every report adds rows up again.  Reports aggregate first and join publisher
names onto the reduced rows; time-range and trailing-day filters are plain
predicates on ``updated_at`` / ``dates`` that reach the scan (and prune
``dates`` partitions where the table is partitioned).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.ratios import guarded_ratio
from hourglass.functions.time import DEFAULT_SINK_MARK, metric_time, utc
from hourglass.operators.enrich import with_publisher_name

# Default dashboard range and reporting day.
RANGE_START = utc(2025, 6, 1, 0, 0, 0)
RANGE_END = utc(2025, 6, 8, 0, 0, 0)
AS_OF = dt.date(2025, 6, 8)
TRAILING_DAYS = 7


def in_time_range(fact: DataFrame, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Rows whose load stamp lies in ``[start, end]`` (both ends included)."""
    return fact.where(F.col("updated_at").between(F.lit(start), F.lit(end)))


def trailing_days(df: DataFrame, as_of: dt.date = AS_OF, days: int = TRAILING_DAYS) -> DataFrame:
    """Rows with ``dates`` on or after ``as_of - days`` (no upper bound, NULL excluded)."""
    return df.where(F.col("dates") >= F.date_sub(F.lit(as_of), days))


def _total(fact: DataFrame, column: str, alias: str, cast: str) -> DataFrame:
    return fact.agg(F.coalesce(F.sum(column), F.lit(0)).cast(cast).alias(alias))


def kpi_total_clicks(fact: DataFrame, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return _total(in_time_range(fact, start, end), "clicks", "total_clicks", "bigint")


def kpi_total_applications(fact: DataFrame, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Applications are conversions only; qualified and disqualified are not added."""
    return _total(in_time_range(fact, start, end), "conversion", "total_applications", "bigint")


def kpi_total_spend(fact: DataFrame, start=RANGE_START, end=RANGE_END) -> DataFrame:
    return _total(in_time_range(fact, start, end), "spend_hour", "total_spend", "double")


def hourly_trend(fact: DataFrame) -> DataFrame:
    """Traffic and application volume per event hour and load stamp."""
    return fact.groupBy(metric_time().alias("metric_time"), "updated_at").agg(
        F.sum("clicks").cast("bigint").alias("traffic_volume"),
        F.sum("conversion").cast("bigint").alias("application_volume"),
    )


def hourly_trend_panel(fact: DataFrame, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """The trend points of loads in the range, in time order."""
    return (
        hourly_trend(in_time_range(fact, start, end))
        .select(F.col("metric_time").alias("time"), "traffic_volume", "application_volume")
        .orderBy(F.col("time").asc_nulls_first())
    )


def hourly_trend_merged(fact: DataFrame) -> DataFrame:
    """One point per event hour over every load that wrote it."""
    return fact.groupBy(metric_time().alias("metric_time")).agg(
        F.sum("clicks").cast("bigint").alias("traffic_volume"),
        F.sum("conversion").cast("bigint").alias("application_volume"),
        F.countDistinct("updated_at").cast("bigint").alias("loads"),
    )


def roi_measures(df: DataFrame) -> DataFrame:
    """Spend and cost per click, application and qualified lead from summed measures."""
    spend = F.col("total_spend")
    return df.select(
        "publisher_id",
        "publisher_name",
        "dates",
        spend.cast("double").alias("total_spend"),
        guarded_ratio(spend, F.col("C")).alias("cpc"),
        guarded_ratio(spend, F.col("A")).alias("cpa"),
        guarded_ratio(spend, F.col("Q")).alias("cpql"),
    )


def marketing_roi(fact: DataFrame, publishers: DataFrame) -> DataFrame:
    """Cost efficiency per publisher and day (NULL ids form their own group)."""
    per_day = fact.groupBy("publisher_id", "dates").agg(
        F.sum("spend_hour").alias("total_spend"),
        F.sum("clicks").alias("C"),
        F.sum("conversion").alias("A"),
        F.sum("qualified_application").alias("Q"),
    )
    return roi_measures(with_publisher_name(per_day, publishers))


def marketing_roi_panel(fact: DataFrame, publishers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Publisher-days of the trailing week, cheapest qualified lead first."""
    return (
        marketing_roi(trailing_days(fact, as_of), publishers)
        .orderBy(F.col("cpql").asc_nulls_first())
        .select("publisher_name", "total_spend", "cpc", "cpa", "cpql")
    )


def funnel_measures(df: DataFrame) -> DataFrame:
    clicks, apps, qualified = F.col("total_clicks"), F.col("total_apps"), F.col("total_qualified")
    return df.select(
        "job_id",
        "dates",
        clicks.cast("bigint").alias("total_clicks"),
        apps.cast("bigint").alias("total_apps"),
        qualified.cast("bigint").alias("total_qualified"),
        guarded_ratio(apps, clicks, 100.0).alias("conversion_rate"),
        guarded_ratio(qualified, apps, 100.0).alias("qualification_rate"),
    )


def job_funnel(fact: DataFrame) -> DataFrame:
    """Clicks, applications, qualified applications and rates per job and day."""
    return funnel_measures(
        fact.groupBy("job_id", "dates").agg(
            F.sum("clicks").alias("total_clicks"),
            F.sum("conversion").alias("total_apps"),
            F.sum("qualified_application").alias("total_qualified"),
        )
    )


def top_jobs_panel(fact: DataFrame, as_of: dt.date = AS_OF, n: int = 20) -> DataFrame:
    """The ``n`` job-days of the trailing week with the most clicks.

    Ties are broken by job then day; the sort with a limit plans as a top-k
    (each task keeps its best ``n``), not a full sort.
    """
    return (
        job_funnel(trailing_days(fact, as_of))
        .orderBy(F.col("total_clicks").desc_nulls_last(), F.col("job_id").asc_nulls_first(), F.col("dates").asc())
        .limit(n)
        .select("job_id", "total_clicks", "total_apps", "total_qualified", "conversion_rate", "qualification_rate")
    )


def source_reconciliation(fact: DataFrame, batch: str = "Cassandra", stream: str = "Kafka") -> DataFrame:
    """Per event hour: clicks and conversions written by batch loads versus stream loads."""
    def by(source: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("sources") == source, F.col(column))), F.lit(0)).cast("bigint")

    out = fact.where(F.col("dates").isNotNull()).groupBy("dates", "hours").agg(
        by(batch, "clicks").alias("batch_clicks"),
        by(stream, "clicks").alias("stream_clicks"),
        by(batch, "conversion").alias("batch_apps"),
        by(stream, "conversion").alias("stream_apps"),
    )
    return out.withColumn("clicks_gap", F.col("batch_clicks") - F.col("stream_clicks"))


def sink_high_water_mark(fact: DataFrame, default: dt.datetime = DEFAULT_SINK_MARK) -> DataFrame:
    """Latest load stamp of the table, or the fixed default when it is empty."""
    return fact.agg(F.coalesce(F.max("updated_at"), F.lit(default).cast("timestamp")).alias("mark"))
