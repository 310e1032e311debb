"""Approximate aggregates for monitoring at scale.

Quantiles and distinct counts use Spark's mergeable sketches (a
Greenwald-Khanna summary and HyperLogLog++), which aggregate partially inside
each task, so a hot publisher never gathers its raw bids in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.time import event_day
from hourglass.operators.rollup import distinct_events

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def click_events(tracking: DataFrame, *required: str) -> DataFrame:
    """Distinct click events with the given columns not NULL."""
    cond = L.is_label(L.CLICK)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return distinct_events(tracking.where(cond), *required)


def bid_quantiles(tracking: DataFrame) -> DataFrame:
    """Per publisher: click count and approximate median, 90th and 99th percentile bid."""
    clicks = click_events(tracking, "bid", "publisher_id")
    q = F.percentile_approx("bid", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = clicks.groupBy("publisher_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return out.select(
        "publisher_id", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def distinct_jobs_per_publisher(tracking: DataFrame) -> DataFrame:
    """Approximate distinct jobs per publisher and day (copies cannot change a distinct count)."""
    events = tracking.where(
        F.col("created_at").isNotNull() & F.col("publisher_id").isNotNull() & F.col("job_id").isNotNull()
    )
    return events.groupBy("publisher_id", event_day("created_at").alias("dates")).agg(
        F.approx_count_distinct("job_id", DISTINCT_RSD).cast("bigint").alias("distinct_jobs")
    )


#: Binary logarithm of a stored sketch's size; its counts are off by 1.6% on average.
SKETCH_SIZE = 12


def daily_job_sketches(tracking: DataFrame) -> DataFrame:
    """A mergeable sketch of the jobs that each publisher reached on each day."""
    events = tracking.where(F.col("created_at").isNotNull() & F.col("publisher_id").isNotNull() & F.col("job_id").isNotNull())
    return events.groupBy("publisher_id", event_day("created_at").alias("dates")).agg(F.hll_sketch_agg("job_id", F.lit(SKETCH_SIZE)).alias("jobs"))


def reach(sketches: DataFrame, *days: int) -> DataFrame:
    """Distinct jobs in so many days up to each day with events, from daily sketches alone."""
    reached = sketches.select("publisher_id", "jobs", F.posexplode(F.sequence("dates", F.date_add("dates", max(days) - 1))).alias("age", "until"))
    within = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("jobs")))).alias(f"jobs_{n}") for n in days]
    return reached.groupBy("publisher_id", F.col("until").alias("dates")).agg(*within, F.min("age").alias("newest")).where("newest = 0").drop("newest")


def reach_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct jobs of each publisher from one day to another, from daily sketches alone."""
    inside = sketches.where(F.col("dates").between(F.lit(first), F.lit(last)))
    return inside.groupBy("publisher_id").agg(F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("jobs"))


def top_clicked_jobs(tracking: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-clicked jobs with their click counts.

    Counting per job is one hash aggregate with partial aggregation, and the
    ranking is a top-k over its output, so the counts are exact (well within
    any approximation bound) at the cost of the event de-duplication shuffle.
    """
    clicks = click_events(tracking, "job_id")
    per_job = clicks.groupBy("job_id").agg(F.count(F.lit(1)).cast("bigint").alias("est_clicks"))
    return per_job.orderBy(F.col("est_clicks").desc(), F.col("job_id").asc()).limit(n)
