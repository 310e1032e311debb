"""Reports that help to judge a publisher's traffic: bursts of clicks, and how sure its lead cost is."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.time import seconds_between
from hourglass.operators.rollup import distinct_events

BURST_GAP = dt.timedelta(minutes=30)
PAIR = ["job_id", "publisher_id"]
#: Resamples drawn for each publisher, and how many are drawn at a time.
RESAMPLES, AT_A_TIME = 5000, 250


def _joined(runs: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Runs of clicks of the same keys, joined where the next begins soon enough."""
    in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    away = seconds_between("started_at", F.lag("ended_at").over(in_order))
    runs = runs.withColumn("apart", F.coalesce(away > gap.total_seconds(), F.lit(True)).cast("long"))
    runs = runs.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend")
    )


def click_bursts(tracking: DataFrame, gap: dt.timedelta = BURST_GAP) -> DataFrame:
    """Two or more clicks of a publisher on a job, each at most ``gap`` after the one before.

    Clicks are joined within stretches of time first, which spreads a busy job
    over tasks.  Few runs are left of each stretch, as they lie ``gap`` apart.
    """
    clicks = tracking.where(L.is_label(L.CLICK) & F.col("created_at").isNotNull() & F.col("job_id").isNotNull() & F.col("publisher_id").isNotNull())
    stretch = F.floor(F.unix_micros("created_at") / F.lit(4 * gap // dt.timedelta(microseconds=1))).alias("stretch")
    single = distinct_events(clicks, "created_at", "bid", *PAIR).select(
        *PAIR, stretch, F.col("created_at").alias("started_at"), F.col("created_at").alias("ended_at"),
        F.lit(1).cast("long").alias("clicks"), F.coalesce("bid", F.lit(0)).cast("long").alias("spend"),
    )
    bursts = _joined(_joined(single, [*PAIR, "stretch"], gap), PAIR, gap).where("clicks > 1")
    return bursts.select(*PAIR, "started_at", "ended_at", "clicks", "spend")


def _interval(events: pd.DataFrame) -> pd.DataFrame:
    """One publisher's lead cost and the middle 95% of its resamples; infinite costs are NULL."""
    events = events.sort_values(["lead", "price"])
    n, price, lead = (events[c].to_numpy() for c in ("n", "price", "lead"))
    publisher = int(events["publisher_id"].iloc[0])
    draw = np.random.default_rng([20250601, abs(publisher), publisher < 0])
    costs = []
    for _ in range(0, RESAMPLES, AT_A_TIME):
        drawn = draw.multinomial(n.sum(), n / n.sum(), size=AT_A_TIME)
        spend, leads = drawn @ price, drawn @ lead
        costs.append(np.where(leads > 0, spend / np.maximum(leads, 1), np.inf))
    costs, edge = np.sort(np.concatenate(costs)), RESAMPLES // 40
    spend, leads = int(n @ price), int(n @ lead)
    found = [spend / leads if leads else np.inf, costs[edge], costs[-edge - 1]]
    return pd.DataFrame([[publisher, leads, spend, *(None if np.isinf(x) else x for x in found)]], columns=["publisher_id", "leads", "spend", "cpql", "low", "high"])


def cpql_confidence(tracking: DataFrame) -> DataFrame:
    """Each publisher's cost per qualified lead, with the range that chance alone explains.

    The range covers the middle 95% of resamples of the publisher's events.
    Events of the same kind and price are counted first, so a publisher brings
    as many rows as it has prices, however much traffic it sends.
    """
    counted = tracking.where(F.col("custom_track").isin(L.CLICK, L.QUALIFIED) & F.col("publisher_id").isNotNull())
    lead = L.is_label(L.QUALIFIED).cast("long").alias("lead")
    price = F.coalesce(L.click_bid(), F.lit(0)).cast("long").alias("price")
    kinds = distinct_events(counted, "custom_track", "bid", "publisher_id").groupBy("publisher_id", lead, price).agg(F.count("*").alias("n"))
    return kinds.groupBy("publisher_id").applyInPandas(_interval, "publisher_id long, leads long, spend long, cpql double, low double, high double")
