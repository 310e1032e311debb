"""The hourly roll-up of tracked events, for batch loads and stream micro-batches.

One conditional aggregate replaces a pivot over the four labels: a single
hash aggregate with partial (map-side) aggregation, so a hot job or publisher
is reduced inside each task before the shuffle.  Labels are not filtered
before grouping, so a group whose labels are all unknown still gives a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass import schemas
from hourglass.functions import labels as L
from hourglass.functions.ratios import rounded_mean
from hourglass.functions.time import event_day, event_hour
from hourglass.operators.enrich import MAX_BROADCAST_ROWS, with_company

EVENT_COLUMNS = ["created_at", "bid", "custom_track", "job_id", "publisher_id", "campaign_id", "group_id"]
ID_KEYS = ["job_id", "publisher_id", "campaign_id", "group_id"]

BATCH_COLUMNS = [
    "job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id", "bid_set", "spend_hour",
    "clicks", "conversion", "qualified_application", "disqualified_application", "company_id",
    "updated_at", "sources",
]
STREAM_COLUMNS = [
    "dates", "hours", "job_id", "publisher_id", "campaign_id", "group_id", "bid_set", "spend_hour",
    "clicks", "conversion", "qualified_application", "disqualified_application", "sources", "updated_at",
]


def distinct_events(df: DataFrame, *columns: str) -> DataFrame:
    """One row per stored event, with its key and ``columns`` (all, if none are named).

    Name the columns a report needs: the scan and the shuffle carry no others.
    Copies of an event share its key and are identical in every column, so a
    plain ``distinct`` keeps one of each: a hash aggregate on the row that
    de-duplicates inside each task before its shuffle (so even a key stored
    very many times is reduced locally), with no sort.
    """
    if "create_time" not in df.columns:
        raise ValueError("events need their key column 'create_time' to be de-duplicated")
    return (df.select("create_time", *columns) if columns else df).distinct()


def event_projection(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """The seven columns the roll-up needs, with the event time as ``created_at``."""
    return df.select(F.col(ts).alias("created_at"), *[c for c in EVENT_COLUMNS if c != "created_at"])


def track_pivot(events: DataFrame, ts: str = "created_at", extra_keys: tuple | list = ()) -> DataFrame:
    """Per (day, hour, job, publisher, campaign, group): label counts and click bids.

    Counts are plain (0 when absent); ``click_bids`` is the number of non-NULL
    click bids and ``click_spend`` their sum (NULL when there are none).
    """
    click_bid = L.click_bid()
    return events.groupBy(
        *extra_keys, event_day(ts).alias("dates"), event_hour(ts).alias("hours"), *ID_KEYS
    ).agg(
        L.label_count(L.CLICK).alias("n_click"),
        L.label_count(L.CONVERSION).alias("n_conversion"),
        L.label_count(L.QUALIFIED).alias("n_qualified"),
        L.label_count(L.UNQUALIFIED).alias("n_unqualified"),
        F.sum(click_bid).alias("click_spend"),
        F.count(click_bid).alias("click_bids"),
        *([F.avg(click_bid).alias("click_mean")] if not _integral(events, "bid") else []),
    )


def _integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))


def _mean_bid(pivot: DataFrame) -> Column:
    if "click_mean" in pivot.columns:
        return F.round(F.col("click_mean"), 2)
    return F.when(F.col("click_bids") > 0, rounded_mean(F.col("click_spend"), F.col("click_bids")))


def fact_measures(pivot: DataFrame, zero_for_absent: bool = False, extra: tuple | list = ()) -> DataFrame:
    """The six fact measures from the pivot.

    Batch loads write NULL for a label with no rows; the stream path writes 0
    (``zero_for_absent``), applied later together with the key zero-fill.
    """
    def count_of(c: str) -> Column:
        return F.col(c) if zero_for_absent else F.nullif(F.col(c), F.lit(0))

    return pivot.select(
        *extra, "dates", "hours", *ID_KEYS,
        _mean_bid(pivot).alias("bid_set"),
        F.col("click_spend").alias("spend_hour"),
        count_of("n_click").alias("clicks"),
        count_of("n_conversion").alias("conversion"),
        count_of("n_qualified").alias("qualified_application"),
        count_of("n_unqualified").alias("disqualified_application"),
    )


def hourly_fact(
    events: DataFrame,
    jobs: DataFrame,
    stamp: Column,
    source: str = L.BATCH_SOURCE,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Batch roll-up of distinct events into fact rows with the job's company.

    ``events`` must already hold one row per event.  Rows without an event
    time are dropped; NULL ids form their own groups.  ``stamp`` is written as
    ``updated_at`` on every row.
    """
    dated = event_projection(events).where(F.col("created_at").isNotNull())
    measures = fact_measures(track_pivot(dated))
    enriched = with_company(measures, jobs, max_broadcast_rows)
    return enriched.select(
        F.col("job_id").cast("bigint"),
        "dates",
        F.col("hours").cast("int"),
        F.col("publisher_id").cast("bigint"),
        F.col("campaign_id").cast("int"),
        F.col("group_id").cast("int"),
        F.col("bid_set").cast("double"),
        F.col("spend_hour").cast("bigint"),
        F.col("clicks").cast("bigint"),
        F.col("conversion").cast("bigint"),
        F.col("qualified_application").cast("bigint"),
        F.col("disqualified_application").cast("bigint"),
        F.col("company_id").cast("int"),
        stamp.cast("timestamp").alias("updated_at"),
        F.lit(source).alias("sources"),
    )


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL by 0 in ``columns`` (applied after grouping, so NULL and 0 keys stay apart)."""
    return df.na.fill(0, subset=columns)


def microbatch_fact(events: DataFrame, stamp: Column | None = None, source: str = L.STREAM_SOURCE) -> DataFrame:
    """Roll up one micro-batch the way the stream load does.

    No job lookup, rows without a time are kept (NULL ``dates``), and after
    grouping every NULL hour, id and measure becomes 0.  ``spend_hour`` is a
    double.  ``stamp`` defaults to the wall clock of the run.
    """
    pivot = track_pivot(event_projection(events))
    measures = fact_measures(pivot, zero_for_absent=True).select(
        "dates",
        F.col("hours").cast("int"),
        F.col("job_id").cast("bigint"),
        F.col("publisher_id").cast("bigint"),
        F.col("campaign_id").cast("int"),
        F.col("group_id").cast("int"),
        F.col("bid_set").cast("double"),
        F.col("spend_hour").cast("double"),
        *[F.col(c).cast("bigint") for c in schemas.FACT_COUNTS],
    )
    filled = zero_fill(measures, ["hours", *ID_KEYS, "bid_set", "spend_hour", *schemas.FACT_COUNTS])
    return filled.select(
        *[c for c in STREAM_COLUMNS if c not in ("sources", "updated_at")],
        F.lit(source).alias("sources"),
        (stamp if stamp is not None else F.current_timestamp()).cast("timestamp").alias("updated_at"),
    )


def to_fact_schema(df: DataFrame, keep: tuple | list = ()) -> DataFrame:
    """Cast any fact-shaped frame to the stored fact schema (missing columns NULL)."""
    cols = [F.col(c) for c in keep]
    for f in schemas.FACT.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def batch_preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a batch in key order, for logs and eyeballing a load.

    A sort with a limit plans as a top-k: each task keeps its first ``n``.
    """
    keys = order if order is not None else [c for c in schemas.FACT_KEYS if c in df.columns]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def batch_row_count(df: DataFrame) -> int:
    """Rows in a batch, counted by one aggregate (no rows reach the driver)."""
    return df.agg(F.count(F.lit(1))).first()[0]
