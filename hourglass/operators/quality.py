"""Checks on the raw log before it is loaded: rule counts, quarantine, orphans.

Rules that need a dimension (is this job known?) are evaluated on the log
reduced per key, not per row: the log is aggregated per job or publisher id
first (partial aggregation inside each task), and only those reduced rows
meet the dimension in an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions import labels as L
from hourglass.functions.time import seconds_between
from hourglass.functions.timeuuid import is_timeuuid, timeuuid_from_timestamp, timeuuid_to_timestamp
from hourglass.operators.enrich import bounded_broadcast
from hourglass.operators.rollup import distinct_events

RULES = [
    "null_time", "bad_key", "null_label", "unknown_label", "null_bid", "negative_bid",
    "unknown_job", "unknown_publisher", "repeated_row",
]


def _known(ids: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct dimension ids as ``column`` with a ``flag`` set to true."""
    return ids.select(F.col("id").alias(column)).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


def validation_report(tracking: DataFrame, jobs: DataFrame, publishers: DataFrame) -> DataFrame:
    """Rows of the log (copies included) breaking each rule; all nine rules, 0 when clean.

    The log is reduced once, per (job, publisher) pair, with every row rule
    counted in that aggregate; the reduced rows meet both dimensions in
    broadcast left joins and one more aggregate totals all eight rules.  A
    second aggregate per key counts repeated rows.  So the log is read twice.
    """
    per_pair = tracking.groupBy("job_id", "publisher_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("created_at").isNull()).alias("null_time"),
        F.count_if(~is_timeuuid("create_time")).alias("bad_key"),
        F.count_if(F.col("custom_track").isNull()).alias("null_label"),
        F.count_if(F.col("custom_track").isNotNull() & ~L.is_known()).alias("unknown_label"),
        F.count_if(F.col("bid").isNull()).alias("null_bid"),
        F.count_if(F.col("bid") < 0).alias("negative_bid"),
    )
    flagged = per_pair.join(bounded_broadcast(_known(jobs, "job_id", "job_known")), "job_id", "left").join(
        bounded_broadcast(_known(publishers, "publisher_id", "publisher_known")), "publisher_id", "left"
    )
    totals = flagged.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in RULES[:6]],
        F.coalesce(F.sum(F.when(F.col("job_known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unknown_job"),
        F.coalesce(F.sum(F.when(F.col("publisher_known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "unknown_publisher"
        ),
    )
    pairs = ", ".join(f"'{r}', {r}" for r in RULES[:8])
    by_rule = totals.select(F.expr(f"stack(8, {pairs}) AS (rule, rows)"))
    repeated = tracking.groupBy("create_time").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows")
    )
    return by_rule.unionByName(repeated.select(F.lit("repeated_row").alias("rule"), "rows"))


def quarantine_reason() -> Column:
    """First rule an event breaks, or NULL for a clean event."""
    return (
        F.when(~is_timeuuid("create_time"), F.lit("bad_key"))
        .when(F.col("created_at").isNull(), F.lit("no_time"))
        .when(~L.is_known(), F.lit("bad_label"))
        .when(F.col("job_id").isNull(), F.lit("no_job"))
        .when(F.col("publisher_id").isNull(), F.lit("no_publisher"))
    )


def with_quarantine_reason(tracking: DataFrame) -> DataFrame:
    """Distinct events with a ``reason`` column (NULL for clean events)."""
    return distinct_events(tracking).withColumn("reason", quarantine_reason())


def orphan_keys(tracking: DataFrame, jobs: DataFrame, publishers: DataFrame) -> DataFrame:
    """Job and publisher ids used by events but missing from their dimensions."""

    def key(kind: str, column: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(column).cast("bigint").alias("id"))

    events = distinct_events(tracking, "job_id", "publisher_id", "created_at")
    used = events.select("created_at", F.explode(F.array(key("job", "job_id"), key("publisher", "publisher_id"))).alias("key"))
    per_id = used.select("key.*", "created_at").where("id is not null").groupBy("kind", "id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    known = jobs.select(key("job", "id").alias("key")).union(publishers.select(key("publisher", "id").alias("key"))).select("key.*")
    return per_id.join(bounded_broadcast(known), ["kind", "id"], "left_anti")


def duplicate_keys(tracking: DataFrame) -> DataFrame:
    """Keys stored on two or more rows, compared as exact text, with their copy count."""
    return (
        tracking.groupBy("create_time")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def label_profile(tracking: DataFrame) -> DataFrame:
    """Every distinct label text (NULL included) with its row count and whether it is tracked."""
    return tracking.groupBy("custom_track").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "custom_track", "rows", L.is_known().alias("known")
    )


def key_times(tracking: DataFrame) -> DataFrame:
    """The time inside each distinct key; NULL for keys that are not version-1 UUID text."""
    return tracking.select("create_time").distinct().select(
        "create_time", timeuuid_to_timestamp("create_time").alias("key_time")
    )


def backfilled_keys(tracking: DataFrame) -> DataFrame:
    """New version-1 keys for events whose key is invalid, built from their event time."""
    events = distinct_events(
        tracking.where(~is_timeuuid("create_time") & F.col("created_at").isNotNull())
    )
    return events.select(
        "create_time", "created_at", timeuuid_from_timestamp("created_at", "create_time").alias("new_key")
    )


def late_events(tracking: DataFrame, mark: Column) -> DataFrame:
    """Events written after ``mark`` (by key time) but stamped at or before it.

    Both conditions are row-local, so they run before the de-duplication
    shuffle and only the few late rows are shuffled.
    """
    key_time = timeuuid_to_timestamp("create_time")
    late = tracking.where(F.col("created_at").isNotNull() & (F.col("created_at") <= mark) & (key_time > mark))
    return distinct_events(late.select("create_time", "created_at")).select(
        "create_time",
        "created_at",
        key_time.alias("key_time"),
        seconds_between(key_time, F.col("created_at")).alias("delay_seconds"),
    )


FACT_RULES = ["repeated_row", "null_dates", "all_measures_null", "null_company", "unknown_source", "null_key"]


def fact_validation_report(fact: DataFrame) -> DataFrame:
    """Rows of the fact table breaking each rule; all six rules, 0 when clean.

    ``repeated_row`` counts rows beyond the first of identical rows (appended
    twice); ``null_dates`` rows without a day; ``all_measures_null`` rows
    whose six measures are all NULL; ``null_company`` rows without a company;
    ``unknown_source`` rows tagged neither by a batch nor a stream load;
    ``null_key`` rows with a NULL job, publisher, campaign or group.  One
    aggregate per distinct row carries every count, so the table is read once.
    """
    measures = ["bid_set", "spend_hour", "clicks", "conversion", "qualified_application", "disqualified_application"]
    all_null = F.lit(True)
    for m in measures:
        all_null = all_null & F.col(m).isNull()
    null_key = F.lit(False)
    for k in ["job_id", "publisher_id", "campaign_id", "group_id"]:
        null_key = null_key | F.col(k).isNull()
    per_row = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("n"))
    totals = per_row.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("dates").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_dates"),
        F.coalesce(F.sum(F.when(all_null, F.col("n"))), F.lit(0)).cast("bigint").alias("all_measures_null"),
        F.coalesce(F.sum(F.when(F.col("company_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_company"),
        F.coalesce(
            F.sum(F.when(~F.coalesce(F.col("sources").isin(L.BATCH_SOURCE, L.STREAM_SOURCE), F.lit(False)), F.col("n"))),
            F.lit(0),
        ).cast("bigint").alias("unknown_source"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key"),
    )
    pairs = ", ".join(f"'{r}', {r}" for r in FACT_RULES)
    return totals.select(F.expr(f"stack({len(FACT_RULES)}, {pairs}) AS (rule, rows)"))
