"""Lookups against the small dimensions: jobs and publishers.

Dimensions are joined after aggregation, when the fact side is already
reduced.  A dimension is broadcast only after a row-count check proves it
small; above the bound the join stays a shuffle join (and adaptive execution
may still switch it to a broadcast once runtime sizes are known).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every task.  A job row
# carries two ids, so this bound keeps a broadcast under ~100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows and stops there.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def job_companies(jobs: DataFrame) -> DataFrame:
    """``job_id -> company_id`` pairs from the job table (ids are unique)."""
    return jobs.select(F.col("id").alias("job_id"), F.col("company_id"))


def with_company(df: DataFrame, jobs: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join adding the job's ``company_id``; NULL for unknown or NULL jobs.

    Only the company is taken from the job: the event's own campaign and group
    are kept.
    """
    return df.join(bounded_broadcast(job_companies(jobs), max_rows), "job_id", "left")


def with_publisher_name(df: DataFrame, publishers: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join adding ``publisher_name``; NULL for unknown publishers."""
    names = publishers.select(F.col("id").alias("publisher_id"), "publisher_name")
    return df.join(bounded_broadcast(names, max_rows), "publisher_id", "left")


def impute_job_keys(jobs: DataFrame) -> DataFrame:
    """Fill a job's missing group with 0 and missing campaign with ``id mod 10 + 1``.

    The event writer fills these at random; a deterministic rule keeps events
    and jobs in agreement and makes reruns repeatable.
    """
    return jobs.select(
        "id",
        "company_id",
        F.coalesce(F.col("group_id"), F.lit(0)).cast("int").alias("group_id"),
        F.coalesce(F.col("campaign_id"), (F.pmod(F.col("id"), F.lit(10)) + 1).cast("int")).alias("campaign_id"),
    )
