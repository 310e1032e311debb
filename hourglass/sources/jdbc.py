"""JDBC tables: read a table or a subquery, append rows.

The fact table of the original deployment lives in a relational database; these
helpers load it there.  Large reads are split on a numeric column so
each task fetches one range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourglass.functions.labels import BATCH_SOURCE
from hourglass.functions.time import instant


def read_jdbc(
    spark: SparkSession,
    url: str,
    query_or_table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table name or an aliased subquery such as ``(SELECT ...) AS t``."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", query_or_table)
        .option("fetchsize", str(fetch_size))
        .options(**(properties or {}))
    )
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def newest_batch_stamp(spark: SparkSession, url: str, table: str, default: dt.datetime, properties: dict | None = None) -> dt.datetime:
    """The newest stamp of a batch load in the fact table, or ``default``; the database finds it.

    Stream loads stamp their rows with the clock, which says nothing about the log.
    """
    query = f"(SELECT MAX(updated_at) AS mark FROM {table} WHERE sources = '{BATCH_SOURCE}') AS newest"
    return instant(read_jdbc(spark, url, query, properties).first()[0]) or default


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append rows to a table; ``num_partitions`` caps concurrent connections.

    Each partition is a transaction of its own, so a failed write can leave some
    of the rows behind.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
