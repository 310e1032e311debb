"""One view of traffic that both the batch loads and the stream loads wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.functions import labels as L
from hourglass.operators.enrich import with_company
from hourglass.operators.rollup import ID_KEYS


def merged_sources(fact: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per hourly key, from its batch rows if there are any, else from its stream rows.

    Rows appended twice count once, and missing ids as 0, which the stream
    writes for them.  The company comes from the job table.
    """
    rows = fact.where(F.col("dates").isNotNull() & F.col("sources").isin(L.BATCH_SOURCE, L.STREAM_SOURCE)).distinct()
    keys = [F.coalesce(c, F.lit(0)).alias(c) if c in ID_KEYS else F.col(c) for c in schemas.FACT_KEYS]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in schemas.FACT_ADDITIVE]
    by_source = rows.groupBy(*keys, "sources").agg(*sums)
    # At most two rows for each key.
    chosen = by_source.groupBy(*schemas.FACT_KEYS).agg(F.min_by(F.struct(*schemas.FACT_ADDITIVE, "sources"), F.col("sources") != L.BATCH_SOURCE).alias("chosen"))
    chosen = with_company(chosen.select(*schemas.FACT_KEYS, "chosen.*"), jobs)
    return chosen.select(*schemas.FACT_KEYS, F.col("spend_hour").cast("double").alias("spend_hour"), *schemas.FACT_COUNTS, "company_id", "sources")
