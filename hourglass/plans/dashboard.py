"""Stored summaries for the dashboard, of which a refresh rewrites only the days that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.time import instant
from hourglass.plans.reports import job_funnel, marketing_roi
from hourglass.sources.feeds import CursorStore
from hourglass.sources.tables import write_partitions

PUBLISHER_DAYS = "publisher_id long, publisher_name string, total_spend double, cpc double, cpa double, cpql double, dates date"
JOB_DAYS = "job_id long, total_clicks long, total_apps long, total_qualified long, conversion_rate double, qualification_rate double, dates date"


class Summaries:
    """Publisher and job summaries by day under ``root``, with the newest load they know.

    That mark moves only after both are written, so an interrupted refresh is
    done again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.refreshed = CursorStore(spark, f"{root}/refreshed")

    def publisher_days(self) -> DataFrame:
        return self.spark.read.schema(PUBLISHER_DAYS).parquet(f"{self.root}/publisher_days")

    def job_days(self) -> DataFrame:
        return self.spark.read.schema(JOB_DAYS).parquet(f"{self.root}/job_days")

    def refresh(self, fact: DataFrame, publishers: DataFrame) -> DataFrame:
        """Recompute the days that loads have touched since the last refresh.

        Returns each of them with its number of new rows, its rows in both
        summaries, and its clicks and spend.  Rows without a day count as one
        day.  The first refresh writes all days.
        """
        last, _ = self.refreshed.get()
        loaded = fact if last is None else fact.where(F.col("updated_at") > F.lit(last))
        newest = instant(loaded.agg(F.max("updated_at")).first()[0])
        touched = loaded.groupBy("dates").agg(F.count("*").alias("new_rows"))
        touched = self.spark.createDataFrame(touched.collect(), touched.schema)  # one row for each day
        days = [row["dates"] for row in touched.collect()]
        # As a list, so that only the partitions of these days are read.
        on_days = F.coalesce(F.col("dates").isin([d for d in days if d is not None]), F.lit(None in days))
        changed = fact.where(on_days)
        if days:
            write_partitions(marketing_roi(changed, publishers), f"{self.root}/publisher_days", ["dates"])
            write_partitions(job_funnel(changed), f"{self.root}/job_days", ["dates"])
            self.refreshed.put(newest)
        totals = changed.groupBy("dates").agg(
            F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
            F.coalesce(F.sum("spend_hour"), F.lit(0)).cast("double").alias("total_spend"),
        )
        out = touched
        for counted in (self._rows("publisher_days", on_days), self._rows("job_days", on_days), totals):
            counted = counted.withColumnRenamed("dates", "day")
            out = out.join(F.broadcast(counted), F.col("dates").eqNullSafe(F.col("day")), "left").drop("day")
        return out.select("dates", "new_rows", "publisher_rows", "job_rows", "total_clicks", "total_spend")

    def _rows(self, name: str, on_days) -> DataFrame:
        stored = getattr(self, name)() if self.refreshed.get()[0] else self.spark.createDataFrame([], "dates date")
        return stored.where(on_days).groupBy("dates").agg(F.count("*").alias(name.replace("days", "rows")))
