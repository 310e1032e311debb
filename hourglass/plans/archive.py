"""The raw log with an archive: old days move out of the log, each event once.

Layout under ``root``::

    log/dates=<day>/run=<n>/        events that arrived before archive run n
    archive/dates=<day>/run=<n>/    events that run n archived
    runs/run=<n>/                   what run n did; writing it completes the run

A run writes the archive first.  Its record then takes the archived days out
of the log in one step, so an interrupted run has changed nothing that readers
see, and the next one does its work again.  Kept days are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass import schemas
from hourglass.operators.rollup import distinct_events
from hourglass.sources.tables import read_partitions, write_partitions

RECORD = "dates date, events long, copies long, log_begins date, run int"
STORED = T.StructType([*schemas.TRACKING.fields, T.StructField("dates", T.DateType()), T.StructField("run", T.IntegerType())])


class ArchivedLog:
    """A log of events whose old days are archived; appends and runs must take turns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _last_run(self) -> tuple[int, dt.date | None]:
        runs = read_partitions(self.spark, f"{self.root}/runs", "run", ["*"], RECORD)
        run, begins = runs.agg(F.max("run"), F.max("log_begins")).first()
        return (0, None) if run is None else (run, begins)

    def append(self, events: DataFrame) -> None:
        """Add events to the log, late ones and copies included."""
        run = self._last_run()[0] + 1
        rows = events.select(*schemas.TRACKING.fieldNames(), F.to_date("created_at").alias("dates"), F.lit(run).alias("run"))
        rows.hint("rebalance", "dates").write.mode("append").partitionBy("dates", "run").parquet(f"{self.root}/log")

    def _log(self) -> DataFrame:
        run, begins = self._last_run()
        log = read_partitions(self.spark, f"{self.root}/log", "dates", ["*"], STORED)
        if begins is None:
            return log
        return log.where(F.col("dates").isNull() | (F.col("dates") >= F.lit(begins)) | (F.col("run") > run))

    def log(self) -> DataFrame:
        """The events still in the log, copies included; archived days are not read."""
        return self._log().select(*schemas.TRACKING.fieldNames())

    def _archived(self, days: list) -> DataFrame:
        run = self._last_run()[0]
        return read_partitions(self.spark, f"{self.root}/archive", "dates", days, STORED).where(F.col("run") <= run)

    def archive(self) -> DataFrame:
        """The archived events, one row for each."""
        return self._archived(["*"]).select(*schemas.TRACKING.fieldNames())

    def archive_old_days(self, keep_days: int = 14) -> DataFrame:
        """Archive all but the newest ``keep_days`` days; returns the days that gained events.

        Days are counted back from the newest event, in UTC.  Events without a
        time stay in the log.  A late event joins its day in the archive, unless
        it is a copy of one archived before.  ``copies`` counts the rows taken
        out of the log beyond one for each event added.
        """
        run, log = self._last_run()[0] + 1, self._log()
        newest = log.agg(F.max("dates")).first()[0]
        begins = newest - dt.timedelta(days=keep_days - 1) if newest else None
        old = log.where(F.col("dates") < F.lit(begins))
        removed = old.groupBy("dates").agg(F.count("*").alias("removed"))
        days = [row["dates"] for row in removed.collect()]
        if not days:
            return self.spark.createDataFrame([], "dates date, events long, copies long")

        events = distinct_events(old.drop("run"))
        known = self._archived(days).select("dates", "create_time")
        added = events.join(known, ["dates", "create_time"], "left_anti").withColumn("run", F.lit(run))
        write_partitions(added.select(*STORED.fieldNames()), f"{self.root}/archive", ["dates", "run"])

        written = read_partitions(self.spark, f"{self.root}/archive", "dates", days, STORED).where(F.col("run") == run)
        counts = removed.join(written.groupBy("dates").agg(F.count("*").alias("events")), "dates", "left")
        gained = F.coalesce("events", F.lit(0).cast("long"))
        record = counts.select("dates", gained.alias("events"), (F.col("removed") - gained).alias("copies"), F.lit(begins).alias("log_begins"))
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/runs/run={run}")
        done = read_partitions(self.spark, f"{self.root}/runs", "run", [run], RECORD)
        return done.where("events > 0").select("dates", "events", "copies")
