"""Find the days on which the fact table and the log disagree, and rebuild them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass import schemas
from hourglass.functions.time import DEFAULT_SINK_MARK
from hourglass.operators import rollup
from hourglass.plans.loads import per_run_fact
from hourglass.sources.fact_table import FactTable
from hourglass.sources.tables import write_partitions


def rebuilt_days(tracking: DataFrame, jobs: DataFrame, mark) -> DataFrame:
    """Fact rows for each whole day of events before ``mark``, stamped as a load of that day."""
    loaded = tracking.where(F.col("created_at") < F.date_trunc("day", F.lit(mark)))
    stamps = loaded.groupBy(F.to_date("created_at").alias("day")).agg(F.max("created_at").alias("newest"))
    stamps = stamps.select("day", (F.date_trunc("second", "newest") + F.expr("INTERVAL 1 SECOND")).alias("stamp"))
    events = rollup.distinct_events(loaded, *rollup.EVENT_COLUMNS)
    # One row for each day.
    events = events.join(F.broadcast(stamps), F.to_date("created_at") == F.col("day"))
    return per_run_fact(events.withColumn("load_id", F.lit("rebuilt")), jobs).select(*schemas.FACT.fieldNames())


def differing_days(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Days on which the rows of both, added up by key, differ in any measure.

    Missing ids, measures and keys count as 0.
    """
    ids = [F.coalesce(c, F.lit(0)).alias(c) for c in rollup.ID_KEYS]
    before = [F.coalesce(c, F.lit(0)).cast("double").alias(f"{c}_before") for c in schemas.FACT_ADDITIVE]
    after = [F.coalesce(c, F.lit(0)).cast("double").alias(f"{c}_after") for c in schemas.FACT_ADDITIVE]
    sides = stored.select("dates", "hours", *ids, *before).unionByName(rebuilt.select("dates", "hours", *ids, *after), allowMissingColumns=True)
    names = [c.format(m) for m in schemas.FACT_ADDITIVE for c in ("{}_before", "{}_after")]
    keys = sides.groupBy(*schemas.FACT_KEYS).agg(*(F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in names))
    differs = F.lit(False)
    for measure in schemas.FACT_ADDITIVE:
        differs = differs | (F.col(f"{measure}_before") != F.col(f"{measure}_after"))
    days = keys.groupBy("dates").agg(
        F.count_if(differs).alias("keys_differing"),
        *(F.sum(f"clicks_{side}").cast("bigint").alias(f"clicks_{side}") for side in ("before", "after")),
        *(F.sum(f"spend_hour_{side}").alias(f"spend_{side}") for side in ("before", "after")),
    )
    return days.where("keys_differing > 0")


def repair(tracking: DataFrame, jobs: DataFrame, table: FactTable, staging: str) -> DataFrame:
    """Rebuild every day that the log contradicts, in one commit; returns what changed.

    Days are checked if they have events and had ended at the table's mark.
    Their rows are rolled up once into a table in ``staging``, by day.
    """
    spark, mark = table.spark, table.mark(DEFAULT_SINK_MARK)
    write_partitions(rebuilt_days(tracking, jobs, mark), staging, ["dates"])
    rebuilt = spark.read.schema(schemas.FACT).parquet(staging)
    days = [row[0] for row in rebuilt.select("dates").distinct().collect()]
    report = differing_days(table.read().where(F.col("dates").isin(days)), rebuilt)
    changed = report.collect()  # one row for each day
    if changed:
        names = ", ".join(f"DATE '{row['dates']}'" for row in changed)
        table.replace_where(f"dates IN ({names})", rebuilt, "repair")
    return spark.createDataFrame(changed, report.schema)
