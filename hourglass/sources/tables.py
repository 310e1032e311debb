"""The input tables, read with their declared schemas.

``Tables`` points at a folder (or any file system URL) holding one Parquet
dataset per table; ``Tables.of(spark, root)`` is all a job needs.  Other
formats are reached through ``read_table`` with a format name and options.  The
log can be in any of them (``log``), so a Cassandra or JDBC source can stand in
for a file without changing a job.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hourglass import schemas
from hourglass.session import use_utc

TABLE_SCHEMAS = {
    "tracking": schemas.TRACKING,
    "tracking_messages": schemas.MESSAGES,
    "tracking_hourly": schemas.FACT,
    "job": schemas.JOB,
    "master_publisher": schemas.PUBLISHER,
}


def read_table(
    spark: SparkSession,
    path: str | None,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read one table with a declared schema; columns come out in schema order.

    Without a path, ``options`` say where the table is.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "orc", "json", "csv"):
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_partitions(spark: SparkSession, root: str, column: str, values: Iterable, schema: str) -> DataFrame:
    """The partitions with these values of the first partition column.

    Other partitions are not even listed; those that don't exist are empty.
    """
    folders = ",".join(map(str, values))
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/{column}={{{folders}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_partitions(rows: DataFrame, root: str, columns: list[str]) -> None:
    """Write ``rows`` by partition; a partition written before is replaced, others stay."""
    rows = rows.hint("rebalance", *columns)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(root)


@dataclass(frozen=True)
class Tables:
    """Locations of the pipeline's tables under one root folder.

    ``log`` has the reader's options for a log kept elsewhere, its ``format``
    among them.
    """

    spark: SparkSession
    root: str
    log: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, root: str, log: dict[str, str] | None = None) -> "Tables":
        use_utc(spark)
        return cls(spark, root.rstrip("/"), log or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def tracking(self) -> DataFrame:
        if not self.log:
            return self.read("tracking")
        options = dict(self.log)
        return read_table(self.spark, None, TABLE_SCHEMAS["tracking"], options.pop("format", "parquet"), options)

    def messages(self) -> DataFrame:
        return self.read("tracking_messages")

    def fact(self) -> DataFrame:
        return self.read("tracking_hourly")

    def job(self) -> DataFrame:
        return self.read("job")

    def publishers(self) -> DataFrame:
        return self.read("master_publisher")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream: new files in its folder become new rows."""
        return file_stream(self.spark, self.path(name), TABLE_SCHEMAS[name], max_files_per_trigger)


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``path``: a folder, or a single file.

    A single file is watched through its folder with a name filter, so other
    tables stored beside it are never picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
