"""The hourly fact table as a sink: appends, replacements and the cursor.

Layout under ``root``::

    loads/load_id=<id>/dates=<day>/part-*.parquet   one folder per load
    _commits/                                       one row per committed load

Each load is written to its own folder first (mode ``overwrite``, so a retried
or replayed load replaces its own files) and becomes visible only when its
commit row is appended.  Readers build the table from the commit rows, so
they never see a load that is half written, and a replacement (compaction,
a restated day, a backfill) switches in one commit.  A table can also adopt an
existing read-only dataset as its starting content without copying it.

Commit rows carry the load's newest stamp and the cursor that follows it, so
the high-water mark and the resume point are read without scanning the data.
The log is kept in buckets of ``log_bucket`` versions; when a bucket starts,
the earlier commits that still matter are folded into one checkpoint file.  A
reader lists the checkpoint folder names and reads only the newest checkpoint
and the current bucket, however many loads were compacted since.
Concurrent writers to one table are not supported: runs of one pipeline are
sequential, as the incremental schedule and streaming queries are.
"""

from __future__ import annotations

import datetime as dt
import itertools
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hourglass import schemas
from hourglass.functions.time import instant
from hourglass.operators.rollup import to_fact_schema
from hourglass.sources.tables import read_table

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("action", T.StringType()),  # adopt | append | replace | replace_where
        T.StructField("load_id", T.StringType()),
        T.StructField("path", T.StringType()),  # set for adopted datasets
        T.StructField("replaced", T.StringType()),  # replace_where: condition of the earlier rows that go
        T.StructField("stamp", T.TimestampType()),  # newest updated_at of the load
        T.StructField("cursor", T.TimestampType()),  # resume point after this load
        T.StructField("cursor_key", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

#: Loads of micro-batches end in the batch's number.
STREAM_LOAD = re.compile(r"(.+)-\d{12}")

LOADS_SCHEMA = T.StructType(
    [f for f in schemas.FACT.fields if f.name != "dates"]
    + [T.StructField("load_id", T.StringType()), T.StructField("dates", T.DateType())]
)


@dataclass
class _Segment:
    load_id: str | None
    path: str | None
    version: int
    rows: int = 0
    replaced: list = field(default_factory=list)


class FactTable:
    """An append-mostly hourly fact table with atomic replacement."""

    def __init__(self, spark: SparkSession, root: str, log_bucket: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"
        self.checkpoints_path = f"{self.root}/_checkpoints"
        self.loads_path = f"{self.root}/loads"
        self.log_bucket = log_bucket
        self._commits: list | None = None

    @classmethod
    def create(cls, spark: SparkSession, root: str, log_bucket: int = 100) -> "FactTable":
        """A new, empty table at ``root`` (its commit log starts empty)."""
        table = cls(spark, root, log_bucket)
        table._commits = []  # the log folder appears with the first commit
        return table

    # --- commit log --------------------------------------------------------

    def commits(self) -> list:
        """Committed loads in version order (one small row per load)."""
        if self._commits is None:
            self._commits = self._read_log()
        return self._commits

    def _latest_checkpoint(self) -> int | None:
        """Newest checkpoint bucket, from the folder names alone (file contents are not read)."""
        try:
            listing = (
                self.spark.read.format("binaryFile")
                .option("pathGlobFilter", "*.parquet")
                .load(self.checkpoints_path)
                .agg(F.max("bucket"))
                .first()[0]
            )
        except AnalysisException:  # no checkpoint written yet
            return None
        return None if listing is None else int(listing)

    def _read_log(self) -> list:
        checkpoint = self._latest_checkpoint()
        rows = []
        if checkpoint is not None:
            rows += self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.checkpoints_path}/bucket={checkpoint}").collect()
        first = checkpoint or 0
        # The bucket after the checkpoint is read too, in case a checkpoint was
        # not written when its bucket started.
        buckets = f"{self.commits_path}/bucket={{{first},{first + 1}}}"
        try:
            rows += self.spark.read.schema(COMMIT_SCHEMA).parquet(buckets).collect()
        except AnalysisException:  # a checkpoint with no commit after it yet
            pass
        return sorted(rows, key=lambda r: r["version"])

    def refresh(self) -> None:
        """Forget the cached commit log (another process may have committed)."""
        self._commits = None

    def _commit(self, action: str, load_id: str | None, rows: int, stamp=None, cursor=None,
                cursor_key=None, path=None, replaced=None) -> None:
        version = max((c["version"] for c in self.commits()), default=-1) + 1
        row = (version, action, load_id, path, replaced, stamp, cursor, cursor_key, rows,
               dt.datetime.now(dt.timezone.utc))
        self._append_commits([row])

    def _append_commits(self, rows: list) -> None:
        """Append commit rows, bucket by bucket; the table changes as each write completes.

        A bucket's first commit is preceded by a checkpoint of the earlier,
        already durable commits that are still needed.
        """
        for bucket, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0] // self.log_bucket):
            group = list(group)
            durable = self.commits()
            if bucket > 0 and group[0][0] == bucket * self.log_bucket and durable:
                (
                    self.spark.createDataFrame([_exact(row) for row in still_needed(durable)], COMMIT_SCHEMA)
                    .coalesce(1)
                    .write.mode("overwrite")
                    .parquet(f"{self.checkpoints_path}/bucket={bucket}")
                )
            df = self.spark.createDataFrame(group, COMMIT_SCHEMA)
            df.coalesce(1).write.mode("append").parquet(f"{self.commits_path}/bucket={bucket}")
            # Keep the cached log in step with what was just written.
            self._commits = sorted(durable + df.collect(), key=lambda r: r["version"])

    def commit_loads(self, loads: list) -> None:
        """Commit already written loads, in order: ``(load_id, rows, stamp, cursor)``."""
        version = max((c["version"] for c in self.commits()), default=-1) + 1
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            (version + i, "append", load_id, None, None, stamp, cursor, None, n, now)
            for i, (load_id, n, stamp, cursor) in enumerate(loads)
        ]
        self._append_commits(rows)

    def has_load(self, load_id: str) -> bool:
        return any(c["load_id"] == load_id for c in self.commits())

    # --- reading -----------------------------------------------------------

    def _segments(self) -> list[_Segment]:
        segments: list[_Segment] = []
        for c in self.commits():
            action = c["action"]
            seg = _Segment(c["load_id"], c["path"], c["version"], c["rows"] or 0)
            if action in ("adopt", "replace"):
                segments = [seg]
            elif action == "append":
                segments.append(seg)
            elif action == "replace_where":
                for s in segments:
                    s.replaced.append(c["replaced"])
                segments.append(seg)
        return segments

    def read(self) -> DataFrame:
        """The table's current rows, in the stored fact schema."""
        parts = []
        loads = []
        for seg in self._segments():
            if seg.path:
                df = read_table(self.spark, seg.path, schemas.FACT)
                parts.append(df.where(_left_by(seg.replaced)))
            elif seg.rows > 0:  # an empty load may have left no folder
                loads.append(seg)
        if loads:
            # List only the visible loads' folders: superseded loads are never read.
            df = self._read_load_folders([s.load_id for s in loads])
            visible = F.lit(True)
            for condition in sorted({x for s in loads for x in s.replaced}):
                older = [s.load_id for s in loads if condition in s.replaced]
                visible = visible & (~F.col("load_id").isin(older) | _left_by([condition]))
            parts.append(df.where(visible).select(*schemas.FACT.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], schemas.FACT)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_load(self, load_id: str) -> DataFrame:
        """The rows one load wrote."""
        return self._read_load_folders([load_id]).select(*schemas.FACT.fieldNames())

    def read_loads(self, load_ids: list[str]) -> DataFrame:
        """The rows a set of loads wrote."""
        return self.read_loads_with_id(load_ids).select(*schemas.FACT.fieldNames())

    def read_loads_with_id(self, load_ids: list[str]) -> DataFrame:
        if not load_ids:
            return self.spark.createDataFrame([], LOADS_SCHEMA)
        return self._read_load_folders(load_ids)

    def _read_load_folders(self, load_ids: list[str]) -> DataFrame:
        folders = [f"{self.loads_path}/load_id={i}" for i in load_ids]
        return self.spark.read.schema(LOADS_SCHEMA).option("basePath", self.loads_path).parquet(*folders)

    def mark(self, default: dt.datetime) -> dt.datetime:
        """Latest load stamp in the table, or ``default`` when it holds no rows."""
        stamps = [c["stamp"] for c in self.commits() if c["stamp"] is not None and (c["rows"] or 0) > 0]
        return max(map(instant, stamps)) if stamps else default

    def cursor(self):
        """The furthest cursor that a load has set, or None.

        A load of late events can end before an earlier one did; the events
        between are loaded all the same.
        """
        set_by = [(instant(c["cursor"]), c["cursor_key"]) for c in self.commits() if c["cursor"] is not None]
        return max(set_by, key=lambda c: (c[0], c[1] or ""), default=None)

    # --- writing -----------------------------------------------------------

    def adopt(self, path: str) -> None:
        """Start from an existing dataset in the fact schema, read in place."""
        df = read_table(self.spark, path, schemas.FACT)
        row = df.agg(F.max("updated_at").alias("stamp"), F.count(F.lit(1)).alias("rows")).first()
        self._commit("adopt", None, row["rows"], stamp=instant(row["stamp"]), path=path)

    def _write(self, df: DataFrame, load_id: str) -> tuple[int, object]:
        """Write one load's rows; returns their number and newest stamp."""
        # Gather each day's rows into few files; adaptive execution splits a
        # large day over several tasks and merges small ones.
        facts = to_fact_schema(df).hint("rebalance", "dates")
        (
            facts.write.mode("overwrite")
            .partitionBy("dates")
            .parquet(f"{self.loads_path}/load_id={load_id}")
        )
        # Read back one column of what was written (no recomputation).
        written = self.read_load(load_id).agg(F.count(F.lit(1)).alias("rows"), F.max("updated_at").alias("stamp"))
        got = written.first()
        return int(got["rows"] or 0), instant(got["stamp"])

    def append(self, df: DataFrame, load_id: str, cursor=None, cursor_key=None) -> int:
        """Write ``df`` as load ``load_id`` and commit it; a committed id is skipped.

        Returns the number of rows written (0 for a skipped repeat).
        """
        if self.has_load(load_id):
            return 0
        rows, stamp = self._write(df, load_id)
        self._commit("append", load_id, rows, stamp=stamp, cursor=cursor, cursor_key=cursor_key)
        return rows

    def _next_version(self) -> int:
        return max((c["version"] for c in self.commits()), default=-1) + 1

    def replace(self, df: DataFrame, load_id: str, cursor=None) -> int:
        """Replace every row of the table with ``df`` in one commit.

        ``cursor`` is where the next load resumes, if ``df`` holds new events.

        ``df`` may read the table itself: it is written to a new load folder
        (named with the next version) before the switch.
        """
        load_id = f"{load_id}-v{self._next_version()}"
        rows, stamp = self._write(df, load_id)
        self._commit("replace", load_id, rows, stamp=stamp, cursor=cursor)
        return rows

    def replace_day(self, day: dt.date, df: DataFrame, load_id: str) -> int:
        """Replace the rows of one day with ``df`` (rows of other days are ignored)."""
        return self.replace_where(f"dates = DATE '{day}'", df, load_id)

    def replace_where(self, condition: str, df: DataFrame, load_id: str) -> int:
        """Replace the rows that meet ``condition`` with those of ``df`` that do, in one commit.

        ``condition`` is SQL over the fact's columns; rows for which it is NULL
        stay.  ``df`` may read the table itself.
        """
        load_id = f"{load_id}-v{self._next_version()}"
        rows, stamp = self._write(to_fact_schema(df).where(condition), load_id)
        self._commit("replace_where", load_id, rows, stamp=stamp, replaced=condition)
        return rows


def _exact(row: tuple) -> tuple:
    """A collected row with its times as UTC instants."""
    return tuple(instant(v) if isinstance(v, dt.datetime) else v for v in row)


def _left_by(conditions: list[str]) -> Column:
    """Whether a row meets none of the conditions."""
    left = F.lit(True)
    for condition in conditions:
        left = left & ~F.coalesce(F.expr(condition), F.lit(False))
    return left


def still_needed(commits: list) -> list:
    """The commits that a table's content, marks and replayed loads depend on.

    Loads before the last replacement of the whole table are no longer read.  Of
    those, the ones with the latest stamp and cursor stay, and the last of each
    stream, as only that can be repeated.
    """
    start = max((i for i, c in enumerate(commits) if c["action"] in ("adopt", "replace")), default=0)
    older = commits[:start]
    kept = {m.group(1): c for c in older if (m := STREAM_LOAD.fullmatch(c["load_id"] or ""))}
    kept["stamp"] = max((c for c in older if c["stamp"] is not None and c["rows"]), key=lambda c: instant(c["stamp"]), default=None)
    kept["cursor"] = max((c for c in older if c["cursor"] is not None), key=lambda c: instant(c["cursor"]), default=None)
    versions = {c["version"] for c in kept.values() if c is not None}
    return [c for c in older if c["version"] in versions] + commits[start:]
