"""Recovery of quarantined messages whose only fault is a known other notation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.json_codec import ID_FIELDS, decode_event, with_payload_kinds
from hourglass.functions.time import STREAM_TIME_PATTERN, parse_stream_time
from hourglass.operators import rollup
from hourglass.sources.fact_table import FactTable
from hourglass.sources.tables import read_partitions
from hourglass.streaming.decode import MESSAGE_ID

EVENT = "ts timestamp, job_id long, custom_track string, bid double, campaign_id int, group_id int, publisher_id long"
RECOVERED = f"msg_topic string, msg_partition int, msg_offset long, {EVENT}"

ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
WHOLE_NUMBER = r"^-?[0-9]+\z"
#: Milliseconds of the years 1 to 9999.
FIRST_MILLISECOND, LAST_MILLISECOND = -62_135_596_800_000, 253_402_300_799_999

NUMBER_TYPES = {"job_id": "long", "campaign_id": "int", "group_id": "int", "publisher_id": "long", "bid": "double"}


def _in_payload(field: str, kind: str) -> Column:
    return F.try_variant_get("_payload", f"$.{field}", kind)


def _repaired_number(field: str) -> tuple[Column, Column]:
    """A number field's value, and whether it has no fault (left)."""
    kind, text = F.col(f"_kind_{field}"), _in_payload(field, "string")
    from_text = F.when(text.rlike(WHOLE_NUMBER), text.try_cast(NUMBER_TYPES[field]))
    number = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    if field == "bid":
        number = number | kind.isin("FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
        from_text = F.when(F.abs(from_text) < float("inf"), from_text)
    is_text = F.coalesce(kind == "STRING", F.lit(False))
    fine = kind.isNull() | (kind == "VOID") | number | (is_text & from_text.isNotNull())
    return F.when(is_text, from_text).otherwise(F.col(f"_event.{field}")), fine


def _repaired_time() -> tuple[Column, Column]:
    """The event time, and whether it has no fault (left)."""
    kind, text, number = F.col("_kind_created_at"), F.col("_time_text"), _in_payload("created_at", "long")
    is_text, usual = kind == "STRING", text.rlike(STREAM_TIME_PATTERN)
    iso = F.when(text.rlike(ISO_TIME), F.try_to_timestamp(text))
    millis = F.when(number.between(FIRST_MILLISECOND, LAST_MILLISECOND), F.timestamp_millis(number))
    other = F.when(is_text, iso).when(kind == "BIGINT", millis)
    return F.when(is_text & usual, parse_stream_time(text)).otherwise(other), (is_text & usual) | other.isNotNull()


def repaired_messages(bad: DataFrame) -> DataFrame:
    """The quarantined messages (ids and ``raw`` text) that repairs leave without a fault, as events.

    Times may be ISO text in UTC or milliseconds since 1970, and numbers may be
    text of digits.  Anything else that is wrong with a message keeps it out.
    """
    judged = with_payload_kinds(bad.select(*MESSAGE_ID, "raw"), "raw").withColumn("_event", decode_event(F.col("raw")))
    label = F.col("_kind_custom_track")
    ts, fine = _repaired_time()
    fine = fine & F.col("_kind").startswith("OBJECT<") & (label.isNull() | label.isin("VOID", "STRING"))
    values = {"ts": ts, "custom_track": F.col("_event.custom_track")}
    for field in (*ID_FIELDS, "bid"):
        values[field], number_fine = _repaired_number(field)
        fine = fine & number_fine
    names = [column.split()[0] for column in EVENT.split(", ")]
    return judged.where(fine).select(*MESSAGE_ID, *[values[name].alias(name) for name in names])


class Recovery:
    """Recovered messages, kept under ``path`` by run, and their way into the fact table.

    A run is complete once its load is committed.  One that was interrupted
    before is done again under the same number, so each message is loaded once.
    """

    def __init__(self, spark: SparkSession, path: str, table: FactTable):
        self.spark, self.path, self.table = spark, path.rstrip("/"), table

    def _next_run(self) -> int:
        loads = [c["load_id"] for c in self.table.commits() if (c["load_id"] or "").startswith("recovery-")]
        return max((int(load.removeprefix("recovery-")) for load in loads), default=-1) + 1

    def recovered(self) -> DataFrame:
        """Every message recovered so far, as a typed event."""
        found = read_partitions(self.spark, self.path, "run", ["*"], f"{RECOVERED}, run int")
        return found.where(F.col("run") < self._next_run()).drop("run")

    def still_bad(self, quarantine: DataFrame) -> DataFrame:
        """The quarantined messages that were not recovered, with their reasons."""
        return quarantine.join(self.recovered().select(*MESSAGE_ID), MESSAGE_ID, "left_anti")

    def run(self, quarantine: DataFrame) -> int:
        """Load the messages that can be recovered and have not been; returns the number of fact rows."""
        run = self._next_run()
        folder = f"{self.path}/run={run}"
        repaired_messages(self.still_bad(quarantine)).write.mode("overwrite").parquet(folder)
        events = self.spark.read.schema(RECOVERED).parquet(folder).withColumnRenamed("ts", "created_at")
        if events.isEmpty():
            return 0
        return self.table.append(rollup.microbatch_fact(events.select(*rollup.EVENT_COLUMNS)), f"recovery-{run:012d}")
