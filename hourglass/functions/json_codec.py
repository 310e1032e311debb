"""JSON payloads of the event stream: encode rows as messages, decode messages.

Encoding and decoding are built-in column functions (``to_json`` /
``from_json`` / variant parsing), so no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hourglass import schemas
from hourglass.functions.time import STREAM_TIME_PATTERN

# Fields of a change-feed message, in the order they are written.
FEED_FIELDS = ("created_at", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id")
_KEEP_NULLS = {"ignoreNullFields": "false"}


def encode_event(time_format: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """JSON text of the seven feed fields; NULLs are written as ``null``."""
    fields = [
        F.date_format("created_at", time_format).alias("created_at")
        if name == "created_at"
        else F.col(name)
        for name in FEED_FIELDS
    ]
    return F.to_json(F.struct(*fields), _KEEP_NULLS)


def encode_row(columns: list[str], time_columns: dict[str, str]) -> Column:
    """JSON text of all ``columns`` by name, formatting time columns as given."""
    fields = [
        F.date_format(c, time_columns[c]).alias(c) if c in time_columns else F.col(c)
        for c in columns
    ]
    return F.to_json(F.struct(*fields), _KEEP_NULLS)


def payload_text(value: str | Column = "msg_value") -> Column:
    """The message payload read as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def decode_event(text: Column) -> Column:
    """Struct of the declared event fields; fields of the wrong kind are NULL.

    NULL for anything but exactly one JSON object: the text is read as the only
    element of a list, so nothing may follow the object.
    """
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    events = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schemas.EVENT_PAYLOAD), strict)
    return F.when(F.size(events) == 1, events[0])


# --- validation of payloads, for routing bad messages aside -----------------

_INTEGER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"


def json_kind(variant: Column, field: str) -> Column:
    """JSON kind of ``field`` in a parsed object: BIGINT, STRING, VOID (null), ...

    NULL when the field is missing.
    """
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


ID_FIELDS = ("job_id", "campaign_id", "group_id", "publisher_id")


def with_payload_kinds(df: DataFrame, text: str = "raw") -> DataFrame:
    """Add the parsed payload's kind and the kind of each declared field.

    The payload is parsed once into a column and each kind is computed once,
    so the checks that read them do not parse the JSON again per condition.
    """
    # As the only element of a list, so that nothing may follow the object.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    parsed = df.withColumn("_listed", listed).withColumn(
        "_payload", F.when(F.variant_get("_listed", "$[1]", "variant").isNull(), F.variant_get("_listed", "$[0]", "variant"))
    ).drop("_listed")
    v = F.col("_payload")
    return parsed.select(
        "*",
        F.schema_of_variant(v).alias("_kind"),
        *[json_kind(v, f).alias(f"_kind_{f}") for f in (*ID_FIELDS, "bid", "custom_track", "created_at")],
        F.variant_get(v, "$.created_at", "string").alias("_time_text"),
    )


def payload_problem_of_kinds(text: str = "raw") -> Column:
    """Why a payload is not a valid event, from ``with_payload_kinds`` columns; NULL if valid.

    Reasons, first that applies: ``empty``, ``not_json`` (not a JSON object),
    ``bad_field`` (an id that is not an integer, a bid that is not a number, a
    label that is not text), ``bad_time`` (time missing or not
    'yyyy-MM-dd HH:mm:ss').
    """

    def ok(field: str, pattern: str) -> Column:
        k = F.col(f"_kind_{field}")
        return k.isNull() | (k == "VOID") | k.rlike(pattern)

    fields_ok = ok("bid", _NUMBER_KINDS) & ok("custom_track", r"^STRING$")
    for f in ID_FIELDS:
        fields_ok = fields_ok & ok(f, _INTEGER_KINDS)
    time_ok = (F.col("_kind_created_at") == "STRING") & F.coalesce(
        F.col("_time_text").rlike(STREAM_TIME_PATTERN), F.lit(False)
    )
    raw = F.col(text)
    return (
        F.when(raw.isNull() | (raw == ""), F.lit("empty"))
        .when(F.col("_payload").isNull() | ~F.coalesce(F.col("_kind").startswith("OBJECT<"), F.lit(False)), F.lit("not_json"))
        .when(~fields_ok, F.lit("bad_field"))
        .when(~time_ok, F.lit("bad_time"))
    )
