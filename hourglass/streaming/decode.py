"""Messages to typed events, and the reason a message is unusable.

Both are stateless column expressions, so they apply to a streaming
DataFrame and to a batch of stored messages alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.json_codec import decode_event, payload_problem_of_kinds, payload_text, with_payload_kinds
from hourglass.functions.time import parse_stream_time

MESSAGE_ID = ["msg_topic", "msg_partition", "msg_offset"]
DECODED = ["created_at", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]


def decode_messages(
    messages: DataFrame,
    value: str = "msg_value",
    keep: list[str] | None = None,
    parse_time: Callable[[Column], Column] = parse_stream_time,
) -> DataFrame:
    """One typed event per message, copies included; bad payloads give NULL fields.

    ``ts`` is ``created_at`` read as 'yyyy-MM-dd HH:mm:ss' in UTC, NULL for
    any other form; parsing never raises, so a bad message cannot stop a stream.
    ``parse_time`` reads a feed that writes its times in another form.
    """
    keep = MESSAGE_ID + ["msg_ts"] if keep is None else keep
    data = decode_event(payload_text(value)).alias("data")
    decoded = messages.select(*keep, data)
    return decoded.select(
        *keep,
        *[F.col(f"data.{c}").alias(c) for c in DECODED],
        parse_time(F.col("data.created_at")).alias("ts"),
    )


def with_problem(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Messages with ``reason`` (NULL for a good message) and the payload as ``raw`` text."""
    with_raw = messages.withColumn("raw", payload_text(value))
    kinds = with_payload_kinds(with_raw, "raw")
    judged = kinds.withColumn("reason", payload_problem_of_kinds("raw"))
    return judged.drop(*[c for c in judged.columns if c.startswith("_")])
