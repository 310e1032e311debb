"""Columns over lists of text spans: arrays of (kind, start, end, ...)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span_list(spans: Column) -> Column:
    """Spans as text, such as ``email:3:20,ip:31:40``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of these kinds, in the same order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of this kind."""
    return F.size(of_kinds(spans, kind)).cast("long")
