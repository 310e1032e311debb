"""Version-1 time-UUID keys: read the time they carry, or build one from a time.

A version-1 UUID stores a 60-bit count of 100 ns ticks since the Gregorian
calendar reform (1582-10-15 00:00:00 UTC) in three groups: the low 32 bits
first, then the middle 16, then the high 12 after the version digit.  Text
order of such keys is therefore not time order; both directions here are plain
column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100 ns ticks between 1582-10-15 and 1970-01-01.
GREGORIAN_TO_UNIX_TICKS = 122192928000000000
# Five hex groups of 8-4-4-4-12 digits, version digit 1, nothing around them.
TIMEUUID_PATTERN = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timeuuid(key: str | Column = "create_time") -> Column:
    """True for valid version-1 UUID text (either case), False otherwise."""
    return F.coalesce(_col(key).rlike(TIMEUUID_PATTERN), F.lit(False))


def timeuuid_ticks(key: str | Column = "create_time") -> Column:
    """The 60-bit tick count of a valid key; NULL for any other text."""
    k = _col(key)
    hex_time = F.concat(F.substring(k, 16, 3), F.substring(k, 10, 4), F.substring(k, 1, 8))
    return F.when(is_timeuuid(k), F.conv(hex_time, 16, 10).cast("bigint"))


def timeuuid_to_timestamp(key: str | Column = "create_time") -> Column:
    """UTC time embedded in a version-1 key, cut to the microsecond; NULL if invalid."""
    since_epoch = timeuuid_ticks(key) - F.lit(GREGORIAN_TO_UNIX_TICKS)
    # Floor division by 10 ticks per microsecond, done in decimals so it stays
    # exact (a double would round tick counts above 2^53).
    micros = F.floor(since_epoch.cast("decimal(20,0)") / F.lit(10))
    return F.timestamp_micros(micros.cast("bigint"))


def timeuuid_from_timestamp(ts: str | Column, seed: str | Column) -> Column:
    """A lower-case version-1 key whose time is ``ts`` to the microsecond.

    The clock sequence and node come from the MD5 of ``seed`` (a distinct row
    key), so the result is repeatable and distinct for distinct seeds.  The
    clock sequence starts with 8, 9, a or b (the RFC 4122 variant).
    """
    ticks = F.unix_micros(_col(ts)) * F.lit(10) + F.lit(GREGORIAN_TO_UNIX_TICKS)
    h = F.lpad(F.lower(F.hex(ticks)), 15, "0")
    digest = F.md5(_col(seed).cast("string"))
    variant = F.lower(F.conv((F.conv(F.substring(digest, 1, 1), 16, 10).cast("int") % 4 + 8).cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 8, 8),
        F.substring(h, 4, 4),
        F.concat(F.lit("1"), F.substring(h, 1, 3)),
        F.concat(variant, F.substring(digest, 2, 3)),
        F.substring(digest, 5, 12),
    )
