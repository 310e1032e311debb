"""Blocked Bloom filters as small tables.

A filter tells most values that are not in a set apart from those that may be.
Its size is bounded, so every executor can have a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block has four words of 64 bits, and a value one bit in each.
WORDS = 4
#: Values for each block, until there are as many blocks as allowed.
PER_BLOCK, MAX_BLOCKS = 16, 1 << 18


def _bits(value: Column) -> list[Column]:
    """The value's bit in each word of its block."""
    drawn = F.xxhash64(value, F.lit(1))
    places = [F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def with_possible(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Adds ``possible``: false only if the column's value is not in ``members``.

    ``members`` holds the values in a column of the same name; it is read
    twice.  NULL is in no set.
    """
    blocks = min(MAX_BLOCKS, max(1, -(-members.count() // PER_BLOCK)))
    block = F.pmod(F.xxhash64(column), F.lit(blocks)).alias("_block")
    bits = [bit.alias(f"_word{i}") for i, bit in enumerate(_bits(F.col(column)))]
    filled = members.select(block, *bits).groupBy("_block").agg(*(F.bit_or(f"_word{i}").alias(f"_word{i}") for i in range(WORDS)))
    probed = rows.withColumn("_block", block).join(F.broadcast(filled), "_block", "left")
    possible = F.col(column).isNotNull()
    for i, bit in enumerate(_bits(F.col(column))):
        possible = possible & (F.col(f"_word{i}").bitwiseAND(bit) != 0)
    return probed.select(*(F.col(f"`{c}`") for c in rows.columns), F.coalesce(possible, F.lit(False)).alias("possible"))
