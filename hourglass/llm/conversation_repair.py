"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by user and assistant
turns that alternate, with an answer to every question.  Rows can be kept,
given another role or deleted, and empty turns inserted.  The cheapest edits
are a shortest path.  Every path has one integer as its weight: its high digits
are the cost, and its low ones the letters of the edits in order, in places of
fixed width that are filled up with zeros at the end.  The smallest integer is
thus the cheapest repair, and the first by alphabet of several.

Conversations of any length are cut into blocks of rows.  What a block costs
between any two states of the structure is worked out in parallel; only these
summaries meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourglass.llm.storage import written

#: Rows of a conversation that are repaired together, at most.
BLOCK_ROWS = 512

#: Edits in alphabetical order; the digit of each is its place here, and 0 fills up.
EDITS = " DIKR"
DELETE, INSERT, KEEP, RENAME = 1, 2, 3, 4
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
TRUNCATED_COST = 1

#: What may follow in a conversation: nothing so far, after a system turn,
#: after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
#: Edits that end a conversation soundly in each state.
ENDINGS = {START: (), SYSTEM: (INSERT, INSERT), USER: (INSERT,), ASSISTANT: ()}

SPACE = " \t\n\v\f\r"
#: Faults of a row, as one letter in the summary of a block.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"


class Weights:
    """Integers for sequences of up to ``places`` edits: cost first, then letters."""

    def __init__(self, places: int):
        self.bits = 3 * places

    def of(self, cost: int, edits: Iterable[int] = ()) -> int:
        letters = "".join(map(str, edits))
        return (cost << self.bits) + (int(letters.ljust(self.bits // 3, "0"), 8) if self.bits else 0)

    def before(self, edit: int, cost: int, rest: int) -> int:
        """The weight of an edit followed by ``rest``, whose letters move on by one place."""
        total, letters = rest >> self.bits, rest & ((1 << self.bits) - 1)
        return (total + cost << self.bits) + (edit << self.bits - 3) + (letters >> 3)

    def read(self, weight: int) -> tuple[int, str]:
        """Cost and edits, as digits."""
        letters = f"{weight & ((1 << self.bits) - 1):0{self.bits // 3}o}" if self.bits else ""
        return weight >> self.bits, letters.rstrip("0")


def _least(*weights: int | None) -> int | None:
    return min((w for w in weights if w is not None), default=None)


@lru_cache(maxsize=20_000)
def block_repairs(rows: str) -> list[tuple[int, int, int, str]]:
    """The best edits of a block between states: (from, to, cost, edits).

    ``rows`` holds two letters for each row: the initial of its role and its
    fault.  Turns are inserted before rows only, at most two at a time, as more
    never pay.
    """
    pairs = [(rows[i], rows[i + 1]) for i in range(0, len(rows), 2)]
    weights, found = Weights(3 * len(pairs)), []
    for end in range(4):
        best: list[int | None] = [weights.of(0) if state == end else None for state in range(4)]
        for role, fault in reversed(pairs):
            late = TRUNCATED_COST * (fault == TRUNCATED)

            def step(state: int, edit: int, turn: str, cost: int, after: list) -> int | None:
                to = NEXT.get((state, turn))
                return None if to is None or after[to] is None else weights.before(edit, cost, after[to])

            rowless = []
            for state in range(4):
                ways = [None if best[state] is None else weights.before(DELETE, COSTS[DELETE], best[state])]
                if fault not in (BLANK, DUPLICATE):
                    ways.append(step(state, KEEP, role, late, best))
                    ways += [step(state, RENAME, turn, COSTS[RENAME] + late, best) for turn in ROLES]
                rowless.append(_least(*ways))
            best = rowless
            for _ in range(2):
                best = [_least(rowless[s], *(step(s, INSERT, turn, COSTS[INSERT], best) for turn in ROLES)) for s in range(4)]
        found += [(start, end, *weights.read(w)) for start, w in enumerate(best) if w is not None]
    return found


def joined_repairs(blocks: list[list[tuple[int, int, int, str]]]) -> tuple[int, str, list[tuple[int, str]]]:
    """The whole conversation's cost and edits, and each block's first state and edits."""
    rest = {state: (sum(COSTS[e] for e in edits), "".join(map(str, edits)), None) for state, edits in ENDINGS.items()}
    for block in reversed(blocks):
        weights = Weights(max(len(edits) + len(rest[end][1]) for _, end, _, edits in block))
        best: dict[int, tuple[int, tuple]] = {}
        for start, end, cost, edits in block:
            total, letters = cost + rest[end][0], edits + rest[end][1]
            weight = weights.of(total, letters)
            if start not in best or weight < best[start][0]:
                best[start] = weight, (total, letters, (start, edits, rest[end][2]))
        rest = {start: way for start, (_, way) in best.items()}
    cost, letters, chain = rest[START]
    parts = []
    while chain:
        start, edits, chain = chain
        parts.append((start, edits))
    # What is inserted at the very end belongs to the last block.
    parts[-1] = parts[-1][0], letters[sum(len(edits) for _, edits in parts[:-1]) :]
    return cost, letters, parts


def turns_left(rows: str, state: int, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """What edits leave of a block: each turn's row, None if inserted, and its new role, if any."""
    row = 0
    for edit in map(int, edits):
        if edit != DELETE:
            turn = rows[2 * row] if edit == KEEP else "a" if state == USER else "u"
            state = NEXT[state, turn]
            yield None if edit == INSERT else row, None if edit == KEEP else ROLES[turn]
        row += edit != INSERT


def _illegal(initials: str) -> int:
    """Neighbouring roles that may not follow each other."""
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:], strict=False))


def _fields(long: str = "", text: str = "", **others: pa.DataType) -> list[pa.Field]:
    return [pa.field(n, pa.int64()) for n in long.split()] + [pa.field(n, pa.string()) for n in text.split()] + [pa.field(*x) for x in others.items()]


REPAIRS = pa.list_(pa.struct(_fields("start end cost", "edits")))
BLOCK = pa.schema(_fields("conv_id block first lo hi turns", "rows", repairs=REPAIRS))
PARTS = pa.list_(pa.struct(_fields("block first start", "rows edits")))
REPORT = pa.schema(_fields("conv_id gaps blank duplicate truncated illegal cost", "audit", parts=PARTS))
TURN = pa.schema(_fields("conv_id block at place", "new_role"))
DIGEST = pa.schema(_fields("conv_id", "repaired_sha256"))


def _batch(schema: pa.Schema, rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)


def _with_repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = ("start", "end", "cost", "edits")
        repairs = ([dict(zip(names, x, strict=True)) for x in block_repairs(rows)] for rows in batch.column("rows").to_pylist())
        yield _batch(BLOCK, ((*row.values(), found) for row, found in zip(batch.to_pylist(), repairs, strict=True)))


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its blocks in order."""
    for batch in batches:
        found = []
        for conversation, blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            cost, letters, parts = joined_repairs([[tuple(x.values()) for x in b["repairs"]] for b in blocks])
            rows = "".join(b["rows"] for b in blocks)
            numbered = [b for b in blocks if b["turns"]]
            turns = sum(b["turns"] for b in numbered) - sum(a["hi"] == b["lo"] for a, b in zip(numbered, numbered[1:], strict=False))
            gaps = numbered[-1]["hi"] - numbered[0]["lo"] + 1 - turns if numbered else 0
            counts = [rows[1::2].count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            audit = "".join(EDITS[int(x)] for x in letters)
            parts = [{"block": b["block"], "first": b["first"], "rows": b["rows"], "start": s, "edits": e} for b, (s, e) in zip(blocks, parts, strict=True)]
            found.append((conversation, gaps, *counts, _illegal(rows[::2]), cost, audit, parts))
        yield _batch(REPORT, found)


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that a block's edits leave; inserted ones have places below zero."""
    for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
        found = []
        for row in batch.to_pylist():
            left = enumerate(turns_left(row["rows"], row["start"], row["edits"]))
            own = -1 - 4 * BLOCK_ROWS * row["block"]
            found += [(row["conv_id"], row["block"], at, own - at if n is None else row["first"] + n, role) for at, (n, role) in left]
        yield _batch(TURN, found)


def _in_places(conversations: DataFrame) -> DataFrame:
    """The rows with ``place``, which follows their order, and a digest of role and text.

    Rows are dealt by ranges, so that a conversation of any length is spread.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    return written(rows.select("*", F.monotonically_increasing_id().alias("place"), digest.alias("digest")))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and its turns after the cheapest repair.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Rows are taken by turn (missing ones first), then by
    role and text.  A row's first fault counts: blank; duplicate, if its role
    and text came before; truncated, if it does not end in ``.``, ``!`` or
    ``?``.  A missing role or text counts as one space.

    The report has ``gaps`` in the numbering, the faults, ``illegal``
    neighbours by role, the ``cost`` and ``audit``, a letter for each edit:
    keep, rename, delete or insert.  Turns come as ``conv_id``, ``block`` and
    ``at``, which give their order, ``role`` and ``text``.  Conversations
    without rows don't appear.
    """
    rows = _in_places(conversations)
    end = F.rtrim("text", F.lit(SPACE))
    fault = F.when(end == "", BLANK).when(~F.right(end, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    judged = rows.select("conv_id", "turn", "role", "place", "digest", fault.alias("fault"))
    first = judged.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("first").isNull() & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    initial = F.substring("role", 1, 1)
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault)
    blocks = judged.join(first, "place", "left").groupBy("conv_id", F.floor(F.col("place") / BLOCK_ROWS).alias("block")).agg(
        F.min("place").alias("first"),
        F.min("turn").alias("lo"),
        F.max("turn").alias("hi"),
        F.count_distinct("turn").alias("turns"),
        F.array_join(F.array_sort(F.collect_list(F.struct("place", letters.alias("letters"))))["letters"], "").alias("rows"),
    )
    blocks = blocks.mapInArrow(_with_repairs, from_arrow_schema(BLOCK))
    together = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*blocks.columns[1:]))).alias("blocks"))
    reports = written(together.mapInArrow(_reports, from_arrow_schema(REPORT)))
    left = reports.select("conv_id", F.inline("parts")).mapInArrow(_turns, from_arrow_schema(TURN))
    left = left.join(rows.select("place", "role", "text"), "place", "left")
    role, text = F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    return reports.drop("parts"), left.select("conv_id", "block", "at", role, text)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each run of lines with the same id."""
    current, digest = None, None
    for batch in (b.slice(at, 256) for b in batches for at in range(0, len(b), 256)):
        found = []
        for conversation, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest is not None and conversation == current:
                digest.update(b"\n" + line.encode())
                continue
            if digest is not None:
                found.append((current, digest.hexdigest()))
            current, digest = conversation, sha256(line.encode())
        yield _batch(DIGEST, found)
    if digest is not None:
        yield _batch(DIGEST, [(current, digest.hexdigest())])


def repair_digests(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The report for each conversation in ``ids``, with a digest of its repaired lines.

    ``ids`` has the column ``conv_id``; those without rows get zeros, no edits
    and the digest of nothing.
    """
    report, turns = repair_conversations(conversations)
    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "block", "at")
    digests = lines.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(_digests, from_arrow_schema(DIGEST))
    known = ids.select(F.col("conv_id").cast("long").alias("id")).distinct()
    found = known.join(report, F.col("id").eqNullSafe(report["conv_id"]), "left").drop("conv_id")
    found = found.join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256")
    return found.select(F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
