"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf.  The leaves of a group form a tree, in which runs of nodes
have one parent, and the groups' roots form another one above them.  With the
nodes beside its way to the root, a row can later be checked by itself.

The trees are built by time-forward processing.  Nodes are taken in an order in
which children come before their parents; a priority queue, ordered by node,
hands each digest on to the parent.  A second sweep in the opposite order hands
the nodes beside each way down to the leaves.  Every task sweeps over a few
levels of one part of a tree and needs no more memory than its longest way;
between tasks, a sorted table takes the queue's place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourglass.llm.storage import written

#: Nodes with one parent: two to the power of this.
RUN_BITS = 4
#: Levels of a tree that one task builds.
LEVELS = 3
PART_BITS = RUN_BITS * LEVELS

_TEXTS = pa.list_(pa.string())
#: Nodes with one parent.  ``end`` is where their leaves end, counted in nodes
#: that the sweep began with; ``top`` is the parent's digest if it hands it on.
RUN = pa.schema(
    {"tree": pa.int64(), "part": pa.int64(), "end": pa.int64(), "level": pa.int64(), "top": pa.string()}
    | {"children": _TEXTS, "ids": pa.list_(pa.int64()), "received": _TEXTS}
)
#: A node with its tree's root, and the digests left and right of its way up, level by level.
WAY = pa.schema(dict.fromkeys(["tree", "id", "part"], pa.int64()) | {"digest": pa.string(), "root": pa.string(), "left": _TEXTS, "right": _TEXTS})
PROOF = pa.schema({"id": pa.int64()} | dict.fromkeys(["leaf", "subroot", "proof_sha256", "folded_root"], pa.string()))


def digest_of(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def record_digest(*columns: Column) -> Column:
    """A row's digest: of each value's length and text, with ``-`` for NULL."""

    def sealed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(sealed, columns)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with ``number``, their place in this order, from 0."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    placed = written(placed)
    task = F.shiftright("number", 33)
    before, starts = 0, []
    for index, n in sorted(placed.groupBy(task.alias("task")).count().collect()):  # one row for each task
        starts.append((index, before - (index << 33)))
        before += n
    shifts = rows.sparkSession.createDataFrame(starts, "task long, shift long")
    return placed.join(F.broadcast(shifts), task == F.col("task")).withColumn("number", F.col("number") + F.col("shift")).drop("task", "shift")


def _levels(nodes: int) -> int:
    """Levels above so many nodes, as far as one sweep goes."""
    return min(LEVELS, -(-(nodes - 1).bit_length() // RUN_BITS))


def _climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs above nodes that come in order: tree, at, nodes, digest, id, received."""
    queue: list[tuple] = []
    tree = levels = 0
    runs: list[tuple] = []

    def deliver(before: float) -> None:
        """Make every parent whose children have all been seen."""
        while queue and queue[0][0] <= before:
            end, level = queue[0][:2]
            members = []
            while queue and queue[0][:2] == (end, level):
                members.append(heappop(queue)[2:])
            places, digests, ids, received = zip(*members, strict=True)
            digest = digest_of(*digests)
            top = digest if level == levels else None
            runs.append((tree, end - 1 >> PART_BITS, end, level, top, digests, ids, received))
            if top is None:
                send(level, places[0] >> RUN_BITS, digest)

    def send(level: int, place: int, digest: str, id: int | None = None, received: str | None = None) -> None:
        end = (place >> RUN_BITS) + 1 << RUN_BITS * (level + 1)
        heappush(queue, (end, level + 1, place, digest, id, received))

    for batch in batches:
        for now, at, nodes, digest, id, received in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now != tree or at == 0:
                deliver(float("inf"))
                tree = now
            deliver(at)
            levels = _levels(nodes)
            if levels:
                send(0, at, digest, id, received)
            else:
                runs.append((tree, 0, 1, 0, digest, [digest], [id], [received]))
        yield pa.RecordBatch.from_pylist([dict(zip(RUN.names, r, strict=True)) for r in runs], RUN)
        runs = []
    deliver(float("inf"))
    yield pa.RecordBatch.from_pylist([dict(zip(RUN.names, r, strict=True)) for r in runs], RUN)


def _descend(leaves: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hand the ways down to the nodes that a sweep began with.

    Each part's runs come in reverse, after the way of the part's top.  For
    ``leaves``, the ways are summed up as proofs.
    """
    schema = PROOF if leaves else WAY

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue: list[tuple] = []
        root = top = None
        for batch in (b.slice(at, 64) for b in batches for at in range(0, len(b), 64)):
            found = []
            for row in batch.to_pylist():
                level = row["level"]
                if row["left"] is not None:
                    queue, root, top = [], row["root"], (row["left"], row["right"])
                    continue
                # The top's way is the first; after it the queue has the next run's.
                left, right = top if row["top"] else heappop(queue)[2:]
                children, last = row["children"], row["end"] >> RUN_BITS * max(0, level - 1)
                first = (last - 1 >> RUN_BITS) << RUN_BITS if level else 0
                above = "".join(x + y for x, y in zip(left, right, strict=True))
                for i, child in enumerate(children):
                    beside = ("".join(children[:i]), "".join(children[i + 1 :]))
                    lefts, rights = ([beside[0], *left], [beside[1], *right]) if level else (left, right)
                    if level > 1:
                        heappush(queue, (-(first + i + 1 << RUN_BITS * (level - 1)), 1 - level, lefts, rights))
                    elif leaves:
                        folded = row["received"][i] or child
                        for x, y in zip(lefts, rights, strict=True):
                            folded = digest_of(x, folded, y)
                        found.append((row["ids"][i], child, root, digest_of(*beside, above), folded))
                    else:
                        found.append((row["tree"], row["ids"][i], first + i, child, root, lefts, rights))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in found], schema)

    return run


def build(nodes: DataFrame) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Trees above nodes: each sweep's runs with the roots it reached, and all roots.

    ``nodes`` has ``tree``, ``at`` (place in the tree), ``nodes`` (their number
    there), ``digest``, ``id`` and ``received``; roots have ``tree`` and ``digest``.
    """
    sweeps: list[tuple[DataFrame, DataFrame]] = []
    nothing = {"id": F.lit(None).cast("long"), "received": F.lit(None).cast("string")}
    while True:
        dealt = nodes.select("tree", "at", "nodes", "digest", "id", "received").repartition("tree", F.shiftright("at", PART_BITS))
        runs = written(dealt.sortWithinPartitions("tree", "at").mapInArrow(_climb, from_arrow_schema(RUN)))
        tops = runs.where("top is not null").select("tree", F.col("part").alias("at"), F.col("top").alias("digest"))
        sizes = tops.groupBy("tree").agg(F.count("*").alias("nodes"))
        sweeps.append((runs, tops.join(sizes.where("nodes = 1"), "tree").select("tree", "digest")))
        nodes = tops.join(sizes.where("nodes > 1"), "tree").withColumns(nothing)
        if nodes.isEmpty():
            return sweeps, reduce(DataFrame.union, (roots for _, roots in sweeps))


def ways_down(sweeps: list[tuple[DataFrame, DataFrame]], ways: DataFrame, leaves: bool) -> DataFrame:
    """The ways from all nodes of the trees up, or for ``leaves`` their proofs.

    ``ways`` has each tree's root and its way further up: ``tree``, ``root``,
    ``left`` and ``right``.
    """
    further = None
    for index, (runs, roots) in reversed(list(enumerate(sweeps))):
        known = ways.join(roots, "tree", "left_semi").withColumn("part", F.lit(0).cast("long"))
        known = known if further is None else known.unionByName(further.select(*known.columns))
        # A part's way comes before its runs.
        dealt = runs.unionByName(known.withColumn("end", F.lit((1 << 63) - 1)), allowMissingColumns=True).repartition("tree", "part")
        dealt = dealt.sortWithinPartitions("tree", "part", F.desc("end"), F.desc("level"))
        last = leaves and index == 0
        further = dealt.mapInArrow(_descend(last), from_arrow_schema(PROOF if last else WAY))
    return further


def prove(records: DataFrame) -> DataFrame:
    """Seal records in a manifest, and check each received one against it.

    ``records`` has ``group``, ``id``, ``leaf`` (the record's digest) and
    ``received`` (the digest of what is to be checked).  Leaves are in order of
    id within their group, and groups in order of their names, missing ones
    first; equal ids are in order of their digests, and repeated records are
    leaves of their own.

    Returns for each record ``id``, ``leaf``, its group's ``subroot``, the
    ``root``, a digest of the proof, the ``folded_root`` that the received
    record leads to with this proof, and whether it is the root.
    """
    placed = numbered(records, "group", "id", "leaf")
    trees = placed.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("nodes"))
    trees = numbered(trees, "first").select(F.col("group").alias("name"), "first", "nodes", F.col("number").alias("tree"))
    received = F.when(F.col("received") != F.col("leaf"), F.col("received")).alias("received")
    nodes = placed.join(trees, F.col("group").eqNullSafe(F.col("name")))
    nodes = nodes.select("tree", (F.col("number") - F.col("first")).alias("at"), "nodes", F.col("leaf").alias("digest"), "id", received)
    sweeps, subroots = build(nodes)

    one, none = F.lit(0).cast("long").alias("tree"), F.lit(None).cast("string").alias("received")
    above = subroots.select(one, F.col("tree").alias("at"), F.lit(trees.count()).alias("nodes"), "digest", F.col("tree").alias("id"), none)
    upper, roots = build(above)
    start = F.array().cast("array<string>")
    ways = ways_down(upper, roots.select("tree", F.col("digest").alias("root"), start.alias("left"), start.alias("right")), leaves=False)
    proofs = ways_down(sweeps, ways.select(F.col("id").alias("tree"), F.col("digest").alias("root"), "left", "right"), leaves=True)
    root = F.lit((roots.first() or {"digest": None})["digest"]).cast("string")
    return proofs.select("id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def prove_documents(documents: DataFrame, received: Column) -> DataFrame:
    """``prove`` for documents by source, of which the texts in ``received`` are checked.

    ``documents`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``; other columns are not sealed.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, seen = record_digest(*columns, F.col("text")), record_digest(*columns, received)
    records = documents.select(F.col("source").alias("group"), F.col("doc_id").cast("long").alias("id"), leaf.alias("leaf"), seen.alias("received"))
    return prove(records).withColumnRenamed("id", "doc_id")
