"""Near-duplicates among embedding vectors, by a pivot-permutation index.

Every vector is described by the reference points nearest to it, in order.
Vectors are posted to the lists of their first few points; within a list, those
that have enough points in common are candidates, and only links with a
sufficient cosine remain.

Large groups of near copies would make long lists.  Reference points are
therefore kept apart, and each lies amid the sampled vectors around it.  Vectors
within half the allowed angle of the same point are certainly linked, so they are
counted without being compared, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourglass.llm.components import connected_components
from hourglass.llm.storage import written

#: Sampled vectors that become reference points: so many times the root of
#: their number, and at most MAX_POINTS.  All vectors are indexed.
POINTS_PER_ROOT, MAX_POINTS = 4, 1 << 16
#: Nearest points that describe a vector, and that lists it is posted to.
DESCRIBED_BY, POSTED_TO = 12, 5
#: Points that candidates have in common, at least.
IN_COMMON = 3
#: Vectors of a list that are compared with so many others at a time.
BLOCK = 2048


def _matrix(column: pa.Array | pa.ChunkedArray, like: type = np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = sum(map(len, parts))
    values = np.concatenate([p.flatten().to_numpy(zero_copy_only=False) for p in parts if len(p)] or [np.zeros(0)])
    return values.astype(like, copy=False).reshape(rows, -1) if rows else np.zeros((0, 1), like)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_points(sample: np.ndarray, least: float) -> np.ndarray:
    """Points no two of which are linked, each amid the sampled vectors nearest to it."""
    kept = np.zeros((0, sample.shape[1]))
    for at in range(0, len(sample), 512):
        part = sample[at : at + 512]
        part = part[(part @ kept.T).max(axis=1, initial=-1) < least]
        free = np.ones(len(part), dtype=bool)
        near = part @ part.T >= least
        for i in range(len(part)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        kept = np.concatenate([kept, part[free]])
    sums = np.zeros_like(kept)
    for at in range(0, len(sample), 512):
        part = sample[at : at + 512]
        cosine = part @ kept.T
        near = cosine.max(axis=1) >= least
        np.add.at(sums, cosine.argmax(axis=1)[near], part[near])
    return _units(sums)


def _describe(shared: Broadcast, least: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each vector's nearest points in order, and the point it surely shares with copies (or -1)."""
    half = math.sqrt((1 + least) / 2) + 1e-9

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = shared.value
        n = min(DESCRIBED_BY, len(points))
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, len(b), 1024)):
            cosine = _units(_matrix(batch.column(1))) @ points.T
            near = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, 1), axis=1, kind="stable"), 1)
            core = np.where(cosine[np.arange(len(near)), near[:, 0]] >= half, near[:, 0], -1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, n, dtype=np.int32)), pa.array(near.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(core.astype(np.int32))], ["vec_id", "vector", "near", "core"])

    return run


def in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many points each row of ``a`` has in common with each of ``b``, point by point."""
    counts = np.zeros((len(a), len(b)), dtype=np.uint8)

    def members(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(rows, axis=None, kind="stable")
        return rows.ravel()[order], order // rows.shape[1]

    (points_a, rows_a), (points_b, rows_b) = members(a), members(b)
    for point in np.intersect1d(points_a, points_b):
        x, y = (rows[slice(*np.searchsorted(points, (point, point + 1)))] for points, rows in ((points_a, rows_a), (points_b, rows_b)))
        counts[np.ix_(x, y)] += 1
    return counts


def _smallest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n rows linked in pairs, the smallest row in the group of each."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _link(least: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Links between two blocks of a list, or within one: id, links, and an id it is linked to."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        point = key[0].as_py()
        second, ids = rows["second"].to_numpy(), rows["vec_id"].to_numpy()
        near, core, vectors = _matrix(rows["near"], np.int32), rows["core"].to_numpy(), _units(_matrix(rows["vector"]))
        a = np.flatnonzero(~second)
        b = np.flatnonzero(second) if second.any() else a
        enough = min(IN_COMMON, near.shape[1])
        links, found = np.zeros(len(ids), dtype=np.int64), []
        for at in range(0, len(a), 512):
            i, j = np.nonzero(in_common(near[a[at : at + 512]], near[b]) >= enough)
            i, j = a[i + at], b[j]
            usable = ((core[i] < 0) | (core[i] != core[j])) & ((i < j) if b is a else True)
            i, j = i[usable], j[usable]
            for part in range(0, len(i), 1 << 15):
                x, y = i[part : part + (1 << 15)], j[part : part + (1 << 15)]
                close = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= least
                x, y = x[close], y[close]
                # A pair that shares several lists counts in the first of them.
                p, q = near[x, :POSTED_TO], near[y, :POSTED_TO]
                shared = np.where((p[:, :, None] == q[:, None, :]).any(axis=2), p, np.iinfo(np.int32).max)
                first = shared.min(axis=1) == point
                found.append((x[first], y[first]))
        if not found:
            found = [(np.zeros(0, np.int64),) * 2]
        x, y = (np.concatenate(side) for side in zip(*found, strict=True))
        np.add.at(links, x, 1)
        np.add.at(links, y, 1)
        to = ids[_smallest(len(ids), x, y)]
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked], "to": to[linked]})

    return run


def _in_blocks(posted: DataFrame) -> DataFrame:
    """Deals each list's vectors to pairs of blocks: adds ``pair``, and whether the row is in its ``second`` block.

    Copies around one point have blocks of their own where there are many.
    These meet all other blocks, but not each other.
    """
    sizes = posted.groupBy("point", "core").agg(F.count("*").alias("n")).withColumn("group", F.when(F.col("n") > BLOCK, F.col("core")).otherwise(-1))
    groups = sizes.groupBy("point", "group").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("salts"))
    salted = posted.join(sizes.join(groups, ["point", "group"]).drop("n"), ["point", "core"])
    salted = salted.withColumn("salt", F.pmod(F.xxhash64("vec_id"), "salts").cast("int"))

    other = groups.select("point", F.col("group").alias("group_b"), F.col("salts").alias("salts_b"))
    pairs = groups.join(other, "point").where("group < group_b or (group = group_b and group = -1)")
    pairs = pairs.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    pairs = pairs.withColumn("salt_b", F.explode(F.sequence(F.lit(0), F.col("salts_b") - 1))).where("group < group_b or salt <= salt_b")
    blocks = [F.struct(F.lit(False).alias("second"), "group", "salt"), F.struct(F.lit(True).alias("second"), F.col("group_b").alias("group"), F.col("salt_b").alias("salt"))]
    both = F.when((F.col("group") == F.col("group_b")) & (F.col("salt") == F.col("salt_b")), F.array(blocks[0])).otherwise(F.array(*blocks))
    pairs = pairs.select("point", F.xxhash64("group", "salt", "group_b", "salt_b").alias("pair"), F.inline(both))
    return salted.join(pairs, ["point", "group", "salt"])


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Groups of vectors that are linked by a cosine of at least ``least``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns for each id ``n_links``, how many others it is linked with,
    ``component_id``, the smallest id that links lead to, and whether it is
    ``kept``, as the first of its component.  Vectors that are missing, zero or
    not of the usual length, or hold anything but finite numbers, are linked
    with nothing.  Rows with the same id count as one vector, the smallest of
    theirs; rows without an id are left out.

    Links are found where vectors have enough nearest points in common, which
    is nearly always so; a cosine in double precision confirms them.
    """
    rows = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector"))
    rows = written(rows)
    usable = rows.where("exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    usual = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    one, alone = F.lit(0).cast("long"), F.col("vec_id")
    if usual is None:
        return rows.select("vec_id", one.alias("n_links"), alone.alias("component_id"), F.lit(True).alias("kept"))
    usable = usable.where(F.size("vector") == usual["length"])
    wanted = min(MAX_POINTS, math.ceil(POINTS_PER_ROOT * math.sqrt(usual["count"])))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("vector").toArrow()
    points = rows.sparkSession.sparkContext.broadcast(reference_points(_units(_matrix(sample["vector"])), least))
    described = usable.mapInArrow(_describe(points, least), StructType([*rows.schema, *StructType.fromDDL("near array<int>, core int")]))
    described = written(described)

    posted = described.select("*", F.explode(F.slice("near", 1, POSTED_TO)).alias("point"))
    found = _in_blocks(posted).groupBy("point", "pair").applyInArrow(_link(least), "vec_id long, links long, to long")
    found = written(found)
    # No more cores than points.
    cores = described.where("core >= 0").groupBy("core").agg(F.min("vec_id").alias("to"), (F.count("*") - 1).alias("links"))
    certain = described.select("vec_id", "core").join(F.broadcast(cores), "core").select("vec_id", "links", "to")
    links = found.union(certain)
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("vec_id", "to"))
    joined = rows.select("vec_id").join(counts, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    joined = joined.select("vec_id", F.coalesce("links", one).alias("n_links"), F.coalesce("component", alone).alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))
