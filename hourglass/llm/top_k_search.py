"""Exact search for the vectors with the largest inner products.

A Voronoi join: vectors and queries are grouped by their nearest pivot.  A
summary of each group (how far its members lie from the pivot) bounds the
score that any member can reach with a query, so only groups that can hold a
result meet a query.  Queries are dealt by their pivots too, and a group is sent
only to blocks of queries that can find a result in it.  There they are compared
as matrices, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.storage import stored

#: Vectors that stand for the groups; a bounded sample, taken by hash.
PIVOTS = 64
#: Rows of a block; one task holds one block of vectors and one of queries.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024
#: Pairs of a group and a block of queries that are sent to every executor; more
#: are joined as Spark sees fit.
MAX_BROADCAST_ROWS = 1 << 20


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _nearest(pivots: np.ndarray) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds each vector's group and its distance from the group's pivot."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch.iloc[at : at + 4096] for at in range(0, len(batch), 4096)):
                x = _matrix(part["vector"])
                square = np.maximum((x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T, 0)
                cell = square.argmin(axis=1)
                away = np.linalg.norm(x - pivots[cell], axis=1)
                yield part.assign(cell=cell, away=away)

    return run


def _reachable(pivots: np.ndarray, summary: dict[int, np.ndarray], k: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds the groups that can hold one of a query's k best.

    A member x of the group with pivot p scores q.p + q.(x - p), which lies
    within |q| times its distance from p around q.p.  ``summary`` has each
    group's k + 1 smallest distances and its largest: the former guarantee k
    scores besides the query's own row, the latter tells what a group can reach.
    """
    cells = np.array(sorted(summary))
    near = np.concatenate([summary[c][:-1] for c in cells])
    near_cell = np.repeat(np.arange(len(cells)), [len(summary[c]) - 1 for c in cells])
    far = np.array([summary[c][-1] for c in cells])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch.iloc[at : at + 1024] for at in range(0, len(batch), 1024)):
                q = _matrix(part["vector"])
                length = np.linalg.norm(q, axis=1)[:, None]
                at_pivot = q @ pivots[cells].T
                sure = at_pivot[:, near_cell] - length * near
                least = np.sort(sure, axis=1)[:, -min(k + 1, sure.shape[1])] if sure.shape[1] > k else np.full(len(q), -np.inf)
                most = at_pivot + length * far
                slack = 1e-9 * (np.abs(most) + np.abs(at_pivot)) + 1e-6
                yield part.assign(cells=[cells[row].tolist() for row in most + slack >= least[:, None]])

    return run


def _best(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The k best of a block of vectors for each query of a block."""

    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("vec_id", kind="stable")
            ids, x, q = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"]), _matrix(queries["vector"])
            if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * x.shape[1] >= 2**53:
                x, q = x.astype(np.int64), q.astype(np.int64)
            for query_id, row in zip(queries["query_id"], (q @ x.T).astype(np.int64), strict=True):
                other = np.flatnonzero(ids != query_id)
                if len(other) > k:  # ties at the end stay in, then the smaller ids win
                    worst = np.partition(row[other], len(other) - k)[len(other) - k]
                    other = other[row[other] >= worst]
                other = other[np.lexsort((ids[other], -row[other]))][:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[other], "score": row[other]}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    return run


def top_k_inner_product(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """For each query, the k other vectors with the largest inner products.

    ``vectors`` needs ``vec_id`` and ``vector``, an array of integers; rows for
    which the SQL condition ``is_query`` holds are the queries.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; of equal scores
    the smaller ``vec_id`` comes first.  A query with fewer than k others gets
    them all.  Rows with a NULL id, a NULL vector or a NULL in it take no part,
    and vectors are compared with those of the same length only.  Repeated rows are
    vectors of their own.
    """
    valid = "vec_id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    vectors = vectors.where(valid).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    lengths = [row[0] for row in vectors.select(F.size("vector")).distinct().collect()]
    found = None
    for length in sorted(lengths):
        part = _search(vectors.where(F.size("vector") == length), is_query, k)
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.col("vec_id").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _query_blocks(queries: dict[int, int]) -> tuple[Column, Column]:
    """For each group, the first block that its queries go to, and how many blocks they fill.

    Small groups share a block.
    """
    first, parts, before = [], [], 0
    for cell, n in sorted(queries.items()):
        at, last = before // QUERY_BLOCK, max(before, before + n - 1) // QUERY_BLOCK
        first += [F.lit(cell), F.lit(at)]
        parts += [F.lit(cell), F.lit(last - at + 1)]
        before += n
    return F.create_map(*first), F.create_map(*parts)


def _search(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    pivots = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toPandas()
    pivots = _matrix(pivots["vector"])
    grouped = vectors.mapInPandas(_nearest(pivots), "vec_id long, vector array<long>, cell int, away double")

    # Of each group: its size, its k + 1 smallest distances and its largest.
    order = Window.partitionBy("cell").orderBy("away")
    nearest = grouped.select("cell", "away").withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    nearest = nearest.groupBy("cell").agg(F.sort_array(F.collect_list("away")).alias("near"))
    queries_in = F.count_if(F.expr(is_query)).alias("queries")
    sizes = grouped.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("far"), queries_in)
    rows = sizes.join(nearest, "cell").collect()
    summary = {r["cell"]: np.array([*r["near"], r["far"]]) for r in rows}
    blocks = F.create_map(*(F.lit(x) for r in rows for x in (r["cell"], -(-r["n"] // VECTOR_BLOCK))))

    block = F.pmod(F.xxhash64("vec_id"), blocks[F.col("cell")]).cast("int")
    placed = grouped.select("vec_id", "vector", "cell", block.alias("block"))
    first, parts = _query_blocks({r["cell"]: r["queries"] for r in rows})
    part = first[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), parts[F.col("cell")])
    queries = grouped.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", part.cast("int").alias("part"))
    queries = stored(queries.mapInPandas(_reachable(pivots, summary, k), "query_id long, vector array<long>, part int, cells array<int>"))
    queries = queries.select("query_id", "vector", "part", F.explode("cells").alias("cell"))
    wanted = queries.select("cell", F.col("part").alias("wanted_by")).distinct()
    n_blocks = 1 + sum(r["queries"] for r in rows) // QUERY_BLOCK
    placed = placed.join(F.broadcast(wanted) if n_blocks * len(rows) <= MAX_BROADCAST_ROWS else wanted, "cell")
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("cell")].cast("int") - 1)))
    together = placed.groupBy("cell", "block", "wanted_by").cogroup(queries.groupBy("cell", "block", "part"))
    return together.applyInPandas(_best(k), "query_id long, vec_id long, score long")
