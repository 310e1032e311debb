"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.storage import stored

LINK = "a long, b long"


class Forest:
    """Union-find whose roots are the smallest members."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        """The smallest known member of x's group."""
        top = x
        while (up := self.parent.get(top, top)) != top:
            top = up
        while (up := self.parent.get(x, x)) != top:
            self.parent[x] = top
            x = up
        return top

    def join(self, x: int, y: int) -> bool:
        """Unite two groups; False if they were one already."""
        x, y = sorted((self.root(x), self.root(y)))
        self.parent.setdefault(x, x)
        self.parent[y] = x
        return x != y


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's links as links from a member to its group's smallest."""
    for batch in batches:
        forest = Forest()
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            forest.join(a, b)
        links = [(x, forest.root(x)) for x in forest.parent]
        links = [(x, top) for x, top in links if x != top]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: node, component.

    ``links`` holds node ids in its first two columns, in any order; repeated
    links, links of a node to itself and NULLs are allowed.  Nodes without a
    link to another one don't appear.  Each pass shortens links within its
    batches by union-find, then hangs every node's larger neighbours, and then
    its smaller ones, under the smallest; the longest chain about halves.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    links = links.select(a.alias("a"), b.alias("b")).where("a <> b")
    links = stored(links.mapInArrow(_stars, LINK).distinct())
    seen = None
    while True:
        # Every link runs from the larger node to the smaller one.
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
