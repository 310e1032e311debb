"""Near-duplicate documents by SuperMinHash signatures.

Documents are compared by their sets of word shingles.  Equal sets collapse
first.  SuperMinHash signatures, cut into bands, then bring documents together
that may be similar; within such a group the full sets are compared, and
union-find turns the confirmed links into groups of near-duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.bloom import with_possible
from hourglass.llm.components import Forest, connected_components
from hourglass.llm.hashing import U64, mix, shingle_sets
from hourglass.llm.storage import stored, written

#: A pair at similarity 0.8 shares no band in 4 of 10 million cases.
BANDS, BAND_ROWS = 28, 4
#: Members of a large group that are compared with each other at a time.
BLOCK = 512
SET_BYTES = 8
#: Signatures are made for so many shingles at a time.
SLICE_SHINGLES = 1 << 17


def super_min_hash(sets: list[np.ndarray], length: int) -> np.ndarray:
    """SuperMinHash signatures, a row for each non-empty set.

    Every element deals its ranks over the places of the signature by a random
    permutation of its own: its rank at the j-th place dealt lies between j
    and j + 1, and each place keeps its smallest rank.  A set is done when no
    later rank can win a place, which for large sets is after a few steps.
    """
    ranks = np.full(len(sets) * length, np.iinfo(U64).max, dtype=U64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if sets else np.zeros(0, U64)
    swaps: list[np.ndarray] = []
    for j in range(length):
        drawn = mix(element + U64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = j + ((drawn >> U64(32)) % U64(length - j)).astype(np.int64)
        swaps.append(place)
        for k in range(j - 1, -1, -1):  # what earlier swaps have put there
            place = np.where(place == swaps[k], k, place)
        np.minimum.at(ranks, owner * length + place, U64(j << 32) | (drawn & U64(0xFFFFFFFF)))
        open_sets = ranks.reshape(-1, length).max(axis=1) >= U64((j + 1) << 32)
        if not open_sets.any():
            break
        left = open_sets[owner]
        if not left.all():
            owner, element, swaps = owner[left], element[left], [s[left] for s in swaps]
    return ranks.reshape(-1, length)


def _slices(sets: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """The sets in runs of about SLICE_SHINGLES elements."""
    run, size = [], 0
    for s in sets:
        run.append(s)
        size += len(s)
        if size >= SLICE_SHINGLES:
            yield run
            run, size = [], 0
    yield run


def _signed(words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (doc_id, text) to the set's size, digest and band hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, len(whole), 512)):
            sets = list(shingle_sets(batch.column(1), words))
            full = [s for s in sets if len(s)]
            signed = np.concatenate([super_min_hash(run, BANDS * BAND_ROWS) for run in _slices(full)])
            weights = np.arange(1, BAND_ROWS + 1, dtype=U64) * U64(0xD6E8FEB86659FD93)
            bands = (mix(signed).reshape(-1, BANDS, BAND_ROWS) * weights).sum(axis=2, dtype=U64)
            bands = iter(mix(bands + np.arange(BANDS, dtype=U64)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return run


def _with_sets(words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (doc_id, text, groups) to the shingle set's bytes beside the groups."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = pa.array([s.tobytes() for s in shingle_sets(part.column(1), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), sets, part.column(2)], ["doc_id", "shingles", "groups"])

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = count[column] > 1
    owner, column = owner[kept], (np.cumsum(count > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, (at, at + width))
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[low:high], column[low:high] - at] = 1
        shared += part @ part.T
    return shared


def _confirmed(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links that join a group's similar members, no more than it has members."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, dtype=U64) for x in group["shingles"]]
        size = np.array([len(s) for s in sets], dtype=np.int64)
        shared = shared_counts(sets).astype(np.int64)
        similar = np.triu(100 * shared >= percent * (size[:, None] + size[None, :] - shared), 1)
        ids, forest = group["doc_id"].to_numpy(), Forest()
        links = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(similar), strict=True) if forest.join(int(i), int(j))]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col(blocks))


def _by_document(placed: DataFrame) -> DataFrame:
    return placed.groupBy("doc_id").agg(F.collect_list(F.struct("band", "i", "j")).alias("groups"))


def _links(texts: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar documents that are placed together: by band, ``i`` and ``j``.

    ``placed`` is a written table by document.  Other texts are left out before
    the join may shuffle them.

    The links are stored, as a task that also joined them to components would
    need a second Python process.
    """
    possible = with_possible(texts, "doc_id", placed.select("doc_id")).where("possible")
    sets = possible.join(placed, "doc_id").select("doc_id", "text", "groups").mapInArrow(
        _with_sets(words), "doc_id long, shingles binary, groups array<struct<band:long,i:long,j:long>>"
    )
    placed = sets.select("doc_id", "shingles", F.explode("groups").alias("g")).select("doc_id", "shingles", "g.*")
    return stored(placed.groupBy("band", "i", "j").applyInPandas(_confirmed(percent), "a long, b long"))


def _still_apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Places for the pairs of each group that no component joins yet.

    A group's largest component is dealt to blocks of its own.  Those meet the
    blocks of all other members, which also meet each other; so the work grows
    with the number of others, not with the square of the group.
    """
    joined = members.join(found, F.col("doc_id") == F.col("node"), "left")
    joined = joined.select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = joined.groupBy("band", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
    blocks = sizes.where("n > main.n").select(
        "band", F.col("main.component").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("own"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("others")
    )
    placed = joined.join(blocks, "band")
    last, in_main = F.col("own") + F.col("others") - 1, F.col("component") == F.col("main")
    block = F.when(in_main, _dealt("own")).otherwise(F.col("own") + _dealt("others"))
    met = F.explode(F.sequence(F.when(in_main, F.col("own")).otherwise(F.lit(0).cast("long")), last))
    placed = placed.select("doc_id", "band", block.alias("block"), met.alias("met"))
    return placed.select("doc_id", "band", F.least("block", "met").alias("i"), F.greatest("block", "met").alias("j"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row for each document: ``doc_id``, ``n_shingles`` (distinct runs
    of ``words`` words), ``component_id`` (the smallest doc_id it is linked
    with, directly or through others) and ``kept`` (true for that document).

    A text with fewer words counts as one shingle.  NULL, empty and blank
    texts have no shingles and are linked with nothing.  Rows with the same
    doc_id each get a row; a NULL doc_id stays alone, with a NULL component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signed(words), "doc_id long, n_shingles long, digest binary, bands array<long>"))
    linkable = signed.where("doc_id is not null and digest is not null")
    first = linkable.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    first = stored(first)

    # Groups of documents that share a band.  Bands that bring the same
    # documents together count once.
    banded = first.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("band"))
    member = F.xxhash64("doc_id")
    groups = written(
        banded.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bit_xor(member).alias("all"))
        .where("n > 1")
        .groupBy("n", "low", "high", "all")
        .agg(F.min("band").alias("band"))
        .select("band", "low", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    # Most bands occur once.
    banded = with_possible(banded, "band", groups.select("band")).where("possible")
    members = stored(banded.select("doc_id", "band").join(groups, "band"))
    # Large groups are dealt to blocks, and their first member to every block.
    block = F.when(F.col("doc_id") == F.col("low"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(_dealt("blocks")))
    placed = members.select("doc_id", "band", F.explode(block).alias("i")).withColumn("j", F.col("i"))
    found = connected_components(_links(texts, written(_by_document(placed)), words, percent))
    # Mostly few documents.
    apart = written(_by_document(_still_apart(members.where("blocks > 1"), found)))
    if not apart.isEmpty():
        found = connected_components(found.union(_links(texts, apart, words, percent)))

    grouped = first.join(found, first.first_id == found.node, "left").select(
        "digest", F.coalesce("component", "first_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.join(grouped, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
