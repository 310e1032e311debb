"""Byte-level BPE: texts to token ids and back.

Long texts are cut into overlapping chunks, which are pre-tokenised in
parallel.  Two neighbouring chunks meet at the first place in their overlap
where any scan of the text has a boundary, whatever it started from: after a
visible character that a space or line break follows.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 12
#: A place where neighbouring chunks can meet; read alike by Java and Python.
MEETING = r"[!-~][ \n]"
#: Pieces whose ids a worker remembers.
KNOWN_PIECES = 50_000


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at ``path``, sent once to every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> Callable[[str], tuple[int, ...]]:
    """The ids of one piece of text, as the split pattern cuts them."""
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(vocabulary), special_tokens={})
    return lru_cache(maxsize=KNOWN_PIECES)(lambda piece: tuple(encoding.encode_ordinary(piece)))


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> list[bytes]:
    ranks = _ranks(vocabulary)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _id_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def _encode_chunks(vocabulary: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (..., text, chunk, chunks) to (..., ids, chunk)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, split, meeting = _encoder(vocabulary.value), regex.compile(PATTERN), regex.compile(MEETING)
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, len(batch), 512)):
                *keys, texts, chunk, chunks = part.columns
                rows = []
                for text, n, of in zip(texts.to_pylist(), chunk.to_pylist(), chunks.to_pylist(), strict=True):
                    start = meeting.search(text).start() + 1 if n else 0
                    end = meeting.search(text, CHUNK_CHARS).start() + 1 if n + 1 < of else len(text)
                    ids: list[int] = []
                    for piece in split.findall(text, start, end):
                        ids += encode(piece)
                    rows.append(np.array(ids, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*keys, _id_lists(rows), chunk], ["doc_id", "digest", "ids", "chunk"])

    return run


def encode(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Special tokens are not used: their names in a text are ordinary text.
    NULL and empty texts have no ids.  Repeated rows each get a row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    chunks = F.greatest(F.lit(1), F.ceil(F.length("text") / CHUNK_CHARS)).cast("int")
    meets = F.forall(
        F.sequence(F.lit(1), F.col("chunks") - 1),
        lambda n: F.substring(F.col("text"), n * CHUNK_CHARS + 1, F.lit(OVERLAP_CHARS)).rlike(MEETING),
    )
    texts = texts.withColumn("chunks", chunks)
    # A text without a meeting place in some overlap is encoded in one piece.
    texts = texts.withColumn("chunks", F.when((F.col("chunks") > 1) & meets, F.col("chunks")).otherwise(1))
    schema = "doc_id long, digest long, ids array<int>, chunk int"

    one = texts.where("chunks = 1").select("doc_id", F.lit(0).cast("long").alias("digest"), "text", F.lit(0).alias("chunk"), "chunks")
    whole = one.mapInArrow(_encode_chunks(vocabulary), schema).select("doc_id", "ids")

    many = texts.where("chunks > 1").withColumn("digest", F.xxhash64("text"))
    many = many.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    piece = F.substring(F.col("text"), F.col("chunk") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS))
    many = many.select("doc_id", "digest", piece.alias("text"), "chunk", "chunks").repartition("doc_id", "chunk")
    ids = many.mapInArrow(_encode_chunks(vocabulary), schema)
    ids = ids.groupBy("doc_id", "digest", "chunk").agg(F.count("*").alias("copies"), F.first("ids").alias("ids"))
    ids = ids.groupBy("doc_id", "digest").agg(F.max("copies").alias("copies"), F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("all"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return whole.union(ids.select("doc_id", F.flatten("all.ids").alias("ids"), copies).select("doc_id", "ids"))


def decode(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``doc_id``, ``ids`` and ``data``, the bytes of the ids joined.

    NULL ids give NULL; an id that the vocabulary lacks is an error.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(vocabulary.value).__getitem__
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, len(batch), 512)):
                data = [None if ids is None else b"".join(map(token, ids)) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")
