"""Remove passages that occur more than once in the corpus.

All suffixes are sorted by their first ``length`` bytes, no deeper: suffixes
that are equal that far are exactly the repeated windows.  The sort works like
a most-significant-digit radix sort.  Each pass compares neighbouring suffixes
in groups, by one more part of their bytes, and only groups that are neither
alone nor wholly equal to another go on to the next, finer pass.  What counts
as the first digit is the window's anchor, a stretch of bytes that the
window's own content selects, so that equal windows have equal anchors and a
run of some hundred windows makes a single row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.bloom import with_possible
from hourglass.llm.hashing import U64, mix, prefix_hash, utf8, window_hash
from hourglass.llm.storage import stored

#: Windows scanned at a time; their arrays fit in a processor's cache.
SLICE_WINDOWS = 1 << 16
POSITION = U64((1 << 20) - 1)
#: Windows in a row compared together by the passes after the first.
WIDTHS = (32, 1)
SEGMENT = "key long, start long, count int, lead int, part long, whole long"
NAMES = ["key", "start", "count", "lead", "part", "whole"]


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _anchors(part: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each window of ``length`` bytes, where the gram that it selects starts."""
    eight = np.ndarray((len(part) - 7,), U64, part.tobytes(), 0, (1,))
    rank = eight[:-8] * U64(0x9E3779B97F4A7C15) + eight[8:] * U64(0xC2B2AE3D27D4EB4F)
    rank ^= rank >> U64(29)
    rank *= U64(0xBF58476D1CE4E5B9)
    rank = rank[: len(part) - gram + 1]
    rank = (rank & ~POSITION) | np.arange(len(rank), dtype=U64)
    return (sliding_min(rank, length - gram + 1) & POSITION).astype(np.int64)


def _labelled(whole: np.ndarray, lead: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hash of a segment's bytes with its place beside the anchor."""
    return mix(whole + lead.astype(U64) * U64(0x9E3779B97F4A7C15) + count.astype(U64) * U64(0xC2B2AE3D27D4EB4F))


def _runs(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (key, text) to runs of windows with one anchor."""
    gram = max(16, length // 4)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, offsets = utf8(batch.column(1))
            for at in range(0, len(data) - length + 1, SLICE_WINDOWS):
                part = data[at : at + SLICE_WINDOWS + length - 1]
                n = len(part) - length + 1
                anchor = _anchors(part, length, gram)
                # Windows that would run into the next text don't count.
                low, high = np.searchsorted(offsets, (at + 1, at + n + length))
                ends, cut = offsets[low:high] - at, np.zeros(n + 1, dtype=np.int64)
                np.add.at(cut, np.clip(ends - length + 1, 0, n), 1)
                np.add.at(cut, np.clip(ends, 0, n), -1)
                anchor[np.cumsum(cut[:n]) > 0] = -1
                first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
                last = np.concatenate((first[1:], [n])) - 1
                inside = anchor[first] >= 0
                first, last = first[inside], last[inside]
                anchor = anchor[first]
                row = np.searchsorted(offsets, first + at, side="right") - 1
                sums = prefix_hash(part)
                lead, count = anchor - first, last - first + 1
                part_hash = window_hash(sums, anchor, anchor + gram)
                whole = _labelled(window_hash(sums, first, last + length), lead, count)
                columns = keys[row], first + at - offsets[row], count.astype(np.int32), lead.astype(np.int32), part_hash, whole
                yield _batch(columns)

    return run


def _batch(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == U64 else c) for c in columns], NAMES)


def _finer(length: int, width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (key, text, segments) to segments of at most ``width`` windows.

    They are cut at fixed distances from the anchor.  ``part`` stands for the
    bytes that all windows of an uncut segment have in common.
    """

    def cut(key: int, data: np.ndarray, segments: np.ndarray) -> Iterator[pa.RecordBatch]:
        segments = segments[np.argsort(segments[:, 0], kind="stable")]
        at = 0
        while at < len(segments):
            base = segments[at, 0]
            to = np.searchsorted(segments[:, 0], base + SLICE_WINDOWS)
            start, count, lead, before = segments[at:to].T
            at = to
            # The uncut segment at either end may reach over the text's ends.
            low = max(0, int(base) - width)
            sums = prefix_hash(data[low : int((start + count).max()) + length + width])
            anchor = start + lead
            least, most = (lead - count + 1) // width, lead // width
            pieces = most - least + 1
            owner = np.repeat(np.arange(len(start)), pieces)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            block = most[owner] - step
            first = np.maximum(start[owner], anchor[owner] - block * width - width + 1)
            last = np.minimum((start + count - 1)[owner], anchor[owner] - block * width)
            shared = window_hash(sums, anchor[owner] - block * width - low, anchor[owner] - block * width - width + 1 + length - low)
            n, ahead = last - first + 1, anchor[owner] - first
            whole = _labelled(window_hash(sums, first - low, last + length - low), ahead, n)
            part = mix(shared + before[owner].view(U64) + block.astype(U64))
            yield _batch((np.full(len(n), key), first, n.astype(np.int32), ahead.astype(np.int32), part, whole))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            lists = batch.column(2)
            fields = np.stack([f.to_numpy().astype(np.int64) for f in lists.flatten().flatten()], axis=1)
            bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            for row, key in enumerate(batch.column(0).to_pylist()):
                yield from cut(key, data[offsets[row] : offsets[row + 1]], fields[bounds[row] : bounds[row + 1]])

    return run


def _sorted(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass: the repeated segments, and those that a finer pass must settle.

    A segment is settled if an equal one exists, or if its part is alone.  The
    rest goes on, with one of each kind that shares its part.
    """
    place = F.struct("key", "start", "count", "lead")
    kinds = segments.groupBy("part", "whole").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    kinds = stored(kinds)
    single = F.min("n") == 1
    mixed = kinds.groupBy("part").agg(F.count("*").alias("kinds"), single.alias("single")).where("kinds > 1 and single")
    twice = kinds.where("n > 1").select("part", "whole")
    return segments.join(twice, ["part", "whole"], "left_semi"), kinds.join(mixed, "part", "left_semi").select("part", "place.*")


def repeated_spans(texts: DataFrame, length: int = 400) -> DataFrame:
    """Bytes covered by a window that also starts elsewhere: key, start, end.

    ``texts`` holds ``key`` and ``text``; spans are byte offsets with ``end``
    excluded, and may overlap.
    """
    runs = texts.mapInArrow(_runs(length), SEGMENT)
    # Most anchors occur once; their windows are done.
    shared = runs.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    segments = stored(runs.join(shared, "part", "left_semi"))
    found, open_segments = _sorted(segments)
    for width in WIDTHS:
        open_segments = open_segments.groupBy("key").agg(F.collect_list(F.struct("start", "count", "lead", "part")).alias("segments"))
        open_segments = stored(open_segments)
        # Most texts are left out before they are shuffled.
        possible = with_possible(texts, "key", open_segments.select("key")).where("possible")
        affected = possible.join(open_segments, "key").select("key", "text", "segments")
        segments = stored(affected.mapInArrow(_finer(length, width), SEGMENT))
        more, open_segments = _sorted(segments)
        found = found.union(more.select(found.columns))
    return found.select("key", "start", (F.col("start") + F.col("count") + (length - 1)).alias("end"))


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


@F.pandas_udf(T.StructType([T.StructField("spans", SPANS), T.StructField("kept", T.BinaryType())]))
def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Spans in order and apart, and the text's bytes outside them."""
    rows = []
    for text, start, end in zip(texts, starts, ends, strict=True):
        if text is None:
            rows.append((None, None))
            continue
        start, end = np.sort(start), np.sort(end)  # the union stays the same
        gap = np.flatnonzero(start[1:] > end[:-1])
        start, end = start[np.concatenate(([0], gap + 1))], end[np.concatenate((gap, [len(end) - 1]))]
        data = text.encode()
        kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)], strict=True))
        rows.append(([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)], kept))
    return pd.DataFrame(rows, columns=["spans", "kept"])


def remove_repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte out that lies in a repeated window of ``length`` bytes.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    window is repeated if the same bytes also start anywhere else, be it in the
    same text; windows don't cross texts.  All copies are cut, the first too.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (what was cut, as byte offsets
    with the end excluded, in order and apart) and ``kept`` (the other bytes,
    joined; a cut may split a character, so they are binary).

    Texts shorter than ``length``, empty and NULL texts stay as they are; NULL
    counts as empty.  Repeated rows repeat each other's text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    long_texts = texts.where(F.octet_length("text") >= length).select("key", "text")
    spans = repeated_spans(long_texts, length).distinct()
    spans = stored(spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("found")))
    texts = with_possible(texts, "key", spans.select("key"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    data, no_spans = F.encode("text", "UTF-8"), F.array().cast(SPANS)
    whole = texts.where("not possible").select("doc_id", n_bytes, no_spans.alias("spans"), data.alias("kept"))
    touched = F.when(F.col("found").isNotNull(), F.col("text"))
    cut = texts.where("possible").join(spans, "key", "left").withColumn("cut", _cut(touched, "found.start", "found.end"))
    cut = cut.select("doc_id", n_bytes, F.coalesce("cut.spans", no_spans).alias("spans"), F.coalesce("cut.kept", data).alias("kept"))
    return whole.union(cut)
