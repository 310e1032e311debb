"""Find benchmark items inside documents, with SQL functions alone.

A short item in a long document has a tiny share of the document's shingles,
so signatures of whole documents don't meet.  What can be estimated from an
item's own signature is how much of it a document contains: each of its minima
is in the document with just that chance.  Items are partitioned by size, and
every partition has signatures long enough that an item with four fifths of
its shingles in a document shares at least one minimum with it.  Such pairs are
then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.personal_data import let

#: Signatures of so many rows, of 16 bytes each, are sent to every executor;
#: larger ones are joined by shuffling.
MAX_BROADCAST_ROWS = 1 << 20


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(text: Column, words: int) -> Column:
    """Hashes of a text's distinct runs of so many words.

    None if the text is
    NULL or has fewer words.
    """

    def of(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - words)
        runs = F.transform(at, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(words))))
        return F.when(F.size(w) >= words, runs).otherwise(F.array().cast("array<bigint>"))

    return F.array_distinct(let(words_of(text), of))


def signatures(items: DataFrame, percent: int) -> DataFrame:
    """Each item's smallest shingle hashes: item_id, shingle.

    As many as a partition's largest item can miss of its shingles, and one
    more; a partition spans sizes up to the next power of two.
    """
    size = F.pow(2, F.ceil(F.log2(F.size("shingles")))).cast("int")
    length = F.floor(size * (100 - percent) / 100) + 1
    minima = F.slice(F.array_sort("shingles"), F.lit(1), length.cast("int"))
    return items.where(F.size("shingles") > 0).select("item_id", F.explode(minima).alias("shingle"))


def _broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def find_short_items(texts: DataFrame, benchmark: DataFrame, words: int) -> DataFrame | None:
    """Documents that contain an item of fewer than ``words`` words; None without such items.

    Documents are cut only into runs of the lengths that these items have.
    """
    text = F.col("text").cast("string")
    items = benchmark.where("item_id is not null").select("item_id", text.alias("text"), F.size(words_of(text)).alias("n"))
    items = items.where(F.col("n").between(1, words - 1))
    lengths = sorted(r.n for r in items.select("n").distinct().collect())
    if not lengths:
        return None
    whole = F.coalesce(*(F.when(F.col("n") == n, F.get(shingles(F.col("text"), n), F.lit(0))) for n in lengths))
    items = _broadcast_if_small(items.select("item_id", whole.alias("shingle")).distinct())
    runs = F.explode(F.concat(*(shingles(F.col("text"), n) for n in lengths)))
    found = texts.select("doc_id", runs.alias("shingle")).join(items, "shingle").select("doc_id", "item_id").distinct()
    return found.select("doc_id", "item_id", F.lit(1).alias("n_shared"), F.lit(1).alias("n_shingles"))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents that contain ``percent`` or more of an item's shingles.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns a row for each such pair:
    ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` (of the item) and
    ``containment``.  An item with fewer than ``words`` words counts as one shingle.
    NULL and empty texts on either side are in no pair.  Repeated rows are found
    once.
    """
    text = F.col("text").cast("string")
    items = benchmark.where("item_id is not null").select("item_id", shingles(text, words).alias("shingles")).distinct()
    minima = _broadcast_if_small(signatures(items, percent))
    texts = documents.where("doc_id is not null").select("doc_id", text.alias("text"))
    candidates = texts.select("doc_id", F.explode(shingles(F.col("text"), words)).alias("shingle")).join(minima, "shingle")
    candidates = candidates.select("doc_id", "item_id").distinct()
    wanted = candidates.join(items, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
    pairs = texts.join(wanted, "doc_id").select("doc_id", shingles(F.col("text"), words).alias("own"), "items")
    pairs = pairs.select("doc_id", F.explode(F.transform("items", lambda i: F.struct(
        i["item_id"].alias("item_id"),
        F.size(F.array_intersect(i["shingles"], F.col("own"))).alias("n_shared"),
        F.size(i["shingles"]).alias("n_shingles"),
    ))).alias("pair"))
    found = pairs.select("doc_id", "pair.*").where(f"100 * n_shared >= {percent} * n_shingles").distinct()
    if (short := find_short_items(texts, benchmark, words)) is not None:
        found = found.unionByName(short)
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
