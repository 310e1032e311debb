"""Jobs on the tables of documents, pages and vectors.

Each takes a Spark session and the folder with the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import byte_bpe, license_scan, personal_data, secret_scan
from hourglass.llm.decontamination import find_benchmark_items
from hourglass.llm.near_duplicates import near_duplicates
from hourglass.llm.near_vectors import near_vectors
from hourglass.llm.repeated_passages import remove_repeated_passages
from hourglass.llm.spans import count_of, of_kinds, span_list
from hourglass.llm.top_k_search import top_k_inner_product
from hourglass.llm.toxicity import score_toxicity
from hourglass.llm.url_filter import Rule, canonical, judge_urls

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Documents with this score count as toxic.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


#: Parts of the web that a crawl keeps or leaves out whatever else is known.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which URLs the next crawl should fetch.

    Beside the rules, addresses are blocked that the crawl has already fetched
    under more than one spelling or more than once.
    """
    pages = _table(spark, tables, "pages").select("page_id", "url")
    fetched = pages.groupBy(canonical(F.col("url")).alias("address")).agg(F.count("*").alias("n"))
    return judge_urls(pages, URL_RULES, fetched.where("n > 1"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, in steps of 1/1024."""
    steps = "transform(embedding, x -> cast(floor(1024 * cast(x as double)) as long))"
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = _table(spark, tables, "embeddings").where(finite).select("vec_id", F.expr(steps).alias("vector"))
    return top_k_inner_product(vectors, "vec_id % 100 = 0")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document, with a digest of the four main kinds."""
    found = personal_data.find_personal_data(_table(spark, tables, "documents").select("doc_id", "text"))
    kinds = [kind.name for kind in personal_data.KINDS]
    spans = F.col("spans")
    return found.select("doc_id", "spans").select(
        "doc_id",
        *(count_of(spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_list(of_kinds(spans, *kinds)), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with how much of it."""
    return find_benchmark_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, tables, "documents"), words=4, percent=80)


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that repeat."""
    cut = remove_repeated_passages(_table(spark, tables, "documents"), length=400)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's token ids, and the text they decode to, as digests.

    ``tokenizers`` is the folder with the rank file; TOKENIZER_DIR if None.
    """
    vocabulary = byte_bpe.load_vocabulary(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.encode(_table(spark, tables, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document, with a digest of those known by their form."""
    found = secret_scan.find_secrets(_table(spark, tables, "documents"))
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *(count_of(spans, kind).alias(f"n_{kind}") for kind in secret_scan.BY_FORM),
        F.sha2(span_list(of_kinds(spans, *secret_scan.BY_FORM)), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )


def _distinct_labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = license_scan.find_licenses(_table(spark, tables, "documents"))
    names = [notice.label for notice in license_scan.NAMES]
    places = F.col("places")
    named = F.filter(places, lambda p: p["label"].isin(names))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(named["word"]).alias("first_word"),
        F.array_max(named["word"]).alias("last_word"),
        _distinct_labels(named).alias("base_labels"),
        _distinct_labels(places).alias("labels"),
        F.coalesce(F.array_max(places["score"]), F.lit(0.0)).alias("score"),
    )


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, tables, "labels").where(~held_out)
    scored = score_toxicity(_table(spark, tables, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors that point almost the same way, whatever their labels."""
    return near_vectors(_table(spark, tables, "embeddings"), least=0.9)
