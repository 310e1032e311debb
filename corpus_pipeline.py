"""From raw documents to token ids, stage by stage.

Every stage takes the documents that the one before it kept.  The first four
return documents with their columns; the last returns token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import byte_bpe
from hourglass.llm.decontamination import find_benchmark_items
from hourglass.llm.jobs import RANK_FILE, TOXIC_SCORE
from hourglass.llm.near_duplicates import near_duplicates
from hourglass.llm.personal_data import mask_personal_data
from hourglass.llm.storage import shared_folder, stored
from hourglass.llm.toxicity import toxicity_score


#: Column with a key for each row while a stage runs.
ROW = "_row_key"


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a key of its own for each row, as ids can be missing or repeated.

    The key is a hash of the row's file and place there, which are the same
    whenever the files are read.  Rows from elsewhere are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(ROW, F.xxhash64(place["file_path"], place["row_index"]))
    except AnalysisException:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score stays under the limit."""
    score = toxicity_score(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(score(F.col("text")) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows with the same id and similar texts one is left.  Documents without
    an id all stay.
    """
    rows = _with_row_keys(docs)
    named = rows.where("doc_id is not null")
    groups = near_duplicates(named.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    members = groups.join(named.select(ROW, "doc_id"), ROW)
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", ROW))[ROW].alias(ROW))
    return named.join(first, ROW, "left_semi").unionByName(rows.where("doc_id is null")).select(*_columns(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = _with_row_keys(docs)
    leaks = find_benchmark_items(rows.select(F.col(ROW).alias("doc_id"), "text"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*_columns(docs))


def mask_personal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's token ids; the rank file lies in TOKENIZER_DIR."""
    vocabulary = byte_bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_bpe.encode(docs, vocabulary).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in ``tables``.

    Each stage's result is written to a new folder under the shared checkpoint
    folder, and the next one reads it from there.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
