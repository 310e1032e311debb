"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import pytest

import corpus_pipeline

WORDS = [f"w{i}" for i in range(200)]
ITEM, CLEAN, OTHER = " ".join(WORDS[:20]), " ".join(WORDS[50:90]), " ".join(WORDS[100:140])


@pytest.fixture
def tables(spark, tmp_path):
    # Made-up labels: texts with one word are toxic.
    texts = [f"a{i}b common text number {WORDS[i]} x{i}y" + " blockhead" * (i % 3 == 0) for i in range(90)]
    labels = [(i, int(i % 3 == 0)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), list(enumerate(texts))


@pytest.mark.parametrize("from_files", [True, False])
def test_rows_are_chosen_one_by_one(spark, tables, from_files):
    folder, labelled = tables

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        if from_files:
            docs.write.parquet(f"{folder}/{stage.__name__}")
            docs = spark.read.parquet(f"{folder}/{stage.__name__}")
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        return sorted((r.doc_id or 0, r.text) for r in kept.collect() if (r.doc_id or 500) >= 500)

    toxic = "what a blockhead"
    rows = [(None, CLEAN), (None, toxic), (500, CLEAN), (500, toxic)]
    assert left(corpus_pipeline.drop_toxic, labelled + rows) == [(0, CLEAN), (500, CLEAN)]
    rows = [(None, CLEAN), (501, CLEAN), (500, CLEAN), (500, CLEAN), (501, OTHER)]
    assert left(corpus_pipeline.drop_near_duplicates, rows) == [(0, CLEAN), (500, CLEAN), (501, OTHER)]
    rows = [(None, CLEAN), (None, ITEM), (500, CLEAN), (500, ITEM)]
    assert left(corpus_pipeline.drop_benchmark_leaks, rows) == [(0, CLEAN), (500, CLEAN)]
