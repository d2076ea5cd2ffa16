"""The whole corpus pipeline on small tables and on made-up odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_pipeline_runs_over_all_documents(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = corpus_pipeline.run(spark, folder)
    known = {r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    packed = {r["doc_id"] for r in rows.collect()}
    assert packed <= known and len(packed) > len(known) / 4


def test_stages_take_odd_rows(spark, tmp_path):
    """Null ids and texts, empty and long texts, repeated rows: copies go, the others stay."""
    good = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, good, "en", "a", 1), (2, good, "en", "a", 1), (2, good, "en", "a", 1), (3, None, None, None, None), (4, "", "en", "a", 0), (None, "other text here", None, "a", 1), (5, "long words " * 5000, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, "a passage that no document holds")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, str(tmp_path))
        assert out.columns == docs.columns
    ids = [r["doc_id"] for r in out.collect()]
    assert 1 in ids and 2 not in ids and 5 in ids and len(ids) == len(set(ids))


def test_words_of_common_pairs_in_an_uncommon_order_are_dropped(spark, tmp_path):
    rng = random.Random(5)
    text = lambda words: " ".join(rng.choices(words, k=50))
    rows = [(i, text(("abc", "dbe", "fbg")), "en") for i in range(200)] + [(i, text(("abe", "dbg", "fbc")), "en") for i in range(200, 220)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).collect()}
    assert not kept & set(range(200, 220)) and len(kept & set(range(100, 200))) >= 85


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_take_empty_tables(spark, tmp_path, name):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).isEmpty()


def test_cuts_keep_whole_characters(spark):
    """Made-up cuts; a replacement character that the text itself holds stays."""
    text = "a\ufffdé€😀b".encode()
    kept = [text, text[:-2], text[2:], text[:6] + text[7:], b"", b"plain"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(kept)], "i int, kept binary").select("i", corpus_pipeline.whole_characters(F.col("kept")).alias("t"))
    assert {r["i"]: r["t"] for r in rows.collect()} == {i: k.decode(errors="ignore") for i, k in enumerate(kept)}
