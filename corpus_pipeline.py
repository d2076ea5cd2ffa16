"""Prepare a text corpus for training: filter, remove repetition, decontaminate and pack.

Each stage takes the documents that the one before it kept and returns those it keeps,
with the columns of ``documents``; the last returns packed token sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.packing import pack_documents
from tickframe.llm.perplexity import score_documents, toxic_ids, trusted_ids
from tickframe.llm.phrases import benchmark_overlap
from tickframe.llm.repeated_bytes import remove_repeated_bytes
from tickframe.llm.simhash import near_duplicates
from tickframe.llm.stored import small_batches, stored
from tickframe.session import scratch_path


#: At most so many named rows, of about 40 bytes each, are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1 << 20


def _row() -> Column:
    """What names a row of ``documents``, also where ids repeat."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("row")


def _joined(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the rows named in ``rows``, a stored table; null ids count as equal."""
    named = rows.select(F.col("row.doc_id").alias("id"), F.col("row.text_hash").alias("hash"))
    if rows.count() <= BROADCAST_ROWS:
        named = F.broadcast(named)  # spares a shuffle of all texts
    return docs.join(named, docs["doc_id"].eqNullSafe(named["id"]) & (F.xxhash64(docs["text"]) == named["hash"]), how)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that language models find too surprising or too much like toxic ones."""
    small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_documents(docs.select("doc_id", "lang", "text", _row()), trusted_ids(labels), toxic=toxic_ids(labels))
    return _joined(docs, stored(scored.where("NOT keep").select("row").distinct()), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    small_batches(spark)
    groups = stored(near_duplicates(docs.select(_row(), "text"), id_col="row").groupBy("row", "component_id").count())
    again = stored(groups.where("row = component_id AND count > 1").select("row"))  # rows that are there more than once
    rest = stored(groups.where("row <> component_id OR count > 1").select("row"))
    once = _joined(docs, again, "left_semi").withColumn("hash", F.xxhash64("text")).dropDuplicates(["doc_id", "hash"]).drop("hash")
    return _joined(docs, rest, "left_anti").unionByName(once)


def whole_characters(kept: Column) -> Column:
    """The text of UTF-8 bytes, without those that a cut has parted from the rest of their character."""
    character = r"[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
    each_byte = F.decode(kept, "ISO-8859-1")
    whole = F.regexp_replace(each_byte, f"({character})|[\\x80-\\xFF]", "$1")
    return F.make_valid_utf8(F.encode(whole, "ISO-8859-1").cast("string"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    small_batches(spark)
    left = remove_repeated_bytes(docs, block_bytes=2 << 20).where("n_removed = 0 OR n_removed < n_bytes")
    left = left.withColumn("text", F.when(F.col("n_removed") > 0, whole_characters(F.col("kept_bytes"))).otherwise(F.col("text")))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of any benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hit = benchmark_overlap(docs.select(_row(), "text"), items, id_col="row").where("n_hit > 0")
    return _joined(docs, stored(hit.select("row").distinct()), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
