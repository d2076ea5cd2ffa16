"""How text filters overlap: what each removes alone, in every order, and fairly shared.

Every document gets a mask with one bit per filter that it fails. Masks are additive, so
their counts answer every question about orders of the filters without another look at
the texts. Only the filter against exact copies needs more than one document: a counting
Bloom filter, merged from the counters of all tasks, first clears texts that can't have
a copy, and only the others are shuffled and compared in full.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.stored import stored

FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_LAST_ID = (1 << 63) - 1  # a row without an id comes after all others
_MOST_WORDS = 1 << 21  # 64-cell words of the Bloom filter; this bounds what is broadcast
_STEPS = "array<struct<filter_order:string,step:int,own:int,before:int>>"


def failed_filters(text: Column) -> Column:
    """Mask of the filters that a text fails by itself.

    A: fewer than 100 words. B: fewer than 80 % distinct words. C: more than 10 % capital
    letters A-Z. D: any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = (
        F.size(words) < 100,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        capitals * 100 > F.char_length(text) * 10,
        text.rlike(r"[#$%&*|]"),
    )
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _cells(text_hash: Column, words: int) -> tuple[Column, Column]:
    """The 64-cell word of the Bloom filter that a text belongs to, and its three cells there as bits."""
    cell = lambda k: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(text_hash, {k}) & 63 AS int))")
    return F.pmod(F.shiftright(text_hash, 20), F.lit(words)), cell(0).bitwiseOR(cell(6)).bitwiseOR(cell(12))


def crowded_cells(hashes: DataFrame, words: int) -> DataFrame:
    """Cells (word, bits) that a counting Bloom filter over ``text_hash`` holds at two or more.

    Each task counts the cells of its own texts and Spark adds the counters up, so a text
    with very many copies travels once per task. Words without such a cell are left out.
    """
    word, bits = _cells(F.col("text_hash"), words)
    cells = hashes.select(word.alias("word"), bits.alias("bits"))
    cells = cells.withColumn("cell", F.explode(F.expr("filter(sequence(0, 63), i -> (shiftrightunsigned(bits, i) & 1) = 1)")))
    twice = cells.groupBy("word", "cell").count().where("count > 1")
    return twice.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cell)")).alias("crowded"))


def with_copies(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (id, text_hash, ...) with ``copy``: whether a smaller id has the same text.

    ``docs`` are the same rows as (id, text). Whole texts decide; hashes only spare those
    that are certain to be unique. Rows with one id and one text aren't copies of each other.
    """
    words = 1024
    while words < min(rows.count() // 2, _MOST_WORDS):
        words *= 2
    crowded = stored(crowded_cells(rows.select("text_hash"), words))
    word, bits = _cells(F.col("text_hash"), words)
    # At most _MOST_WORDS rows of two numbers, so every task can hold them.
    maybe = lambda frame: (
        frame.withColumn("word", word)
        .join(F.broadcast(crowded), "word", "left")
        .withColumn("maybe", F.coalesce(F.col("crowded").bitwiseAND(bits) == bits, F.lit(False)))
        .drop("word", "crowded")
    )
    texts = maybe(docs.withColumn("text_hash", F.xxhash64("text"))).where("maybe")
    first = texts.groupBy("text").agg(F.min("id").alias("id")).select("id", F.xxhash64("text").alias("text_hash"), F.lit(True).alias("first"))
    return maybe(rows).join(first, ["id", "text_hash"], "left").withColumn("copy", F.col("maybe") & F.col("first").isNull()).drop("maybe", "first")


def mask_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents, good and toxic ones among them, per ``part`` and ``mask`` of failed filters.

    A null text is empty, a null part is the empty string. Every row counts, repeated ones too.
    A document is good (toxic) if any row of ``labels`` with its id says so.
    """
    own = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
    )
    rows = stored(own.select("id", "part", F.xxhash64("text").alias("text_hash"), failed_filters(F.col("text")).alias("mask")))
    marks = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    masks = with_copies(own.select("id", "text"), rows).join(marks, "id", "left")
    return masks.groupBy("part", F.expr(f"mask + if(copy, {_COPY}, 0)").alias("mask")).agg(
        F.count("*").alias("n"), F.count("good").alias("good"), F.count("toxic").alias("toxic")
    )


def filter_steps() -> str:
    """All steps of all orders of the filters, as JSON: the filter's own bit and those before it."""
    bit = lambda name: 1 << FILTERS.index(name)
    orders = ["".join(p) for p in itertools.permutations(FILTERS)]
    return json.dumps([{"filter_order": o, "step": i + 1, "own": bit(o[i]), "before": sum(map(bit, o[:i]))} for o in orders for i in range(len(o))])


def audit_filters(counts: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what is kept, removed, redundant and lost.

    ``counts`` are ``mask_counts``: at most 32 rows per part, whatever the number of documents.
    """
    steps = F.explode(F.from_json(F.lit(filter_steps()), _STEPS)).alias("s")
    staged = counts.select("*", steps).select("part", "mask", "n", "good", "toxic", "s.*")
    fails, gone = "(mask & own) <> 0", "(mask & before) <> 0"
    total = lambda column, when: F.sum(F.expr(f"if({when}, {column}, 0L)"))
    each = staged.groupBy("part", "filter_order", "step", "own").agg(
        total("n", f"NOT {fails} AND NOT {gone}").alias("kept"),
        total("n", f"{fails} AND NOT {gone}").alias("removed"),
        total("n", f"{fails} AND {gone}").alias("redundant"),
        total("n", "mask = own").alias("unique_fails"),
        total("good", f"{fails} AND NOT {gone}").alias("good_lost"),
        total("toxic", f"{fails} AND NOT {gone}").alias("toxic_lost"),
    )
    shares = each.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return each.join(shares, ["part", "own"]).drop("own")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters interact in every order, per language of the documents."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(stored(mask_counts(docs, labels)))
