"""Tell well-formed text from junk by the perplexity of a Kneser-Ney language model.

For each language an interpolated n-gram model over UTF-8 bytes, with modified Kneser-Ney
discounts, is trained on half of the trusted documents; the others, which the model hasn't
seen, tell how surprising good text may be. A word that repeats the one before it
counts as one rare symbol, so that endless repetition is as surprising as odd spelling.
N-grams are counted where the texts lie, and joins of the counts give each its cost. Then the
texts are dealt into blocks of one language, each of which gets the costs of its language and
adds them up to a perplexity per document. So texts are shuffled only once.

Insults in well-formed text cost no more than other words. So two more models, over words,
are trained on toxic and on trusted documents. The toxicity of a document is the mean, over
its words, of the log of how much likelier each is in toxic text; words that aren't likelier
there count as 0, so that a long clean text doesn't outweigh them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm import blocks as B
from tickframe.llm.prefix import Prefixes
from tickframe.llm.stored import stored

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_AGAIN = 1  # stands for a word that repeats the word before it
_NO_LETTERS = re.compile(r"[\W\d_]+")
#: The ids of at most so many training documents, of about 40 bytes each, are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1 << 22
_NEW_WORD = 1e-6  # chance of each word that a model hasn't seen, before discounts


def _symbols(texts: list[bytes], before: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, each after ``before`` line feeds, with repeated words replaced; and where each one's line feeds start."""
    text = np.frombuffer(b"".join(b"\n" * before + t for t in texts) + b"\n" * before, np.uint8).copy()
    starts = np.cumsum([0] + [len(t) + before for t in texts])
    space = _SPACE[text]
    first = np.flatnonzero(~space & np.r_[True, space[:-1]])
    after = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    words, owner = Prefixes(text).raw(first, after), np.searchsorted(starts, first, side="right")
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    text[first[again]] = _AGAIN
    drop = np.zeros(len(text) + 1, np.int32)
    np.add.at(drop, first[again] + 1, 1)
    np.add.at(drop, after[again], -1)
    keep = np.cumsum(drop[:-1]) == 0
    return text[keep], np.r_[0, np.cumsum(keep)][starts]


def _grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each symbol of each text, as a number; and where each text's begin.

    Line feeds stand before each text, so that its n-grams don't depend on the text before it.
    """
    before = max(order - 1, 1)
    symbols, starts = _symbols(texts, before)
    symbols = np.r_[np.full(order - 1, 10, np.uint8), symbols]
    grams = np.zeros(len(symbols) - order + 1, np.int64)
    for i in range(order):
        grams = grams << 8 | symbols[i : i + len(grams)]
    inside = np.ones(len(grams), bool)
    inside[np.add.outer(starts, np.arange(before))] = False  # line feeds that stand before texts
    return grams[inside], starts - before * np.arange(len(starts))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of each text, whatever its case; and where each text's begin."""
    plain = [b" " + _NO_LETTERS.sub(" ", t.decode("utf-8", "replace").lower()).encode() for t in texts]
    text = np.frombuffer(b"".join(plain) + b" ", np.uint8)
    space = text == 32
    first = np.flatnonzero(~space & np.r_[True, space[:-1]])
    after = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    return Prefixes(text).piece(first, after).view(np.int64), np.searchsorted(first, np.cumsum([0] + [len(t) for t in plain]))


def _by_language(rows: pa.Table, lang_col: str) -> list[tuple[str, np.ndarray]]:
    languages = np.array(rows.column(lang_col).cast(pa.string()).fill_null("").to_pylist(), object)
    return [(lang, np.flatnonzero(languages == lang)) for lang in sorted(set(languages.tolist()))]


def _portions(texts: list[bytes], own: np.ndarray, most: int = 1 << 19) -> list[np.ndarray]:
    """``own`` in runs of about ``most`` bytes of whole texts; the arrays made of a run are many times its size."""
    held = np.cumsum([len(texts[i]) for i in own])
    return np.split(own, np.flatnonzero(np.diff(held // most)) + 1)


def _discounts(a: str) -> list[Column]:
    """Modified Kneser-Ney discounts of what is counted once, twice and more often, from all counts ``a``."""
    n = [F.greatest(F.count_if(F.col(a) == i), F.lit(1)) for i in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return [F.greatest(i - (i + 1) * y * n[i] / n[i - 1], F.lit(0.05)) for i in (1, 2, 3)]


def gram_costs(counts: DataFrame, order: int) -> DataFrame:
    """(lang, gram, cost) for every n-gram of ``counts`` (lang, gram, n): minus the log of its probability.

    ``n`` counts the gram in trusted text and may be 0. Orders below the highest count
    the different symbols before a gram, not its occurrences.
    """
    seen = {order: counts.where("n > 0").select("lang", "gram", F.col("n").alias("a"))}
    asked = {order: counts.select("lang", "gram")}
    for k in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram")
        seen[k] = seen[k + 1].select("lang", suffix).groupBy("lang", "gram").agg(F.count("*").alias("a"))
        asked[k] = asked[k + 1].select("lang", suffix).distinct()
    lower = None
    for k in range(1, order + 1):
        discounts = seen[k].groupBy("lang").agg(*[d.alias(f"d{i}") for i, d in enumerate(_discounts("a"), 1)])
        rows = seen[k].join(discounts, "lang").withColumn("d", F.when(F.col("a") == 1, F.col("d1")).when(F.col("a") == 2, F.col("d2")).otherwise(F.col("d3")))
        rows = rows.select("lang", "gram", "a", F.least("d", "a").alias("d"))
        before = F.shiftright("gram", 8).alias("before")
        totals = rows.groupBy("lang", before).agg(F.sum("a").alias("total"), (F.sum("d") / F.sum("a")).alias("left"))
        have = asked[k].select("lang", "gram", before, F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1).alias("shorter"))
        have = have.join(rows, ["lang", "gram"], "left").join(totals, ["lang", "before"], "left")
        if lower is None:
            have = have.withColumn("p", F.lit(1 / 256))
        else:
            have = have.join(lower.select("lang", F.col("gram").alias("shorter"), "p"), ["lang", "shorter"])
        own = F.coalesce((F.col("a") - F.col("d")) / F.col("total"), F.lit(0.0))
        lower = have.select("lang", "gram", (own + F.coalesce("left", F.lit(1.0)) * F.col("p")).alias("p"))
    return lower.select("lang", "gram", (-F.log("p")).cast("float").alias("cost"))


def word_odds(counts: DataFrame) -> DataFrame:
    """(lang, gram, cost) for words likelier in toxic than in trusted text: the log of how much.

    ``counts`` (lang, gram, n, bad) counts each word in trusted and in toxic text.
    """
    sums = []
    for a in ("n", "bad"):
        d, times = _discounts(a), [F.count_if(F.col(a) == 1), F.count_if(F.col(a) == 2), F.count_if(F.col(a) > 2)]
        sums += [F.sum(a).alias(f"{a}_total"), sum(x * y for x, y in zip(d, times)).alias(f"{a}_left")]
        sums += [x.alias(f"{a}_d{i}") for i, x in enumerate(d, 1)]
    models = stored(counts.groupBy("lang").agg(*sums).where("n_total > 0 AND bad_total > 0"))  # a row per language
    rows = counts.where("bad > 0").join(models, "lang")

    def chance(a: str) -> Column:
        d = F.when(F.col(a) == 0, 0.0).when(F.col(a) == 1, F.col(f"{a}_d1")).when(F.col(a) == 2, F.col(f"{a}_d2")).otherwise(F.col(f"{a}_d3"))
        return (F.col(a) - d + F.col(f"{a}_left") * _NEW_WORD) / F.col(f"{a}_total")

    return rows.select("lang", "gram", F.log(chance("bad") / chance("n")).cast("float").alias("cost")).where("cost > 0")


def _language_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """(of, blocks, first): how many blocks of about ``block_bytes`` a language's texts fill, and the number of the first."""
    blocks = F.ceil(F.sum(F.coalesce("size", F.lit(0)) + 64) / block_bytes).alias("blocks")
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)  # a row per language
    return texts.groupBy("of").agg(blocks).withColumn("first", F.coalesce(F.sum("blocks").over(before), F.lit(0)))


def score_documents(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    quantile: float = 0.97,
    block_bytes: int = 16 << 20,
    toxic: DataFrame | None = None,
) -> DataFrame:
    """The columns of ``docs`` but the text, with ``perplexity``, ``threshold``, ``toxicity``, ``toxicity_limit`` and ``keep``.

    ``trusted`` has the ids of documents known to be good; half of them, picked by id, train the
    model of their language. A language's threshold is the given quantile of the other half's
    perplexities; a document above it isn't kept. Null languages are one language. Documents
    without text have no perplexity and are kept, as are those of languages without trusted text
    in the other half.

    ``toxic`` has the ids of documents known to be toxic. They and the same half of the trusted ones
    train the word models; the same quantile of the other half's toxicity is a language's limit, and
    a document above it isn't kept either. Without ``toxic`` every toxicity is 0.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7")
    of = F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    good = trusted.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL").distinct()
    good = good.withColumn("use", F.when(F.xxhash64("id", F.lit("held out")) % 2 == 0, "held out").otherwise("trusted"))
    train = good.where("use = 'trusted'").select("id", F.lit(True).alias("learnt"), F.lit(False).alias("foul"))
    with_words = toxic is not None
    if with_words:
        foul = toxic.select(F.col(id_col).cast("long").alias("id"), F.lit(False).alias("learnt"), F.lit(True).alias("foul")).where("id IS NOT NULL")
        train = train.unionByName(foul)
    train = stored(train.groupBy("id").agg(F.max("learnt").alias("learnt"), F.max("foul").alias("foul")))
    if train.count() <= BROADCAST_ROWS:
        train = F.broadcast(train)  # spares a shuffle of all texts
    texts = docs.select(F.col(id_col).cast("long").alias("id"), of.alias("lang"), F.col(text_col).alias("text"))
    texts = texts.join(train, "id", "left").select("lang", "text", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("learnt", "foul")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            texts = B.texts_of(rows, "text")
            learnt, foul = (rows[c].to_numpy() for c in ("learnt", "foul"))
            for lang, own in _by_language(rows, "lang"):
                for word in (False, True)[: 1 + with_words]:
                    found, times = [np.empty(0, np.int64)], [np.empty((2, 0))]
                    for part in _portions(texts, own[(learnt | foul)[own]] if word else own):
                        every, first = _words([texts[i] for i in part]) if word else _grams([texts[i] for i in part], order)
                        place, distinct = pd.factorize(every)
                        found.append(distinct)
                        times.append(np.array([np.bincount(place[np.repeat(u[part], np.diff(first))], minlength=len(distinct)) for u in (learnt, foul & word)]))
                    place, distinct = pd.factorize(np.concatenate(found))
                    n, bad = (np.bincount(place, x, len(distinct)).astype(np.int64) for x in np.concatenate(times, axis=1))
                    columns = {"lang": pa.array([lang] * len(distinct), pa.string()), "word": np.full(len(distinct), word)}
                    yield from pa.table(columns | {"gram": distinct, "n": n, "bad": bad}).to_batches()

    found = texts.mapInArrow(B.trimmed_batches(count), "lang string, word boolean, gram bigint, n bigint, bad bigint")
    counts = stored(found.groupBy("lang", "word", "gram").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    costs = gram_costs(counts.where("NOT word").select("lang", "gram", "n"), order).withColumn("word", F.lit(False))
    if with_words:
        odds = word_odds(counts.where("word").select("lang", "gram", "n", "bad"))
        costs = costs.unionByName(odds.withColumn("word", F.lit(True)))

    blocks = stored(_language_blocks(docs.select(of.alias("of"), F.octet_length(text_col).alias("size")), block_bytes))
    key = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col))).otherwise(F.xxhash64(F.col(id_col).cast("long")))
    placed = docs.select(F.struct(*docs.columns).alias("row"), of.alias("of"), key.alias("key")).join(blocks, "of")
    packed = B.pack_rows(placed.select((F.col("first") + F.pmod("key", "blocks")).cast("int").alias("block"), "row"))
    every_block = F.explode(F.sequence(F.col("first").cast("int"), (F.col("first") + F.col("blocks") - 1).cast("int"))).alias("block")
    told = stored(costs).join(blocks.withColumnRenamed("of", "lang"), "lang").select(every_block, "word", "gram", "cost")

    rest = docs.drop(text_col)
    schema = T.StructType([f for f in rest.schema if f.name.lower() not in ("perplexity", "threshold", "toxicity", "toxicity_limit", "keep")] + [T.StructField(c, T.DoubleType()) for c in ("perplexity", "toxicity")])

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({f.name: pa.array([], pa.null()) for f in schema})
        is_word = known["word"].to_numpy()

        def costs_of(mine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            grams, cost = known["gram"].to_numpy()[mine], known["cost"].to_numpy()[mine].astype(np.float64)
            at = np.argsort(grams)
            return grams[at], cost[at]

        (grams, cost), (words, odds) = costs_of(~is_word), costs_of(is_word)
        scored = []
        for some in _portions(table["data"].to_pylist(), np.arange(table.num_rows)):
            rows = B.rows_of(table.take(pa.array(some)))
            texts, out, toxicity = B.texts_of(rows, text_col), np.full(rows.num_rows, np.nan), np.zeros(rows.num_rows)
            for part in _portions(texts, np.arange(len(texts))):
                every, first = _grams([texts[i] for i in part], order)
                place, distinct = pd.factorize(every)
                total = np.r_[0, np.cumsum(cost[np.searchsorted(grams, distinct)][place])] if len(every) else np.zeros(1)
                size = np.diff(first)
                out[part[size > 0]] = np.exp(np.diff(total[first])[size > 0] / size[size > 0])
                if len(words):
                    every, first = _words([texts[i] for i in part])
                    at = np.minimum(np.searchsorted(words, every), len(words) - 1)
                    total = np.r_[0, np.cumsum(np.where(words[at] == every, odds[at], 0.0))]
                    toxicity[part] = np.diff(total[first]) / np.maximum(np.diff(first), 1)
            scored.append(B.with_results(rows, {"perplexity": pa.array(out, mask=np.isnan(out)), "toxicity": pa.array(toxicity)}, schema))
        return pa.concat_tables(scored)

    scored = stored(packed.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(B.trimmed(score), schema))
    known_good = scored.select(F.col(id_col).cast("long").alias("id"), of.alias("of"), "perplexity", "toxicity").join(good, "id")
    limits = {"threshold": "perplexity", "toxicity_limit": "toxicity"}
    held_out = [F.percentile_approx(F.when(F.col("use") == "held out", F.col(x)), quantile, 10000).alias(name) for name, x in limits.items()]
    limits = stored(known_good.groupBy("of").agg(*held_out))
    out = scored.withColumn("of", of).join(limits, "of", "left").drop("of")
    within = [F.coalesce(F.col(x) <= F.col(limit), F.lit(True)) for x, limit in (("perplexity", "threshold"), ("toxicity", "toxicity_limit"))]
    return out.withColumn("keep", within[0] & within[1])


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled as good text that isn't toxic."""
    return labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def toxic_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled as toxic."""
    return labels.where("toxic = 1").select("doc_id")


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its perplexity and toxicity under its language's models, their limits, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_documents(docs.select("doc_id", "lang", "text"), trusted_ids(labels), toxic=toxic_ids(labels))
