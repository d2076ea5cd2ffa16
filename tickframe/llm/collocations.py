"""Find phrases whose words belong together, by joining sorted relations of occurrences.

A relation says where phrases of one length occur: (position, phrase), sorted by position,
with a gap between positions wherever a phrase may not run on. It is stored in blocks of
whole texts. To get phrases of the next length, a block merge-joins its relation with that
of single words at the adjacent position; the groups of all blocks are counted together,
and the relation keeps only occurrences of frequent ones. So each length starts from what
was frequent before, and no step holds more than a block or its share of the groups.

Words and phrases have numbers. The phrase made of phrase p and word w is the pair
p * (number of words) + w, so counts never rest on hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.blocks import trimmed
from tickframe.llm.stored import stored

BLOCK_BYTES = 8 << 20
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_PLAIN = bytes.maketrans(_UPPER + _BREAKS + b"\t", _LOWER + b"\n" * len(_BREAKS) + b" ")
_TEXTS = "block long, langs array<string>, words array<string>, counts array<long>, at binary, code binary"
_RELATION = "block long, at binary, word binary, start binary, phrase binary"
_GROUPS = "bucket int, block long, pair binary, n binary"
_FREQUENT = "block long, pair binary, phrase binary, n binary"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences; close for sorted values."""
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def occurrences(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Position, word and number of the text for every word of the texts.

    A-Z become lower case. Neighbours within a piece have adjacent positions; punctuation,
    line breaks and ends of texts leave a gap.
    """
    joined = np.frombuffer(b"\n".join(texts).translate(_PLAIN), np.uint8)
    breaks, inside = joined == 10, (joined != 10) & (joined != 32)
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    piece = np.cumsum(breaks, dtype=np.int32)[starts]
    at = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined[inside])])
    first = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return at, words, np.searchsorted(first, starts, side="right") - 1


def _in_blocks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[list[str], list[bytes]]]:
    langs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
    share = np.cumsum([len(t) for t in texts]) // size
    cuts = np.flatnonzero(np.diff(share)) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(texts)]):
        yield langs[a:b], texts[a:b]


def text_blocks(docs: DataFrame, text_col: str, part_col: str, block_bytes: int) -> DataFrame:
    """Blocks of texts: their distinct words with counts, and position and word of each occurrence."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for langs, texts in _in_blocks(batch, block_bytes) if batch.num_rows else ():
                at, words, text = occurrences(texts)
                if not len(at):
                    continue
                words = words.dictionary_encode()
                names, lang = np.unique(langs, return_inverse=True)
                pair = lang[text] * len(words.dictionary) + words.indices.to_numpy()
                pairs, code, counts = np.unique(pair, return_inverse=True, return_counts=True)
                own = words.dictionary.take(pa.array(pairs % len(words.dictionary))).cast(pa.large_string()).cast(pa.string())
                columns = [[block], [names[pairs // len(words.dictionary)].tolist()], [own.to_pylist()], [counts.tolist()], [_packed(at)], [_packed(code)]]
                block += 1
                types = (pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "langs", "words", "counts", "at", "code"])

    part = F.coalesce(F.col(part_col).cast("string"), F.lit("und"))
    return docs.select(part, F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(read, _TEXTS)


def _relation(block: int, at: np.ndarray, word: np.ndarray, start: np.ndarray, phrase: np.ndarray) -> pa.Table:
    values = [pa.array([block], pa.int64()), *(pa.array([_packed(x)], pa.binary()) for x in (at, word, start, phrase))]
    return pa.Table.from_arrays(values, names=["block", "at", "word", "start", "phrase"])


def _none(names: str) -> pa.Table:
    fields = [f.split() for f in names.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in fields]).empty_table()


def frequent_words(texts: pa.Table, known: pa.Table) -> pa.Table:
    """The relation of one block's frequent words; as phrases they are of length one."""
    if not texts.num_rows or not known.num_rows:
        return _none(_RELATION)
    number = np.full(len(texts["words"][0]), -1, np.int64)
    number[known["place"].to_numpy()] = known["word_id"].to_numpy()
    at, word = _unpacked(texts["at"][0].as_py()), number[_unpacked(texts["code"][0].as_py())]
    at, word = at[word >= 0], word[word >= 0]
    return _relation(texts["block"][0].as_py(), at, word, at, word)


def _longer(row: dict[str, bytes], length: int, words: int) -> tuple[np.ndarray, ...]:
    """Merge-join of phrases of ``length`` with the words right after them: words, starts and pairs."""
    at, word, start, phrase = (_unpacked(row[c]) for c in ("at", "word", "start", "phrase"))
    after = np.searchsorted(at, start + length)
    after[after == len(at)] = 0
    adjacent = at[after] == start + length if len(at) else np.zeros(len(start), bool)
    return at, word, start[adjacent], phrase[adjacent] * words + word[after[adjacent]]


def _groups(relation: DataFrame, length: int, words: int, buckets: int) -> DataFrame:
    """Each block's distinct phrases of the next length with their counts, dealt over ``buckets``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, counts = np.unique(_longer(row, length, words)[3], return_counts=True)
                bucket = ((pairs.astype(np.uint64) * _ODD) >> np.uint64(33)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
                columns = [[int(bucket[p[0]]) for p in parts], [row["block"]] * len(parts), [_packed(pairs[p]) for p in parts], [_packed(counts[p]) for p in parts]]
                types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "block", "pair", "n"])

    return relation.mapInArrow(count, _GROUPS)


def frequent_groups(groups: DataFrame, least: int, buckets: int) -> DataFrame:
    """Frequent phrases with new numbers: to each block its own, and all of them, with counts, as block -1."""

    def add(table: pa.Table) -> pa.Table:
        parts = [_unpacked(x.as_py()) for x in table["pair"]]
        every, counts = np.concatenate(parts), np.concatenate([_unpacked(x.as_py()) for x in table["n"]])
        order = np.argsort(every, kind="stable")
        starts = np.flatnonzero(np.diff(every[order], prepend=-1))
        total = np.add.reduceat(counts[order], starts)
        often = total >= least
        number = np.where(often, (np.cumsum(often) - 1) * buckets + table["bucket"][0].as_py(), -1)
        own = np.empty(len(every), np.int64)
        own[order] = np.repeat(number, np.diff(np.r_[starts, len(every)]))
        rows = [(-1, every[order][starts][often], number[often], total[often])] if often.any() else []
        for block, pairs, found in zip(table["block"].to_pylist(), parts, np.split(own, np.cumsum([len(p) for p in parts])[:-1])):
            if (found >= 0).any():
                rows.append((block, pairs[found >= 0], found[found >= 0], None))
        columns = [[r[0] for r in rows], *([None if r[i] is None else _packed(r[i]) for r in rows] for i in (1, 2, 3))]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.binary()] * 3))], names=["block", "pair", "phrase", "n"])

    return groups.groupBy("bucket").applyInArrow(trimmed(add), _FREQUENT)


def _extended(relation: DataFrame, frequent: DataFrame, length: int, words: int) -> DataFrame:
    """The relation of frequent phrases one word longer than ``length``."""

    def keep(rows: pa.Table, known: pa.Table) -> pa.Table:
        if not rows.num_rows or not known.num_rows:
            return _none(_RELATION)
        row = rows.to_pylist()[0]
        at, word, start, pair = _longer(row, length, words)
        pairs = np.concatenate([_unpacked(x.as_py()) for x in known["pair"]])
        order = np.argsort(pairs)
        place = np.searchsorted(pairs[order], pair)
        place[place == len(pairs)] = 0
        found = pairs[order][place] == pair
        phrase = np.concatenate([_unpacked(x.as_py()) for x in known["phrase"]])[order][place[found]]
        return _relation(row["block"], at, word, start[found], phrase)

    return relation.groupBy("block").cogroup(frequent.where("block >= 0").groupBy("block")).applyInArrow(trimmed(keep), _RELATION)


def _phrase_rows(frequent: DataFrame, words: int) -> DataFrame:
    """Frequent phrases as rows: phrase, the phrase without its last word (head), the last word, count."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair, phrase, n = (_unpacked(row[c]) for c in ("pair", "phrase", "n"))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (phrase, pair // words, pair % words, n)], names=["phrase_id", "head", "word_id", "n"])

    return frequent.where("block = -1").mapInArrow(spread, "phrase_id long, head long, word_id long, n long")


def _numbered(words: DataFrame, buckets: int = 64) -> DataFrame:
    """``words`` with numbers that are small and distinct, given in each of ``buckets`` by itself."""
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(buckets))
    row = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return words.withColumn("bucket", bucket).withColumn("word_id", (row - 1) * buckets + F.col("bucket")).drop("bucket")


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text_col: str = "text", part_col: str = "lang", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times in a language, and all word counts.

    The first has ``lang``, ``words`` (an array) and ``n``, the second ``lang`` and ``n``. A null
    language is ``und``, a null text is empty. Repeated rows count as often as they are there.
    """
    texts = stored(text_blocks(docs, text_col, part_col, block_bytes))
    own = texts.select("block", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "w"))
    own = own.select("block", "place", F.col("w.langs").alias("lang"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = stored(own.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    single = stored(_numbered(counts.where(F.col("n") >= least)))
    words = (single.agg(F.max("word_id")).first()[0] or 0) + 1
    buckets = max(1, math.ceil((counts.agg(F.sum("n")).first()[0] or 0) / (4 << 20)))
    known = own.join(single.select("lang", "word", "word_id"), ["lang", "word"]).select(F.col("block").alias("owner"), "place", "word_id")
    relation = texts.select("block", "words", "at", "code").groupBy("block").cogroup(known.groupBy("owner")).applyInArrow(trimmed(frequent_words), _RELATION)
    relation = stored(relation)

    phrases = [single.select("lang", F.array("word").alias("words"), "n", F.col("word_id").alias("phrase_id"))]
    for length in range(1, longest):
        frequent = stored(frequent_groups(_groups(relation, length, words, buckets), least, buckets))
        heads = phrases[-1].select("lang", "words", F.col("phrase_id").alias("head"))
        rows = _phrase_rows(frequent, words).join(heads, "head").join(single.select("word", "word_id"), "word_id")
        phrases.append(stored(rows.select("lang", F.concat("words", F.array("word")).alias("words"), "n", "phrase_id")))
        if length < longest - 1:
            relation = stored(_extended(relation, frequent, length, words))
    found = phrases[0]
    for longer in phrases[1:]:
        found = found.unionByName(longer)
    return found.drop("phrase_id"), sizes


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(phrases: DataFrame, sizes: DataFrame, top: int = 2000, share: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how rarely their parts occur apart.

    With a the phrase's count and l and r those of its parts, a cut scores
    floor(2000000 * a / (l + r)); the lowest cut counts, of equal ones the first. A phrase
    inside a longer frequent one that has at least ``share`` percent of its count is left out.
    """
    known = stored(phrases.select("lang", _text(F.col("words")).alias("phrase"), "words", "n"))
    several = known.where("size(words) > 1")
    part = lambda side: known.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("n").alias(side))
    cuts = several.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _text(F.expr("slice(words, 1, k)")).alias("l_part"), _text(F.expr("slice(words, k + 1, size(words))")).alias("r_part"))
    # Decimals, as the product can pass 64 bits.
    score = F.expr("(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0))) DIV CAST(l + r AS DECIMAL(19,0))")
    scored = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    longer = several.where("size(words) > 2").select("lang", "n", F.explode(inner).alias("inner"))
    longer = longer.groupBy("lang", _text(F.col("inner")).alias("phrase")).agg(F.max("n").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * share))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best))
    # First in portions, so that no task sorts all phrases of a language.
    portion = alone.withColumn("portion", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", rank("lang", "portion")).where(F.col("rank") <= top)
    ranked = portion.withColumn("rank", rank("lang")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of two to four words in each language of the documents."""
    found, sizes = frequent_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return collocations(found, sizes)
