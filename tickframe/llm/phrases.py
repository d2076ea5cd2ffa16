"""Find benchmark passages in documents with a positional inverted index.

The index holds a posting (document, position) for every occurrence of a word that any
benchmark item uses. A phrase is looked up from its rarest words: their lists, each moved
by the word's place in the phrase, are intersected on (document, start), and only what
survives is held against the lists of the remaining words. All of it is joins and
aggregations; the texts are read and split once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.stored import stored

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case; null gives none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.array_remove(F.split(low, _BREAKS), ""), F.array().cast("array<string>"))


def phrase_windows(items: DataFrame, length: int, id_col: str = "item_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Distinct windows (window, size, place, word, term), and which items have them (item, window).

    ``window`` and ``term`` are numbers for the window and the word. An item with fewer than
    ``length`` words, but any, is one window. Items without an id or without words have none.
    """
    own = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where("size(words) > 0")
    cut = stored(own.select("item", F.explode(F.expr(f"transform(sequence(1, greatest(1, size(words) - {length - 1})), i -> slice(words, i, {length}))")).alias("words")).distinct())
    numbered = stored(cut.select("words").distinct().withColumn("window", F.monotonically_increasing_id()))
    spread = numbered.select("window", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    terms = stored(spread.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    return stored(spread.join(terms, "word")), cut.join(numbered, "words").select("item", "window")


def posting_index(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings (doc, position, term) of the words that ``windows`` hold.

    ``doc`` numbers the rows of ``docs``. One more posting per row, without a term, has the
    row's id (``id``) and, as its position, the number of words.
    """
    tokens = docs.select(
        F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), F.concat(words(F.col(text_col)), F.array(F.lit(None).cast("string"))).alias("words")
    ).select("doc", "id", F.posexplode("words").alias("position", "word"))
    found = tokens.join(stored(windows.select("word", "term").distinct()), "word", "left").where("term IS NOT NULL OR word IS NULL")
    return stored(found.select("doc", "position", "term", F.when(F.col("word").isNull(), F.col("id")).alias("id")))


def phrase_matches(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Exact occurrences (window, doc, start, size) of ``windows``, from their rarest words on.

    The list of a window's rarest word gives the candidates, that of the next one leaves few
    of them, and only those are held against the lists of all other words.
    """
    postings = index.where("term IS NOT NULL").select("doc", "position", "term")
    order = Window.partitionBy("window").orderBy("count", "place")
    ranked = windows.join(postings.groupBy("term").count(), "term", "left").na.fill(0, ["count"]).withColumn("rank", F.row_number().over(order))
    ranked = stored(ranked.select("window", "size", "place", "term", "rank"))
    starts = postings.join(ranked.where("rank = 1"), "term").select("window", "doc", (F.col("position") - F.col("place")).alias("start"), "size").where("start >= 0")

    def expected(found: DataFrame, of: DataFrame) -> DataFrame:
        """Where the words ``of`` the windows must stand if what was ``found`` is an occurrence."""
        return found.join(of.drop("size"), "window").select("window", "doc", "start", "size", (F.col("start") + F.col("place")).alias("position"), "term")

    second = ranked.where("rank = 2")
    lists = postings.join(stored(second.select("term").distinct()), "term", "left_semi")
    likely = expected(starts, second).join(lists, ["doc", "position", "term"]).select("window", "doc", "start", "size")
    likely = stored(likely.unionByName(starts.where("size = 1")))
    near = postings.join(stored(likely.select("doc").distinct()), "doc", "left_semi")
    rest = expected(likely, ranked.where("rank > 2")).join(near, ["doc", "position", "term"])
    whole = rest.groupBy("window", "doc", "start", "size").count().where("count = size - 2").drop("count")
    return whole.unionByName(likely.where("size <= 2"))


def proximity_matches(index: DataFrame, windows: DataFrame, within: int) -> DataFrame:
    """Places (window, doc, position of the rarest word) around which all distinct words of a
    window occur, in any order, at most ``within`` words away."""
    postings = index.where("term IS NOT NULL").select("doc", "position", "term")
    terms = windows.select("window", "term").distinct()
    order = Window.partitionBy("window").orderBy("count", "term")
    ranked = terms.join(postings.groupBy("term").count(), "term", "left").na.fill(0, ["count"]).withColumn("rank", F.row_number().over(order))
    ranked = stored(ranked.withColumn("terms", F.count("*").over(Window.partitionBy("window"))).drop("count"))
    block = F.floor(F.col("position") / (within + 1))
    anchors = postings.join(ranked.where("rank = 1").select("term", "window", "terms"), "term").select("window", "doc", "terms", F.col("position").alias("at"))
    near = anchors.withColumn("block", F.explode(F.expr(f"sequence(floor(at / {within + 1}) - 1, floor(at / {within + 1}) + 1)")))
    near = near.join(ranked.select("window", "term"), "window").join(postings.withColumn("block", block), ["doc", "block", "term"])
    near = near.where(F.abs(F.col("position") - F.col("at")) <= within)
    return near.groupBy("window", "doc", "at", "terms").agg(F.count_distinct("term").alias("n")).where("n = terms").select("window", "doc", F.col("at").alias("position"))


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For each row of ``docs``: ``n_words``, ``n_hit`` (words inside any window of ``length``
    benchmark words) and ``items`` (ids, as sorted strings, of the items whose windows occur).

    Null and empty texts have no words. Repeated rows and null ids get a row each.
    """
    windows, of_items = phrase_windows(benchmark, length, item_id, item_text)
    index = posting_index(docs, windows, id_col, text_col)
    found = stored(phrase_matches(index, windows))
    hit = found.select("doc", F.explode(F.expr("sequence(start, start + size - 1)")).alias("position")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    items = found.select("doc", "window").distinct().join(of_items, "window").groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    rows = index.where("term IS NULL").select("doc", F.col("id").alias(id_col), F.col("position").cast("long").alias("n_words"))
    return rows.join(hit.join(items, "doc"), "doc", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in passages of ten benchmark words, and of which items."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
