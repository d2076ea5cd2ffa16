"""Deal documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text. Splitters for that order come from a
sample in which a document's chance grows with its size, so ranges between them hold
about equally many bytes. A text that many documents share gets a range of its own, which
is divided by a hash of the id; other overfull ranges are divided by text. The ranges, whose
number is fixed and whose exact sizes are then known, are dealt to the shards, the largest first.
"""

from __future__ import annotations

import heapq

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.stored import stored


def _unit(*columns: str):
    """A hash of the columns as a number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / float(1 << 53)


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", ranges_per_shard: int = 128, samples_per_range: int = 8) -> DataFrame:
    """``id_col``, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and ``slot`` for each document.

    Shards hold nearly the same number of bytes. Equal texts stay together unless they
    would fill more than a quarter of a shard. Slots number a shard's documents from 0 without gaps. A null text is
    empty; a null id counts as one more id; repeated rows get a slot each; no documents, no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("crc"), _unit("text").alias("key")
    )
    rows = stored(rows)
    total = rows.agg(F.sum("size")).first()[0] or 0
    count = shards * ranges_per_shard
    usual = max(total, 1) / count
    drawn = rows.where(_unit("key", "id") * F.lit(usual / samples_per_range) < F.col("size")).select("key").distinct()
    keys = sorted(r.key for r in drawn.collect())  # about count * samples_per_range numbers, however large the table
    step = max(1, len(keys) // count)
    rows = Bucketizer(splits=[float("-inf"), *sorted({*keys[step::step], 2.0}), float("inf")], inputCol="key", outputCol="range").transform(rows)
    sizes = {r["range"]: r["bytes"] for r in rows.groupBy("range").agg(F.sum("size").alias("bytes")).collect()}
    overfull = [r for r, b in sizes.items() if b > 2 * usual]
    if overfull:
        # Texts that would fill a range, fewer than there are ranges, get one of their own, numbered below zero.
        per_key = rows.where(F.col("range").isin(overfull)).groupBy("range", "key").agg(F.sum("size").alias("bytes"))
        hot = [(r["key"], -1.0 - i, r["range"], r["bytes"]) for i, r in enumerate(per_key.where(F.col("bytes") > usual).orderBy("key").collect())]
        for _, own, found_in, size in hot:
            sizes[own], sizes[found_in] = size, sizes[found_in] - size
        owns = docs.sparkSession.createDataFrame([h[:2] for h in hot], "key double, own double")
        rows = rows.join(F.broadcast(owns), "key", "left").withColumn("range", F.coalesce("own", "range")).drop("own")
    parts = [(r, int(b / usual) + 1) for r, b in sizes.items() if b > 2 * usual]
    # A range of k times the usual size is divided in k parts: by id if it holds one text, else by text.
    divided = F.lit(0)
    if parts:
        many = F.create_map(*[F.lit(x) for pair in parts for x in pair])
        spread = F.when(F.col("range") < 0, _unit("id", "size", "key")).otherwise(_unit("key"))
        divided = F.floor(spread * F.coalesce(F.element_at(many, F.col("range")), F.lit(1)))
    rows = stored(rows.withColumn("part", divided.cast("int")))
    units = rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    # Parts of one text stay together unless they would fill more than a quarter of a shard.
    groups: dict[tuple, list] = {}
    for u in units:
        alone = u["range"] >= 0 or sizes[u["range"]] * 4 * shards > total
        groups.setdefault((u["range"], u["part"] if alone else -1), []).append(u)
    load, dealt = [(0, 0, s) for s in range(shards)], []
    for _, group in sorted(groups.items(), key=lambda g: (-sum(u["bytes"] for u in g[1]), g[0])):
        held, filled, shard = heapq.heappop(load)
        for u in group:
            dealt.append((u["range"], u["part"], shard, filled))
            held, filled = held + u["bytes"], filled + u["n"]
        heapq.heappush(load, (held, filled, shard))
    places = docs.sparkSession.createDataFrame(dealt, "range double, part int, shard int, before long")
    order = Window.partitionBy("range", "part").orderBy("key", "id")
    numbered = rows.withColumn("at", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(places), ["range", "part"]).select(  # a fixed number of ranges and their parts
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("before") + F.col("at")).alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes, each with its place in its shard."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
