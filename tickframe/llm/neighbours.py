"""Nearest neighbours of query vectors among all vectors, by a graph index for each shard."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.stored import stored
from tickframe.llm.vector_graph import Graph, build_graph

_INDEX = "shard int, size int, vectors binary, edges binary, entries binary, members binary"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) where the vector isn't null, empty or zero, and has only finite numbers."""
    column = F.col(vector_col)
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(column, lambda x: x != 0)
    return vectors.where(F.col(id_col).isNotNull() & column.isNotNull()).where(good).select(F.col(id_col).cast("long").alias("id"), column.cast("array<float>").alias("vector"))


def build_index(vectors: DataFrame, k: int, shard_size: int = 8192) -> tuple[DataFrame, int]:
    """A row per shard, and their number. A row has its distinct vectors, their graph, and for each the smallest k + 1 ids that have it.

    More ids of one vector can't be among the k nearest of anything, so this loses nothing.
    """
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = vectors.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = stored(distinct)
    shards = max(1, math.ceil(distinct.count() / shard_size))

    def build(table: pa.Table) -> pa.Table:
        points = np.stack([np.asarray(v, np.float32) for v in table["vector"].to_numpy()])
        graph = build_graph(points)
        members = np.full((len(points), k + 1), -1, np.int64)
        for row, ids in zip(members, table["ids"].to_numpy()):
            row[: len(ids)] = ids
        row = {"shard": table["shard"][0].as_py(), "size": len(points), "vectors": points.tobytes(), "edges": graph.edges.astype(np.int32).tobytes()}
        return pa.Table.from_pylist(
            [row | {"entries": graph.entries.astype(np.int32).tobytes(), "members": members.tobytes()}],
            schema=pa.schema([("shard", pa.int32()), ("size", pa.int32()), *((c, pa.binary()) for c in ("vectors", "edges", "entries", "members"))]),
        )

    by_shard = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return stored(by_shard.groupBy("shard").applyInArrow(build, _INDEX)), shards


def nearest(vectors: DataFrame, is_query, k: int = 10, beam: int = 96, id_col: str = "vec_id", vector_col: str = "embedding", shard_size: int = 8192, query_block: int = 50_000) -> DataFrame:
    """The ``k`` nearest found of all other vectors for the rows where ``is_query`` holds.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the Euclidean distance in
    double precision. Ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite numbers take no part, nor do those whose length isn't the most frequent one.
    With ``k`` or fewer other vectors all are returned; ids are taken to be distinct.
    """
    good = stored(usable(vectors, id_col, vector_col))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("vector") == usual["n"])
    index, shards = build_index(good, k, shard_size)
    queries = good.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    blocks = max(1, math.ceil(queries.count() / query_block))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(own: pa.Table, table: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if own.num_rows and table.num_rows:
            row = own.to_pylist()[0]
            take = lambda name, kind: np.frombuffer(row[name], kind).reshape(row["size"], -1)
            graph = Graph(take("vectors", np.float32), take("edges", np.int32), np.frombuffer(row["entries"], np.int32))
            members = take("members", np.int64)
            points = np.stack([np.asarray(v, np.float32) for v in table["vector"].to_numpy()])
            for query, point, met in zip(table["id"].to_pylist(), points.astype(np.float64), graph.search(points, beam)):
                met = met[met >= 0]
                far = np.sqrt(((graph.vectors[met].astype(np.float64) - point) ** 2).sum(1))
                ids, far = members[met].ravel(), np.repeat(far, members.shape[1])
                real = (ids >= 0) & (ids != query)
                ids, far = ids[real], far[real]
                best = np.lexsort((ids, far))[:k]
                out += zip([query] * len(best), ids[best].tolist(), far[best].tolist())
        query, ids, far = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(far, pa.float64())})

    found = copies.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
