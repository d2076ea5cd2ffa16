"""Exact search for the highest inner products, pruning whole blocks of vectors.

The terms of a vector are its dimensions, in whole numbers. A block is a range of rows in
order of their ids; with it go the highest and lowest weight of each term. For one query
these give an upper bound on every score in the block. A query takes the blocks from the
highest bound down and scores them from their forward index, the block's rows, until the
next bound falls below its k-th best score. What is left out can't be among the best k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.stored import stored

_FOUND = "query_id long, vec_id long, score long"
_EXACT = float(1 << 53)  # below this, sums in double precision are exact


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, terms): each component as floor(scale * x), x as double.

    Vectors that are null or hold null or non-finite components are left out, as are rows
    without an id. Of rows with the same id the one with the smallest terms counts.
    """
    column = F.col(vector_col)
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform(column, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    named = vectors.where(F.col(id_col).isNotNull() & column.isNotNull()).where(good)
    return named.select(F.col(id_col).cast("long").alias("id"), terms.alias("terms")).groupBy("id").agg(F.min("terms").alias("terms"))


def _matrix(terms: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; a vector shorter than ``width`` lacks the last terms, which count as zero."""
    rows = terms.to_numpy()
    out = np.zeros((len(rows), width), np.int64)
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def best_in_blocks(ids: np.ndarray, terms: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the ``k`` best rows for each query; rows come in order of ids.

    A query's own row, that with its id, isn't a candidate. Ties go to the smaller id.
    """
    starts = np.arange(0, len(ids), block)
    high, low = np.maximum.reduceat(terms, starts), np.minimum.reduceat(terms, starts)
    largest = max(1, int(np.abs(terms).max(initial=0))) * max(1, int(np.abs(queries).max(initial=0))) * terms.shape[1]
    kind = np.float64 if largest < _EXACT else np.int64  # the products of doubles are much faster
    terms, queries, high, low = (x.astype(kind) for x in (terms, queries, high, low))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for own, query, bound, blocks in zip(query_ids, queries, bounds, order):
        best_ids, best = np.empty(0, np.int64), np.empty(0, kind)
        for b in blocks:
            if len(best) == k and bound[b] < best[-1]:
                break
            part = slice(starts[b], starts[b] + block)
            scores, names = terms[part] @ query, ids[part]
            keep = names != own
            if len(best) == k:
                keep &= scores >= best[-1]
            if keep.any():
                best, best_ids = np.r_[best, scores[keep]], np.r_[best_ids, names[keep]]
                top = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[top], best_ids[top]
        found.append((np.full(len(best), own), best_ids, best.astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def top_scores(
    vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", block: int = 256, shard_rows: int = 8192, query_rows: int = 4096
) -> DataFrame:
    """The ``k`` highest integer inner products of each row where ``is_query`` holds with all other rows.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    id. With ``k`` or fewer other rows all are returned. A vector shorter than another counts
    as having zeros at the end. Scores must fit 64 bits.

    Rows are dealt by id ranges into shards of about ``shard_rows``, each searched for up to
    ``query_rows`` queries at a time, so memory follows these two and not the table.
    """
    rows = stored(whole_vectors(vectors, id_col, vector_col, scale))
    ranges = max(1, math.ceil(rows.count() / shard_rows))
    rows = stored(rows.repartitionByRange(ranges, "id").withColumn("shard", F.spark_partition_id()))
    size = rows.agg(F.max("shard").alias("last"), F.max(F.size("terms")).alias("width")).first()
    width = max(1, size["width"] or 0)
    queries = rows.select(F.col("id").alias(id_col), "terms").where(is_query).withColumnRenamed(id_col, "id")
    groups = max(1, math.ceil(queries.count() / query_rows))
    each = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    documents = rows.withColumn("queries", each(groups - 1))
    asked = queries.withColumn("queries", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("shard", each(size["last"] or 0))

    def search(own: pa.Table, table: pa.Table) -> pa.Table:
        own = own.sort_by("id")
        parts = (own["id"].to_numpy(), _matrix(own["terms"], width), table["id"].to_numpy(), _matrix(table["terms"], width))
        found = best_in_blocks(*parts, k, block) if own.num_rows and table.num_rows else (np.empty(0, np.int64),) * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    found = documents.groupBy("shard", "queries").cogroup(asked.groupBy("shard", "queries")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest integer inner product for every fiftieth one."""
    return top_scores(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
