"""Order-dependent operators that stay safe on skewed keys.

A window partitioned by product alone sends every row of a product to one task;
with one product holding a third of the rows that task is the whole job. These
helpers cut each product's order into time or id buckets, do the row-level
work inside (product, bucket) groups, and stitch bucket boundaries together
through a per-bucket summary whose size grows with the time span, not with
the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_gaps(df: DataFrame, key: str, time_col: str, threshold_seconds: float) -> DataFrame:
    """Gaps longer than ``threshold_seconds`` between consecutive ``time_col`` values per key.

    With buckets exactly as wide as the threshold, two values in one bucket are
    always closer than the threshold, so every qualifying gap runs from the
    last value of one non-empty bucket to the first value of the next one.
    Partial aggregation per (key, bucket) keeps hot keys cheap.

    Returns columns: key, gap_start, gap_end.
    """
    width = int(round(threshold_seconds * 1_000_000))
    t = F.unix_micros(F.col(time_col))
    buckets = (
        df.select(F.col(key), t.alias("_t"))
        .where(F.col("_t").isNotNull())
        .groupBy(key, F.floor(F.col("_t") / F.lit(width)).alias("_b"))
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    )
    w = Window.partitionBy(key).orderBy("_b")
    linked = buckets.withColumn("_prev_last", F.lag("_last").over(w))
    return linked.where((F.col("_first") - F.col("_prev_last")) > F.lit(width)).select(
        F.col(key),
        F.timestamp_micros("_prev_last").alias("gap_start"),
        F.timestamp_micros("_first").alias("gap_end"),
    )


def bucketed_lag(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    bucket: Column,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the previous row per key in ``order_cols`` order.

    ``bucket`` must be monotone in the order (for instance the day of the first
    order column). Rows are ordered inside (key, bucket); the first row of a
    bucket takes the last value of the nearest earlier non-empty bucket.
    """
    order = [F.col(c) for c in order_cols]
    inner = Window.partitionBy(key, "_bk").orderBy(*order)
    staged = (
        df.withColumn("_bk", bucket)
        .withColumn("_rn", F.row_number().over(inner))
        .withColumn("_lag", F.lag(value_col).over(inner))
    )
    last = staged.groupBy(key, "_bk").agg(
        F.max_by(F.col(value_col), F.struct(*order)).alias("_last")
    )
    between = Window.partitionBy(key).orderBy("_bk")
    carried = last.select(key, "_bk", F.lag("_last").over(between).alias("_carry"))
    joined = staged.join(carried, on=[key, "_bk"], how="left")
    return joined.withColumn(
        out_col, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    ).drop("_bk", "_rn", "_lag", "_carry")


def running_total(df: DataFrame, key: str, time_col: str, bucket: Column, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over the key's rows at or before this row's ``time_col``.

    Rows of one time count together. ``bucket`` must be monotone in ``time_col``; rows are
    summed inside (key, bucket), and totals of earlier buckets are carried over.
    """
    staged = df.withColumn("_bk", bucket)
    totals = staged.groupBy(key, "_bk").agg(F.sum(value_col).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(key, "_bk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    inner = Window.partitionBy(key, "_bk").orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = staged.withColumn("_inner", F.sum(value_col).over(inner))
    return summed.join(carried, [key, "_bk"]).withColumn(out_col, F.col("_carry") + F.col("_inner")).drop("_bk", "_carry", "_inner")
