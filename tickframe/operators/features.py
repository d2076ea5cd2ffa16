"""Time-series features over each product's hourly candle history.

Windows count rows, not hours, so they reach across gaps, and are always
partitioned by product. The history has one row per product and hour, so a
product's partition is bounded by its covered time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.candles import hourly


def rolling_features(history: DataFrame, window: int = 24) -> DataFrame:
    """One-step return, simple moving average and return volatility per hourly candle."""
    by_time = Window.partitionBy("product_id").orderBy("time")
    frame = by_time.rowsBetween(-(window - 1), Window.currentRow)
    h = hourly(history).select("product_id", "time", "close")
    with_ret = h.withColumn("ret_1", F.try_divide(F.col("close"), F.lag("close").over(by_time)) - 1)
    return with_ret.select(
        "product_id", "time", "close", "ret_1",
        F.when(F.count("close").over(frame) == window, F.avg("close").over(frame)).alias("sma_24"),
        F.when(F.count("ret_1").over(frame) == window, F.stddev_samp("ret_1").over(frame)).alias("vol_24"),
    )


EWMA_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("ema", T.DoubleType()),
])


def ewma_close(history: DataFrame, alpha: float = 2.0 / 25.0) -> DataFrame:
    """Recursive exponentially weighted average of the close per product.

    ema(first) = close; ema(t) = alpha * close(t) + (1 - alpha) * ema(t - 1).
    The recursion has no stable closed form over a window frame, so it runs
    per product in pandas over that product's hourly candles, which the
    covered time bounds (about 8,760 rows a year).
    """

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time", kind="mergesort")
        ema = pdf["close"].ewm(alpha=alpha, adjust=False).mean()
        return pd.DataFrame({
            "product_id": pdf["product_id"].to_numpy(),
            "time": pdf["time"].to_numpy(),
            "close": pdf["close"].to_numpy(),
            "ema": ema.to_numpy(),
        })

    return (
        hourly(history)
        .select("product_id", "time", "close")
        .groupBy("product_id")
        .applyInPandas(smooth, EWMA_SCHEMA)
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each product's hourly close."""
    by_time = Window.partitionBy("product_id").orderBy("time")
    running = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hourly(history).select("product_id", "time", "close")
    dd = h.withColumn("_peak", F.max("close").over(running)).withColumn(
        "_dd", F.try_divide(F.col("close"), F.col("_peak")) - 1
    )
    trough = dd.groupBy("product_id").agg(
        F.min_by(F.struct("time", "_peak", "_dd"), F.struct("_dd", "time")).alias("t")
    ).select("product_id", F.col("t.time").alias("trough_time"), F.col("t._peak").alias("_trough_peak"),
             F.col("t._dd").alias("max_drawdown"))
    peaks = (
        h.join(trough, "product_id")
        .where((F.col("time") <= F.col("trough_time")) & (F.col("close") == F.col("_trough_peak")))
        .groupBy("product_id")
        .agg(F.min("time").alias("peak_time"))
    )
    return trough.join(peaks, "product_id").select("product_id", "max_drawdown", "peak_time", "trough_time")


def enriched_features(labelled: DataFrame, history: DataFrame, imbalance: DataFrame, ticks: DataFrame) -> DataFrame:
    """The labelled candles with momentum, volatility, order flow and quoted spread as features.

    One row per labelled candle. Order flow and spread are those of the candle's own hour;
    a source that has nothing for it gives null. No target is among the columns.
    """
    rolling = rolling_features(history).withColumn("sma_ratio", F.when(F.col("sma_24") != 0, F.col("close") / F.col("sma_24")))
    quoted = ticks.where(F.col("ask") >= F.col("bid")).groupBy("product_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.avg(F.lit(10000.0) * (F.col("ask") - F.col("bid")) / F.col("price")).alias("spread_bps")
    )
    rows = labelled.select("product_id", "time", F.date_trunc("hour", "time").alias("hour"), F.col("target_up").alias("label"))
    return (
        rows.join(rolling.select("product_id", "time", "ret_1", "sma_ratio", "vol_24"), ["product_id", "time"], "left")
        .join(imbalance.select("product_id", "hour", "imbalance"), ["product_id", "hour"], "left")
        .join(quoted, ["product_id", "hour"], "left")
        .select("product_id", "time", "ret_1", "sma_ratio", "vol_24", "imbalance", "spread_bps", "label")
    )
