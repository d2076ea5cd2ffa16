"""Trade feed: de-duplication, candles built from prints, and feed-quality reports.

The trade feed is the largest table and one product holds a large share of it,
so every operator here either aggregates with map-side partial aggregation on
product and time bucket, or de-duplicates on (product_id, trade_id), which
spreads a hot product evenly over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import floor_time
from tickframe.session import checkpoint_root
from tickframe.operators.ordered import bucketed_gaps

# The hash aggregations of one task hold about this many trades, at some hundred bytes each.
TRADES_PER_TASK = 500_000

TRADE_COLUMNS = ["trade_id", "product_id", "ts", "price", "size", "side", "received_at"]


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per trade; rows equal in (product_id, trade_id) are copies of one landing."""
    return trades.dropDuplicates(["product_id", "trade_id"]).select(*TRADE_COLUMNS)


def priced_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades with a usable price (above zero and not NaN).

    Copies of a trade are identical rows, so filtering before de-duplication
    keeps the same trades; it lets the price filter reach the Parquet scan and
    keeps unusable prints out of the shuffle.
    """
    return dedupe_trades(trades.where((F.col("price") > 0) & ~F.isnan("price")))


def _candle_aggs(order):
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


CANDLE_OUT = ["product_id", "time", "open", "high", "low", "close", "volume", "trades"]


def trade_candles(trades: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """OHLCV candles of ``width_seconds`` per product from the trade feed.

    Open and close are the prices of the earliest and latest trade by
    (ts, trade_id); buckets are epoch-aligned and keyed by their start; empty
    buckets give no row; a late trade counts in the bucket of its ts.

    Plan: one hash shuffle on (product, bucket, ts), which spreads a hot
    product evenly because timestamps are nearly unique. Inside it, copies are
    dropped (identical rows share every key) and each timestamp keeps its
    first and last print by trade id; the bucket roll-up then orders by ts
    alone. Every ordering key is a single long, so all steps are hash
    aggregations with map-side partial results, and no step sorts the feed.
    The number of tasks follows the number of trades, so a longer feed takes
    more tasks and not more memory in each; a short one is left to Spark.
    """
    tasks = math.ceil(trades.count() / TRADES_PER_TASK)
    tasks = [tasks] if tasks > trades.sparkSession.sparkContext.defaultParallelism else []
    staged = (
        trades.where((F.col("price") > 0) & ~F.isnan("price"))
        .select("product_id", "trade_id", "ts", "price", "size",
                floor_time(F.col("ts"), width_seconds).alias("time"))
        .repartition(*tasks, "product_id", "time", "ts")
        .dropDuplicates(["product_id", "time", "ts", "trade_id"])
    )
    per_ts = staged.groupBy("product_id", "time", "ts").agg(
        F.min_by("price", "trade_id").alias("_first"),
        F.max_by("price", "trade_id").alias("_last"),
        F.max("price").alias("_high"),
        F.min("price").alias("_low"),
        F.sum("size").alias("_volume"),
        F.count(F.lit(1)).alias("_trades"),
    )
    return (
        per_ts.groupBy("product_id", "time")
        .agg(
            F.min_by("_first", "ts").alias("open"),
            F.max("_high").alias("high"),
            F.min("_low").alias("low"),
            F.max_by("_last", "ts").alias("close"),
            F.sum("_volume").alias("volume"),
            F.sum("_trades").alias("trades"),
        )
        .select(*CANDLE_OUT)
    )


def roll_up_candles(candles: DataFrame, width_seconds: int) -> DataFrame:
    """Merge candles into wider epoch-aligned buckets (the width must be a multiple)."""
    return (
        candles.groupBy("product_id", floor_time(F.col("time"), width_seconds).alias("_t"))
        .agg(
            F.min_by("open", F.col("time")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.col("time")).alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
        )
        .withColumnRenamed("_t", "time")
        .select(*CANDLE_OUT)
    )


def trade_candles_widths(trades: DataFrame, widths=(300, 3600, 86400)) -> DataFrame:
    """Candles at several widths in one job.

    The trade feed is aggregated once, at the finest width; every wider width is
    rolled up from the width below it, which is exact for OHLC because buckets
    nest, and reads a table far smaller than the feed.
    """
    widths = sorted(widths)
    for wider, finer in zip(widths[1:], widths[:-1]):
        if wider % finer:
            raise ValueError(f"width {wider} is not a multiple of {finer}")
    # The finest candles feed every wider width; a reliable checkpoint in the
    # shared folder computes them once instead of once per output branch, and
    # they are far smaller than the feed.
    checkpoint_root(trades.sparkSession)
    level = trade_candles(trades, widths[0]).checkpoint(eager=True)
    out = [level.select(F.lit(widths[0]).alias("width"), *CANDLE_OUT)]
    for w in widths[1:]:
        level = roll_up_candles(level, w)
        out.append(level.select(F.lit(w).alias("width"), *CANDLE_OUT))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.select("product_id", F.col("width").cast("int"), *CANDLE_OUT[1:])


def trade_sequence_gaps(trades: DataFrame, bucket_ids: int = 1 << 20) -> DataFrame:
    """Holes in each product's trade id sequence, the trace of dropped messages.

    Ids are cut into ranges of ``bucket_ids``: holes inside a range come from an
    ordered scan of that range, holes across ranges from the per-range minima
    and maxima, so a hot product is spread over many tasks.
    """
    # One shuffle on (product, id range) serves the de-duplication, the ordered
    # scan inside each range and the per-range minima and maxima.
    ids = (
        trades.select("product_id", "trade_id", F.floor(F.col("trade_id") / F.lit(bucket_ids)).alias("_b"))
        .repartition("product_id", "_b")
        .dropDuplicates(["product_id", "_b", "trade_id"])
    )
    inner = Window.partitionBy("product_id", "_b").orderBy("trade_id")
    within = ids.withColumn("after_id", F.lag("trade_id").over(inner)).where(
        F.col("after_id").isNotNull()
    ).select("product_id", "after_id", F.col("trade_id").alias("before_id"))
    ranges = ids.groupBy("product_id", "_b").agg(F.min("trade_id").alias("_first"), F.max("trade_id").alias("_last"))
    across = ranges.withColumn(
        "after_id", F.lag("_last").over(Window.partitionBy("product_id").orderBy("_b"))
    ).where(F.col("after_id").isNotNull()).select("product_id", "after_id", F.col("_first").alias("before_id"))
    pairs = within.unionByName(across)
    return (
        pairs.withColumn("missing", F.col("before_id") - F.col("after_id") - 1)
        .where(F.col("missing") > 0)
        .select("product_id", "after_id", "before_id", "missing")
    )


def feed_outages(trades: DataFrame, max_silence_minutes: float = 30.0) -> DataFrame:
    """Silences longer than ``max_silence_minutes`` between consecutive trades of a product."""
    gaps = bucketed_gaps(
        trades.select("product_id", "ts"), key="product_id", time_col="ts",
        threshold_seconds=max_silence_minutes * 60.0,
    )
    return gaps.select(
        "product_id",
        F.col("gap_start").alias("outage_start"),
        F.col("gap_end").alias("outage_end"),
        ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(60_000_000.0)).alias("minutes"),
    )


def late_trades(trades: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per product and UTC day of ts: delivery delays, late and early prints."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        dedupe_trades(trades)
        .select("product_id", F.to_date("ts").alias("day"), delay.alias("delay"))
        .groupBy("product_id", "day")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("delay") > late_seconds, 1)).alias("late"),
            F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
            F.max("delay").alias("max_delay"),
        )
    )


def _positive_trades(trades: DataFrame) -> DataFrame:
    return dedupe_trades(trades.where(F.col("price") > 0))


def vwap_hourly(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price and notional per product and hour."""
    return (
        _positive_trades(trades)
        .groupBy("product_id", F.date_trunc("hour", "ts").alias("hour"))
        .agg(
            F.sum("size").alias("volume"),
            F.sum(F.col("price") * F.col("size")).alias("notional"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("product_id", "hour", "volume", "notional",
                F.try_divide(F.col("notional"), F.col("volume")).alias("vwap"), "trades")
    )


def side_imbalance_hourly(trades: DataFrame) -> DataFrame:
    """Buyer- versus seller-initiated volume per product and hour."""
    side = F.lower(F.trim(F.col("side")))
    t = _positive_trades(trades).withColumn("_side", side)
    agg = t.groupBy("product_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.coalesce(F.sum(F.when(F.col("_side") == "buy", F.col("size"))), F.lit(0.0)).alias("buy_volume"),
        F.coalesce(F.sum(F.when(F.col("_side") == "sell", F.col("size"))), F.lit(0.0)).alias("sell_volume"),
        F.coalesce(
            F.sum(F.when(F.col("_side").isNull() | ~F.col("_side").isin("buy", "sell"), F.col("size"))),
            F.lit(0.0),
        ).alias("unknown_volume"),
    )
    total = F.col("buy_volume") + F.col("sell_volume")
    return agg.withColumn(
        "imbalance", F.when(total != 0, (F.col("buy_volume") - F.col("sell_volume")) / total)
    )


def hourly_median_price(trades: DataFrame) -> DataFrame:
    """Exact median trade price per product and hour.

    Prices are first counted per distinct value (partial aggregation), then the
    middle one or two values are found from running counts over the distinct
    prices of the hour. The work per group grows with the number of distinct
    price levels in an hour, which the tick size bounds, not with the trades.
    """
    levels = (
        trades.groupBy("product_id", F.date_trunc("hour", "ts").alias("hour"), "price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("product_id", "hour").orderBy("price")
    whole = Window.partitionBy("product_id", "hour")
    ranked = levels.select(
        "product_id", "hour", "price",
        (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_lo"),
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_hi"),
        F.sum("_n").over(whole).alias("_count"),
    )
    # 0-based positions of the middle values: floor((n-1)/2) and ceil((n-1)/2).
    lo_pos = F.floor((F.col("_count") - 1) / 2)
    hi_pos = F.ceil((F.col("_count") - 1) / 2)
    covers_lo = (F.col("_lo") <= lo_pos) & (lo_pos < F.col("_hi"))
    covers_hi = (F.col("_lo") <= hi_pos) & (hi_pos < F.col("_hi"))
    return ranked.groupBy("product_id", "hour").agg(
        ((F.max(F.when(covers_lo, F.col("price"))) + F.max(F.when(covers_hi, F.col("price")))) / 2).alias("hour_median")
    )


def outlier_prints(trades: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Prints more than ``threshold`` away from the median price of their product and hour."""
    t = _positive_trades(trades)
    medians = hourly_median_price(t)
    joined = t.withColumn("hour", F.date_trunc("hour", "ts")).join(medians, ["product_id", "hour"])
    dev = F.try_divide(F.col("price"), F.col("hour_median")) - 1
    return (
        joined.withColumn("deviation", dev)
        .where(F.abs(F.col("deviation")) > threshold)
        .select("product_id", "trade_id", "ts", "price", "hour_median", "deviation")
    )


def volume_by_hour_of_day(trades: DataFrame) -> DataFrame:
    """Share of each product's traded volume by UTC hour of day."""
    per_hour = (
        _positive_trades(trades)
        .groupBy("product_id", F.hour("ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("size").alias("volume"))
    )
    total = F.sum("volume").over(Window.partitionBy("product_id"))
    return per_hour.select(
        "product_id", F.col("hour_of_day").cast("int"), "trades", "volume",
        F.try_divide(F.col("volume"), total).alias("share"),
    )


def approx_distinct_trades_daily(trades: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct trade ids per product and day; copies never inflate it.

    The DataSketches HLL sketch keeps small sets exactly (a list of hashed
    coupons) and switches to registers as a day fills, so quiet products are
    counted exactly and busy ones within about 1% at ``lg_config_k = 14``
    (at most 8 KB per sketch). Partial sketches merge across tasks.
    """
    return trades.groupBy("product_id", F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("trade_id", lg_config_k)).alias("trades_approx")
    )


def approx_trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trade count and approximate median and 99th percentile of size per product."""
    q = F.percentile_approx("size", [0.5, 0.99], accuracy)
    return (
        dedupe_trades(trades)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
        .select("product_id", "trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
    )


def busiest_product(trades: DataFrame) -> DataFrame:
    """One row: the product with most trade rows (ties: smallest product id)."""
    counts = trades.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by("product_id", F.struct(-F.col("_n"), F.col("product_id"))).alias("product_id"))


def hourly_returns(trades: DataFrame) -> DataFrame:
    """``ret`` of each product at hour ``time``: its close against that one hour before, where both exist."""
    # The hourly closes feed a self-join; checkpointing them computes the candles once.
    checkpoint_root(trades.sparkSession)
    candles = trade_candles(trades, 3600).select("product_id", "time", "close").checkpoint(eager=True)
    prev = candles.select("product_id", (F.col("time") + F.expr("INTERVAL 1 HOUR")).alias("time"),
                          F.col("close").alias("_prev_close"))
    return candles.join(prev, ["product_id", "time"]).select(
        "product_id", "time", (F.try_divide(F.col("close"), F.col("_prev_close")) - 1).alias("ret")
    )


def return_correlation(trades: DataFrame) -> DataFrame:
    """Pearson correlation of each product's hourly trade returns with the busiest product's.

    A return at hour h needs candles at h and h - 1 hour. The busiest product's
    return series has one row per hour of the covered span, so it joins every
    other product on the hour without shuffling the others by product.
    """
    returns = hourly_returns(trades)
    ref = busiest_product(trades)
    ref_returns = returns.join(ref, "product_id", "left_semi").select("time", F.col("ret").alias("ref_ret"))
    others = returns.join(ref, "product_id", "left_anti")
    paired = others.join(ref_returns, "time")
    stats = paired.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.corr("ret", "ref_ret").alias("_corr"),
        F.stddev_samp("ret").alias("_s1"),
        F.stddev_samp("ref_ret").alias("_s2"),
    )
    usable = (F.col("n_hours") >= 3) & (F.col("_s1") > 0) & (F.col("_s2") > 0) & ~F.isnan("_corr")
    others_all = trades.select("product_id").distinct().join(ref, "product_id", "left_anti")
    return others_all.join(stats, "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("n_hours"), F.lit(0)).alias("n_hours"),
        F.when(usable, F.col("_corr")).alias("corr"),
    )
