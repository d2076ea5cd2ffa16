"""Reports over the stored candle history (one row per product, width and time).

The history holds at most one candle per product, width and bucket, so its size
grows with products times covered time, not with trades; per-product windows
over it stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["product_id", "granularity", "time", "open", "high", "low", "close", "volume"]


def hourly(history: DataFrame) -> DataFrame:
    """The hourly (granularity 3600) rows of the history."""
    return history.where(F.col("granularity") == 3600)


def resample_daily(history: DataFrame) -> DataFrame:
    """Daily candles per product rolled up from the hourly history."""
    return (
        hourly(history)
        .groupBy("product_id", F.to_date("time").alias("day"))
        .agg(
            F.min_by("open", F.col("time")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.col("time")).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("hours"),
        )
    )


def candle_gaps(history: DataFrame) -> DataFrame:
    """Missing hours inside each product's hourly history."""
    w = Window.partitionBy("product_id").orderBy("time")
    h = hourly(history).select("product_id", "time", F.lag("time").over(w).alias("_prev"))
    diff = F.unix_seconds("time") - F.unix_seconds("_prev")
    return h.where(diff > 3600).select(
        "product_id",
        (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        F.col("time").alias("gap_end"),
        (diff / 3600 - 1).cast("long").alias("missing_hours"),
    )


def candle_integrity(history: DataFrame) -> DataFrame:
    """Candles breaking a candle law; ``rule`` names the first one broken."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    rule = (
        F.when((o <= 0) | (h <= 0) | (l <= 0) | (c <= 0), F.lit("non_positive_price"))
        .when(l > h, F.lit("low_above_high"))
        .when(l > F.least(o, c), F.lit("low_above_body"))
        .when(h < F.greatest(o, c), F.lit("high_below_body"))
        .when(v < 0, F.lit("negative_volume"))
    )
    return (
        history.select("product_id", "granularity", "time", rule.alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def candle_coverage(history: DataFrame) -> DataFrame:
    """How complete each stored history is between its first and last candle."""
    agg = history.groupBy("product_id", "granularity").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("candles"),
    )
    expected = (
        (F.unix_seconds("last_time") - F.unix_seconds("first_time")) / F.col("granularity")
    ).cast("long") + 1
    return agg.withColumn("expected", expected).withColumn(
        "coverage", F.try_divide(F.col("candles").cast("double"), F.col("expected"))
    )


def head_candles(history: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` candles of each product and width.

    ``row_number() <= n`` lets Spark apply a per-group limit before the final
    sort, so each group contributes at most ``n`` rows per partition.
    """
    w = Window.partitionBy("product_id", "granularity").orderBy("time")
    return (
        history.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select(*HISTORY_COLUMNS)
    )


def candle_reconciliation(trade_candles: DataFrame, history: DataFrame) -> DataFrame:
    """Trade-built hourly candles beside the exchange's own for the same product and hour."""
    exch = hourly(history).select(
        "product_id", "time", F.col("close").alias("exch_close"), F.col("volume").alias("exch_volume")
    )
    trade = trade_candles.select(
        "product_id", "time", F.col("close").alias("trade_close"), F.col("volume").alias("trade_volume")
    )
    return exch.join(trade, ["product_id", "time"]).select(
        "product_id", "time", "exch_close", "trade_close",
        F.try_divide(F.lit(10000.0) * (F.col("trade_close") - F.col("exch_close")), F.col("exch_close")).alias("close_diff_bps"),
        "exch_volume", "trade_volume",
    )


def tick_candle_divergence(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Ticks priced outside the high-low range of their hour's exchange candle."""
    bars = hourly(history).select("product_id", F.col("time").alias("_hour"), "low", "high")
    t = ticks.select("poll_id", "product_id", "timestamp", "price",
                     F.date_trunc("hour", "timestamp").alias("_hour"))
    return (
        t.join(bars, ["product_id", "_hour"])
        .where((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")))
        .select("poll_id", "product_id", "timestamp", "price", "low", "high")
    )


def top_movers_daily(daily: DataFrame, n: int = 5) -> DataFrame:
    """Per day, the ``n`` products whose daily candle rose the most (ties: product id)."""
    ret = F.try_divide(F.col("close"), F.col("open")) - 1
    w = Window.partitionBy("day").orderBy(F.col("ret").desc(), F.col("product_id"))
    return (
        daily.select("day", "product_id", ret.alias("ret"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("day", "rank", "product_id", "ret")
    )


def fill_from_trades(history: DataFrame, trade_candles: DataFrame) -> DataFrame:
    """Trade candles for the hours missing inside each product's hourly history.

    An hour counts as missing when it starts an hour or more after the stored candle before
    it and before a later one; outside the stored span nothing is filled. Stored and trade
    candles are put in one order per product, which has at most two rows per covered hour.
    """
    known = hourly(history).select("product_id", "time", F.col("time").alias("_stored"))
    rows = known.unionByName(trade_candles, allowMissingColumns=True)
    by_time = Window.partitionBy("product_id").orderBy("time", F.col("_stored").isNull())
    before = F.last("_stored", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("_before", before).withColumn("_last", F.max("_stored").over(Window.partitionBy("product_id")))
    missing = (F.col("time") >= F.col("_before") + F.expr("INTERVAL 1 HOUR")) & (F.col("time") < F.col("_last"))
    return placed.where(F.col("_stored").isNull() & missing).select(*trade_candles.columns)


PRICE_SOURCES = ("exchange", "trades", "ticks")


def hourly_price_series(history: DataFrame, trade_candles: DataFrame, tick_bars: DataFrame) -> DataFrame:
    """One price per product and hour from the first of ``PRICE_SOURCES`` that has a usable one.

    A price that isn't finite or not above zero is as good as none. ``missing_before`` counts
    the hours without a price since the product's previous row; nothing is filled in.
    """
    exchange = hourly(history).where(F.col("time") == F.date_trunc("hour", "time")).select("product_id", "time", "close")
    parts = (exchange, trade_candles.select("product_id", "time", "close"), tick_bars.select("product_id", F.col("hour").alias("time"), "close"))
    rows = None
    for rank, part in enumerate(parts):
        part = part.where((F.col("close") > 0) & (F.col("close") < float("inf"))).withColumn("_rank", F.lit(rank))
        rows = part if rows is None else rows.unionByName(part)
    best = rows.groupBy("product_id", "time").agg(F.min_by("close", "_rank").alias("price"), F.min("_rank").alias("_rank"))
    names = F.array(*[F.lit(s) for s in PRICE_SOURCES])
    previous = F.lag("time").over(Window.partitionBy("product_id").orderBy("time"))
    between = (F.unix_seconds("time") - F.unix_seconds(previous)) / 3600 - 1
    return best.select("product_id", "time", "price", names[F.col("_rank")].alias("source"), between.cast("long").alias("missing_before"))


def merge_candles(backfills: DataFrame, files: DataFrame) -> DataFrame:
    """One candle per product and time from backfills and old files: the one observed last.

    ``backfills`` has ``run_id`` and ``requested_at`` beside its candles, ``files`` has
    ``line_id`` and ``file_name``, which gives the time of the export; a file named otherwise
    comes before all others. Of candles observed at once a backfill's wins, then the larger id.
    """
    exported = F.when(
        F.col("file_name").rlike(r"^\d{8}T\d{6}\.jsonl$"), F.try_to_timestamp(F.substring("file_name", 1, 15), F.lit("yyyyMMdd'T'HHmmss"))
    )
    values = ["product_id", "time", *HISTORY_COLUMNS[3:]]
    rows = backfills.select(*values, F.lit("backfill").alias("source"), F.col("run_id").alias("source_id"), F.col("requested_at").alias("_seen")).unionByName(
        files.select(*values, F.lit("file").alias("source"), F.col("line_id").alias("source_id"), exported.alias("_seen"))
    )
    order = F.struct("_seen", F.col("source") == "backfill", "source_id")  # null comes first
    best = F.max_by(F.struct(*HISTORY_COLUMNS[3:], "source", "source_id"), order)
    return rows.groupBy("product_id", "time").agg(best.alias("c")).select("product_id", "time", "c.*")
