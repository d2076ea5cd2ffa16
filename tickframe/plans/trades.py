"""Trade-feed jobs over a data folder, plus referential checks across landing tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ticks as TK
from tickframe.plans.ticks import _POLL_OUTCOMES
from tickframe.operators import trades as T
from tickframe.sources.tables import read_table


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade feed once per trade (no write; see ``write_deduped_trades`` for the stored table)."""
    return T.dedupe_trades(_trades(spark, data_dir))


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV candles per product built from the trade feed."""
    return T.trade_candles(_trades(spark, data_dir), 3600)


def ohlcv_candles_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade candles at five minutes, one hour and one day in one job."""
    return T.trade_candles_widths(_trades(spark, data_dir), (300, 3600, 86400))


def trade_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each product's trade id sequence."""
    return T.trade_sequence_gaps(_trades(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences over thirty minutes between a product's trades."""
    return T.feed_outages(_trades(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delays of trades per product and day."""
    return T.late_trades(_trades(spark, data_dir))


def vwap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted price and notional per product and hour."""
    return T.vwap_hourly(_trades(spark, data_dir))


def side_imbalance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer versus seller volume per product and hour."""
    return T.side_imbalance_hourly(_trades(spark, data_dir))


def outlier_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prints more than 20% away from their hour's median price."""
    return T.outlier_prints(_trades(spark, data_dir))


def volume_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's volume by UTC hour of day."""
    return T.volume_by_hour_of_day(_trades(spark, data_dir))


def approx_distinct_trades_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch count of distinct trades per product and day."""
    return T.approx_distinct_trades_daily(_trades(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trade count and approximate median and tail of size per product."""
    return T.approx_trade_size_quantiles(_trades(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly trade returns with the busiest product's."""
    return T.return_correlation(_trades(spark, data_dir))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids used in the landing tables that the product reference does not list."""
    known = read_table(spark, data_dir, "products").select("product_id")
    lines = read_table(spark, data_dir, "tick_lines").select(
        F.element_at(F.split("path", "/"), -2).alias("product_id")
    )
    sources = {
        "backfill_runs": read_table(spark, data_dir, "backfill_runs").select("product_id"),
        "candle_pages": read_table(spark, data_dir, "candle_pages").select("product_id"),
        "ticker_polls": read_table(spark, data_dir, "ticker_polls").select("product_id"),
        "trades": _trades(spark, data_dir).select("product_id"),
        "tick_lines": lines,
    }
    counted = None
    for name, df in sources.items():
        part = df.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source"), "product_id", "n_rows"
        )
        counted = part if counted is None else counted.unionByName(part)
    return counted.join(known, "product_id", "left_anti").select("source", "product_id", "n_rows")


def inactive_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trades and ok ticks recorded at or after a product's delisting time."""
    delisted = read_table(spark, data_dir, "products").where(F.col("delisted_at").isNotNull()).select(
        "product_id", "delisted_at"
    )
    trades = T.dedupe_trades(_trades(spark, data_dir)).select("product_id", F.col("ts").alias("t"))
    ticks = TK.ok_ticks(read_table(spark, data_dir, "ticker_polls")).select(
        "product_id", F.col("fetched_at").alias("t")
    )
    events = trades.withColumn("source", F.lit("trades")).unionByName(ticks.withColumn("source", F.lit("ticks")))
    return (
        events.join(delisted, "product_id")
        .where(F.col("t") >= F.col("delisted_at"))
        .groupBy("source", "product_id", "delisted_at")
        .agg(F.count(F.lit(1)).alias("events"), F.min("t").alias("first_time"), F.max("t").alias("last_time"))
    )


# Reference SQL (DuckDB dialect) over the landing tables registered as views.
# Times are converted to naive UTC first so results do not depend on the zone
# of the SQL session.
_DISTINCT_TRADES = """
WITH t AS (
  SELECT DISTINCT trade_id, product_id, timezone('UTC', ts) AS ts, price, size, side,
         timezone('UTC', received_at) AS received_at
  FROM trades
)
"""

DEDUPE_TRADES_SQL = _DISTINCT_TRADES + """
SELECT trade_id, product_id, ts, price, size, side, received_at FROM t
"""

OHLCV_CANDLES_SQL = _DISTINCT_TRADES + """
SELECT product_id, date_trunc('hour', ts) AS "time",
       first(price ORDER BY ts, trade_id) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, trade_id) AS "close", sum(size) AS volume, count(*) AS trades
FROM t WHERE price > 0 AND NOT isnan(price)
GROUP BY 1, 2
"""

OHLCV_CANDLES_WIDTHS_SQL = _DISTINCT_TRADES + """
, w AS (SELECT * FROM (VALUES (300), (3600), (86400)) AS v(width))
SELECT product_id, width::INT AS width,
       make_timestamp((epoch_us(ts) // (width::BIGINT * 1000000)) * width::BIGINT * 1000000) AS "time",
       first(price ORDER BY ts, trade_id) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, trade_id) AS "close", sum(size) AS volume, count(*) AS trades
FROM t CROSS JOIN w WHERE price > 0 AND NOT isnan(price)
GROUP BY 1, 2, 3
"""

TRADE_SEQUENCE_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT product_id, trade_id FROM trades),
l AS (SELECT product_id, lag(trade_id) OVER (PARTITION BY product_id ORDER BY trade_id) AS after_id,
             trade_id AS before_id FROM ids)
SELECT product_id, after_id, before_id, before_id - after_id - 1 AS missing
FROM l WHERE after_id IS NOT NULL AND before_id - after_id > 1
"""

FEED_OUTAGES_SQL = """
WITH s AS (SELECT DISTINCT product_id, timezone('UTC', ts) AS ts FROM trades),
l AS (SELECT product_id, lag(ts) OVER (PARTITION BY product_id ORDER BY ts) AS outage_start, ts AS outage_end FROM s)
SELECT product_id, outage_start, outage_end,
       (epoch_us(outage_end) - epoch_us(outage_start)) / 60000000.0 AS minutes
FROM l WHERE outage_start IS NOT NULL AND epoch_us(outage_end) - epoch_us(outage_start) > 1800000000
"""

LATE_TRADES_SQL = _DISTINCT_TRADES + """
, d AS (SELECT product_id, CAST(ts AS DATE) AS day, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM t)
SELECT product_id, day, count(*) AS trades, count(*) FILTER (WHERE delay > 60) AS late,
       count(*) FILTER (WHERE delay < 0) AS early, max(delay) AS max_delay
FROM d GROUP BY 1, 2
"""

VWAP_HOURLY_SQL = _DISTINCT_TRADES + """
SELECT product_id, date_trunc('hour', ts) AS hour, sum(size) AS volume, sum(price * size) AS notional,
       sum(price * size) / sum(size) AS vwap, count(*) AS trades
FROM t WHERE price > 0 GROUP BY 1, 2
"""

SIDE_IMBALANCE_HOURLY_SQL = _DISTINCT_TRADES + """
, s AS (SELECT product_id, date_trunc('hour', ts) AS hour, size, lower(trim(side)) AS sd FROM t WHERE price > 0)
SELECT product_id, hour,
       coalesce(sum(size) FILTER (WHERE sd = 'buy'), 0) AS buy_volume,
       coalesce(sum(size) FILTER (WHERE sd = 'sell'), 0) AS sell_volume,
       coalesce(sum(size) FILTER (WHERE sd IS NULL OR sd NOT IN ('buy', 'sell')), 0) AS unknown_volume,
       CASE WHEN coalesce(sum(size) FILTER (WHERE sd IN ('buy', 'sell')), 0) = 0 THEN NULL
            ELSE (coalesce(sum(size) FILTER (WHERE sd = 'buy'), 0) - coalesce(sum(size) FILTER (WHERE sd = 'sell'), 0))
                 / (coalesce(sum(size) FILTER (WHERE sd = 'buy'), 0) + coalesce(sum(size) FILTER (WHERE sd = 'sell'), 0))
       END AS imbalance
FROM s GROUP BY 1, 2
"""

OUTLIER_PRINTS_SQL = _DISTINCT_TRADES + """
, p AS (SELECT *, date_trunc('hour', ts) AS hour FROM t WHERE price > 0),
m AS (SELECT product_id, hour, median(price) AS hour_median FROM p GROUP BY 1, 2)
SELECT product_id, trade_id, ts, price, hour_median, price / hour_median - 1 AS deviation
FROM p JOIN m USING (product_id, hour) WHERE abs(price / hour_median - 1) > 0.2
"""

VOLUME_BY_HOUR_OF_DAY_SQL = _DISTINCT_TRADES + """
, h AS (SELECT product_id, hour(ts)::INT AS hour_of_day, count(*) AS trades, sum(size) AS volume
        FROM t WHERE price > 0 GROUP BY 1, 2)
SELECT product_id, hour_of_day, trades, volume, volume / sum(volume) OVER (PARTITION BY product_id) AS share FROM h
"""

RETURN_CORRELATION_SQL = _DISTINCT_TRADES + """
, c AS (SELECT product_id, date_trunc('hour', ts) AS "time", last(price ORDER BY ts, trade_id) AS "close"
        FROM t WHERE price > 0 AND NOT isnan(price) GROUP BY 1, 2),
r AS (SELECT a.product_id, a."time", a."close" / b."close" - 1 AS ret
      FROM c a JOIN c b ON a.product_id = b.product_id AND b."time" = a."time" - INTERVAL 1 HOUR),
ref AS (SELECT product_id FROM trades GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 1),
rr AS (SELECT "time", ret AS ref_ret FROM r WHERE product_id = (SELECT product_id FROM ref)),
o AS (SELECT DISTINCT product_id FROM trades WHERE product_id <> (SELECT product_id FROM ref)),
s AS (SELECT r.product_id, count(*) AS n_hours, corr(ret, ref_ret) AS cr, stddev_samp(ret) AS s1,
             stddev_samp(ref_ret) AS s2
      FROM r JOIN rr USING ("time") WHERE r.product_id <> (SELECT product_id FROM ref) GROUP BY 1)
SELECT o.product_id, coalesce(s.n_hours, 0) AS n_hours,
       CASE WHEN s.n_hours >= 3 AND s.s1 > 0 AND s.s2 > 0 THEN s.cr END AS "corr"
FROM o LEFT JOIN s USING (product_id)
"""

UNKNOWN_PRODUCTS_SQL = """
WITH u AS (
  SELECT 'backfill_runs' AS source, product_id FROM backfill_runs
  UNION ALL SELECT 'candle_pages', product_id FROM candle_pages
  UNION ALL SELECT 'ticker_polls', product_id FROM ticker_polls
  UNION ALL SELECT 'trades', product_id FROM trades
  UNION ALL SELECT 'tick_lines', split_part(path, '/', -2) FROM tick_lines
)
SELECT source, product_id, count(*) AS n_rows FROM u
WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY 1, 2
"""


TRADE_TABLE_SCHEMA = (
    "trade_id BIGINT, ts TIMESTAMP, price DOUBLE, size DOUBLE, side STRING, received_at TIMESTAMP, "
    "product_id STRING, day DATE"
)


def write_deduped_trades(trades: DataFrame, path: str) -> None:
    """Write each trade once, partitioned by product and UTC day of ts.

    Range partitioning on (product, day, ts) sizes the write tasks from a
    sample, so a hot product's day is split over several tasks and quiet
    products share one. Partitions present in the input are replaced whole, so
    a rerun over the same trades adds no rows.
    """
    (
        T.dedupe_trades(trades)
        .withColumn("day", F.to_date("ts"))
        .repartitionByRange("product_id", "day", "ts")
        .sortWithinPartitions("product_id", "day", "ts", "trade_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("product_id", "day")
        .parquet(path)
    )


def read_deduped_trades(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored de-duplicated trade table."""
    return spark.read.schema(TRADE_TABLE_SCHEMA).parquet(path).select(*T.TRADE_COLUMNS)


def dedupe_trades_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated trade table into a fresh folder and read it back."""
    from tickframe.session import scratch_path

    path = scratch_path(spark, "trades")
    write_deduped_trades(_trades(spark, data_dir), path)
    return read_deduped_trades(spark, path)


CONTRIBUTION_SCHEMA = (
    "product_id STRING, time TIMESTAMP, open_key STRUCT<ts: TIMESTAMP, trade_id: BIGINT>, open DOUBLE, "
    "close_key STRUCT<ts: TIMESTAMP, trade_id: BIGINT>, close DOUBLE, high DOUBLE, low DOUBLE, "
    "volume DOUBLE, trades BIGINT, day DATE, batch_day DATE"
)

CANDLE_STORE_SCHEMA = (
    "product_id STRING, time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "trades BIGINT, day DATE"
)


def merge_trade_batch(spark: SparkSession, batch: DataFrame, batch_day, store: str) -> None:
    """Merge one day's arriving trades into the stored hourly candles at ``store``.

    The batch's partial candles (with the (ts, trade_id) of their first and last
    trade, so they can be merged) are written to the contributions table,
    partitioned by candle day and batch day; re-running a batch replaces only
    its own files. The candle days the batch touched are then recomputed from
    their contributions (a pruned read) and only those day partitions of the
    candle table are replaced. Copies of a trade are identical and so arrive in
    the same batch, where they are de-duplicated.
    """
    order = F.struct("ts", "trade_id")
    partial = (
        T.priced_trades(batch)
        .groupBy("product_id", F.date_trunc("hour", "ts").alias("time"))
        .agg(
            F.min(order).alias("open_key"), F.min_by("price", order).alias("open"),
            F.max(order).alias("close_key"), F.max_by("price", order).alias("close"),
            F.max("price").alias("high"), F.min("price").alias("low"),
            F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"),
        )
        .withColumn("day", F.to_date("time"))
        .withColumn("batch_day", F.lit(batch_day).cast("date"))
    )
    (
        partial.repartition("day")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch_day").parquet(f"{store}/contributions")
    )
    contributions = spark.read.schema(CONTRIBUTION_SCHEMA).parquet(f"{store}/contributions")
    # The days a batch touches are its arrival day and the few days its late trades belong to.
    days = [r[0] for r in contributions.where(F.col("batch_day") == F.lit(batch_day).cast("date"))
            .select("day").distinct().collect()]
    if not days:
        return
    merged = (
        contributions.where(F.col("day").isin(days))
        .groupBy("product_id", "day", "time")
        .agg(
            F.min_by("open", F.col("open_key")).alias("open"), F.max("high").alias("high"),
            F.min("low").alias("low"), F.max_by("close", F.col("close_key")).alias("close"),
            F.sum("volume").alias("volume"), F.sum("trades").alias("trades"),
        )
    )
    (
        merged.repartition("day")
        .sortWithinPartitions("product_id", "time")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(f"{store}/candles")
    )


def read_candle_store(spark: SparkSession, store: str) -> DataFrame:
    """Read the stored hourly candles kept by the daily merge."""
    return spark.read.schema(CANDLE_STORE_SCHEMA).parquet(f"{store}/candles").select(*T.CANDLE_OUT)


def upsert_trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trade feed day by day (UTC date of arrival) into a stored candle table."""
    from tickframe.session import scratch_path

    store = scratch_path(spark, "trade_candles")
    trades = _trades(spark, data_dir)
    arrival = F.to_date("received_at")
    days = [r[0] for r in trades.select(arrival.alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        # A range on the raw column lets the scan skip row groups of other days.
        start = datetime.datetime.combine(day, datetime.time())
        batch = trades.where((F.col("received_at") >= F.lit(start))
                             & (F.col("received_at") < F.lit(start + datetime.timedelta(days=1))))
        merge_trade_batch(spark, batch, day, store)
    return read_candle_store(spark, store)


def _then(first: str, second: str) -> str:
    """Join two WITH chains into one (the second's WITH becomes a comma)."""
    return first.rstrip() + ",\n" + second.strip()[len("WITH"):]


INACTIVE_PRODUCT_ACTIVITY_SQL = _then(_POLL_OUTCOMES, _DISTINCT_TRADES) + """
, d AS (SELECT product_id, timezone('UTC', delisted_at) AS delisted_at FROM products WHERE delisted_at IS NOT NULL),
e AS (SELECT 'trades' AS source, product_id, ts AS t FROM t
      UNION ALL SELECT 'ticks', product_id, fetched_at FROM k)
SELECT e.source, e.product_id, d.delisted_at, count(*) AS events, min(e.t) AS first_time, max(e.t) AS last_time
FROM e JOIN d USING (product_id) WHERE e.t >= d.delisted_at GROUP BY 1, 2, 3
"""
