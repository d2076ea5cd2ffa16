"""Jobs over the candle history: roll-ups, gaps, laws, profiles, features and cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import candles as C
from tickframe.operators import features as X
from tickframe.operators import ticks as TK
from tickframe.operators import trades as TR
from tickframe.operators.profile import describe
from tickframe.plans.backfill import BACKFILL_CHAIN, history_frame
from tickframe.plans.ticks import _POLL_OUTCOMES
from tickframe.sources.tables import read_table


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles rolled up from the hourly history."""
    return C.resample_daily(history_frame(spark, data_dir))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing hours inside each product's hourly history."""
    return C.candle_gaps(history_frame(spark, data_dir))


def candle_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candles breaking a candle law, with the first law broken."""
    return C.candle_integrity(history_frame(spark, data_dir))


def candle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of expected buckets present between each history's first and last candle."""
    return C.candle_coverage(history_frame(spark, data_dir))


def head_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five candles of each product and width."""
    return C.head_candles(history_frame(spark, data_dir), 5)


def describe_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of each candle column per product and width."""
    return describe(history_frame(spark, data_dir), ["product_id", "granularity"], C.HISTORY_COLUMNS[3:])


def approx_describe_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle profile with sketch-based quartiles for long histories."""
    return describe(history_frame(spark, data_dir), ["product_id", "granularity"], C.HISTORY_COLUMNS[3:],
                    approximate=True)


def candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-built hourly candles beside the exchange's for the same hour."""
    trade_side = TR.trade_candles(read_table(spark, data_dir, "trades"), 3600)
    return C.candle_reconciliation(trade_side, history_frame(spark, data_dir))


def tick_candle_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok ticks priced outside the high-low range of their hour's candle."""
    ticks = TK.ok_ticks(read_table(spark, data_dir, "ticker_polls"))
    return C.tick_candle_divergence(ticks, history_frame(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step return, 24-candle moving average and return volatility."""
    return X.rolling_features(history_frame(spark, data_dir), 24)


def ewma_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted average of the hourly close per product."""
    return X.ewma_close(history_frame(spark, data_dir), 2.0 / 25.0)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each product's hourly close."""
    return X.max_drawdown(history_frame(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five products whose daily candle rose the most."""
    return C.top_movers_daily(C.resample_daily(history_frame(spark, data_dir)), 5)


# Reference SQL (DuckDB dialect), built on the backfill chain's ``hist`` step.
_HOURLY = BACKFILL_CHAIN + ", h AS (SELECT * FROM hist WHERE granularity = 3600)\n"

RESAMPLE_CANDLES_SQL = _HOURLY + """
SELECT product_id, CAST("time" AS DATE) AS day, arg_min("open", "time") AS "open", max(high) AS high,
       min(low) AS low, arg_max("close", "time") AS "close", sum(volume) AS volume, count(*) AS hours
FROM h GROUP BY 1, 2
"""

CANDLE_GAPS_SQL = _HOURLY + """
, l AS (SELECT product_id, lag("time") OVER (PARTITION BY product_id ORDER BY "time") AS prev, "time" FROM h)
SELECT product_id, prev + INTERVAL 1 HOUR AS gap_start, "time" AS gap_end,
       ((epoch("time") - epoch(prev)) / 3600 - 1)::BIGINT AS missing_hours
FROM l WHERE epoch("time") - epoch(prev) > 3600
"""

CANDLE_INTEGRITY_SQL = BACKFILL_CHAIN + """
, r AS (SELECT product_id, granularity, "time",
        CASE WHEN "open" <= 0 OR high <= 0 OR low <= 0 OR "close" <= 0 THEN 'non_positive_price'
             WHEN low > high THEN 'low_above_high'
             WHEN low > least("open", "close") THEN 'low_above_body'
             WHEN high < greatest("open", "close") THEN 'high_below_body'
             WHEN volume < 0 THEN 'negative_volume' END AS rule FROM hist)
SELECT * FROM r WHERE rule IS NOT NULL
"""

CANDLE_COVERAGE_SQL = BACKFILL_CHAIN + """
, a AS (SELECT product_id, granularity, min("time") AS first_time, max("time") AS last_time, count(*) AS candles
        FROM hist GROUP BY 1, 2)
SELECT *, ((epoch(last_time) - epoch(first_time)) // granularity + 1)::BIGINT AS expected,
       candles / ((epoch(last_time) - epoch(first_time)) // granularity + 1) AS coverage
FROM a
"""

HEAD_CANDLES_SQL = BACKFILL_CHAIN + """
SELECT product_id, granularity, "time", "open", high, low, "close", volume FROM hist
QUALIFY row_number() OVER (PARTITION BY product_id, granularity ORDER BY "time") <= 5
"""

DESCRIBE_CANDLES_SQL = BACKFILL_CHAIN + """
, u AS (UNPIVOT (SELECT product_id, granularity, "open", high, low, "close", volume FROM hist)
        ON "open", high, low, "close", volume INTO NAME measure VALUE value)
SELECT product_id, granularity, measure, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM u GROUP BY 1, 2, 3
"""

ROLLING_FEATURES_SQL = _HOURLY + """
, r AS (SELECT product_id, "time", "close",
               "close" / lag("close") OVER (PARTITION BY product_id ORDER BY "time") - 1 AS ret_1 FROM h)
SELECT product_id, "time", "close", ret_1,
       CASE WHEN count("close") OVER w = 24 THEN avg("close") OVER w END AS sma_24,
       CASE WHEN count(ret_1) OVER w = 24 THEN stddev_samp(ret_1) OVER w END AS vol_24
FROM r WINDOW w AS (PARTITION BY product_id ORDER BY "time" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

MAX_DRAWDOWN_SQL = _HOURLY + """
, p AS (SELECT product_id, "time", "close",
               max("close") OVER (PARTITION BY product_id ORDER BY "time"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM h),
d AS (SELECT *, "close" / peak - 1 AS dd FROM p),
t AS (SELECT product_id, min(dd) AS max_drawdown, arg_min("time", (dd, "time")) AS trough_time,
             arg_min(peak, (dd, "time")) AS tpeak FROM d GROUP BY 1)
SELECT t.product_id, t.max_drawdown,
       (SELECT min(h."time") FROM h WHERE h.product_id = t.product_id AND h."time" <= t.trough_time
                                     AND h."close" = t.tpeak) AS peak_time,
       t.trough_time
FROM t
"""

TOP_MOVERS_DAILY_SQL = _HOURLY + """
, d AS (SELECT product_id, CAST("time" AS DATE) AS day, arg_min("open", "time") AS o, arg_max("close", "time") AS c
        FROM h GROUP BY 1, 2)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY c / o - 1 DESC, product_id)::INT AS rank,
       product_id, c / o - 1 AS ret
FROM d QUALIFY rank <= 5
"""

CANDLE_RECONCILIATION_SQL = _HOURLY + """
, t AS (SELECT DISTINCT trade_id, product_id, timezone('UTC', ts) AS ts, price, size FROM trades),
tc AS (SELECT product_id, date_trunc('hour', ts) AS "time", last(price ORDER BY ts, trade_id) AS trade_close,
              sum(size) AS trade_volume FROM t WHERE price > 0 AND NOT isnan(price) GROUP BY 1, 2)
SELECT h.product_id, h."time", h."close" AS exch_close, tc.trade_close,
       10000 * (tc.trade_close - h."close") / h."close" AS close_diff_bps, h.volume AS exch_volume, tc.trade_volume
FROM h JOIN tc USING (product_id, "time")
"""


TICK_CANDLE_DIVERGENCE_SQL = _HOURLY.rstrip() + ",\n" + _POLL_OUTCOMES.strip()[len("WITH"):] + """
SELECT k.poll_id, k.product_id, k."timestamp", k.price, h.low, h.high
FROM k JOIN h ON h.product_id = k.product_id AND h."time" = date_trunc('hour', k."timestamp")
WHERE k.price < h.low OR k.price > h.high
"""

# The recursion needs WITH RECURSIVE at the head of the chain.
EWMA_CLOSE_SQL = "WITH RECURSIVE" + _HOURLY.strip()[len("WITH"):] + """
, n AS (SELECT product_id, "time", "close",
               row_number() OVER (PARTITION BY product_id ORDER BY "time") AS rn FROM h),
r AS (SELECT product_id, rn, "time", "close", "close" AS ema FROM n WHERE rn = 1
      UNION ALL
      SELECT n.product_id, n.rn, n."time", n."close", (2.0 / 25.0) * n."close" + (1 - 2.0 / 25.0) * r.ema
      FROM r JOIN n ON n.product_id = r.product_id AND n.rn = r.rn + 1)
SELECT product_id, "time", "close", ema FROM r
"""
