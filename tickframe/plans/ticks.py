"""Ticker-poll jobs over a data folder: ingest, quarantine and tick reports.

Each function takes a session and the folder holding the landing tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ticks as T
from tickframe.session import scratch_path
from tickframe.sources.fetch import ticker_plan
from tickframe.sources.table_sets import published
from tickframe.sources.tables import read_table


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticker_polls")


def ok_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean tick of every distinct ok poll."""
    return T.ok_ticks(_polls(spark, data_dir))


def ingest_ticker_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest into fresh history and quarantine tables and read the history back."""
    path = scratch_path(spark, "ticks")
    clean = ok_ticks(spark, data_dir)
    ingest_job(spark, _polls(spark, data_dir), f"{path}/history", f"{path}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{path}/history").select(clean.columns)


def rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct poll that yields no tick, with its outcome."""
    return T.rejected_polls(_polls(spark, data_dir))


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct polls per product and outcome."""
    return T.ingest_outcomes(_polls(spark, data_dir))


def latest_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent ok tick of each product."""
    return T.latest_tick(ok_ticks(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches over six hours without a valid reading per product."""
    return T.poll_gaps(ok_ticks(spark, data_dir))


def daily_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls and outcomes per product and day."""
    return T.daily_poll_health(_polls(spark, data_dir))


def run_status_by_day(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Products without a valid reading per day and the day's exit status."""
    return T.run_status_by_day(_polls(spark, data_dir), as_of)


def run_exit_code(spark: SparkSession, data_dir: str, as_of: str) -> int:
    """Exit status for a scheduler: 1 when any product polled on ``as_of``'s day got no tick."""
    status = T.run_status_by_day(_polls(spark, data_dir), as_of).where(
        F.col("day") == F.to_date(F.lit(as_of))
    )
    row = status.agg(F.max("exit_code").alias("code")).first()
    return int(row["code"] or 0)


def late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch-to-landing delays per product and day."""
    return T.late_polls(_polls(spark, data_dir))


def tick_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of tick age at capture per product."""
    return T.tick_age_quantiles(_polls(spark, data_dir))


def tick_spread_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bid-ask spread statistics per product."""
    return T.tick_spread_daily(ok_ticks(spark, data_dir))


def crossed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok ticks whose bid exceeds the ask."""
    return T.crossed_quotes(ok_ticks(spark, data_dir))


def hourly_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price bars from polled ticks."""
    return T.hourly_tick_bars(ok_ticks(spark, data_dir))


def tick_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok ticks more than 20% away from the product's previous tick."""
    return T.tick_price_jumps(ok_ticks(spark, data_dir))


def poll_schedule_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path of the ticker request for each product and due time of the poll schedule."""
    return ticker_plan(read_table(spark, data_dir, "poll_schedule"))


def poll_schedule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each scheduled poll ran, how late, and whether it gave a valid reading."""
    return T.poll_schedule_status(read_table(spark, data_dir, "poll_schedule"), _polls(spark, data_dir))


def recover_old_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices recovered from rejected polls of the older payload shape, as a table."""
    return published(T.recovered_payloads(_polls(spark, data_dir)), scratch_path(spark, "recovered_ticks"), "ticks")


# Reference SQL (DuckDB dialect) over the landing tables registered as views.
# Poll validation: body must be a JSON object whose price text is a plain
# decimal literal; times are full ISO instants truncated to microseconds.
_POLL_OUTCOMES = r"""
WITH p AS (SELECT DISTINCT * FROM ticker_polls),
j AS (
  SELECT poll_id, product_id, timezone('UTC', fetched_at) AS fetched_at, timezone('UTC', landed_at) AS landed_at,
         status, attempts, body,
         body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' AS is_obj
  FROM p
),
f AS (
  SELECT *,
         CASE WHEN is_obj THEN json_extract_string(body, '$.price') END AS price_t,
         CASE WHEN is_obj THEN json_extract_string(body, '$.bid') END AS bid_t,
         CASE WHEN is_obj THEN json_extract_string(body, '$.ask') END AS ask_t,
         CASE WHEN is_obj THEN json_extract_string(body, '$.volume') END AS volume_t,
         CASE WHEN is_obj AND json_type(body, '$.time') = 'VARCHAR' THEN json_extract_string(body, '$.time') END AS time_t
  FROM j
),
n AS (
  SELECT *,
    CASE WHEN regexp_matches(price_t, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(price_t AS DOUBLE) END AS price_d,
    regexp_matches(price_t, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS price_ok,
    CASE WHEN regexp_matches(bid_t, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(bid_t AS DOUBLE) END AS bid_d,
    CASE WHEN regexp_matches(ask_t, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(ask_t AS DOUBLE) END AS ask_d,
    CASE WHEN regexp_matches(volume_t, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(volume_t AS DOUBLE) END AS volume_d,
    CASE WHEN regexp_matches(time_t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})$') THEN
      timezone('UTC', TRY_CAST(
        regexp_extract(time_t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})$', 1) || '.' ||
        rpad(substr(regexp_extract(time_t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})$', 3), 1, 6), 6, '0') ||
        regexp_extract(time_t, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})$', 4)
      AS TIMESTAMPTZ)) END AS payload_time
  FROM f
),
o AS (
  SELECT poll_id, product_id, fetched_at, landed_at, status, attempts,
    CASE WHEN body IS NULL THEN 'fetch_failed'
         WHEN NOT is_obj OR price_t IS NULL OR NOT price_ok THEN 'bad_payload'
         WHEN price_d IS NULL OR isnan(price_d) OR isinf(price_d) OR price_d <= 0 THEN 'implausible_price'
         ELSE 'ok' END AS outcome,
    coalesce(payload_time, fetched_at) AS "timestamp",
    payload_time IS NOT NULL AS time_from_payload,
    price_d AS price,
    CASE WHEN isfinite(bid_d) THEN bid_d END AS bid,
    CASE WHEN isfinite(ask_d) THEN ask_d END AS ask,
    CASE WHEN isfinite(volume_d) THEN volume_d END AS volume_24h
  FROM n
),
k AS (SELECT poll_id, product_id, "timestamp", fetched_at, price, bid, ask, volume_24h FROM o WHERE outcome = 'ok')
"""

INGEST_TICKER_POLLS_SQL = _POLL_OUTCOMES + "SELECT * FROM k"

REJECTED_POLLS_SQL = _POLL_OUTCOMES + """
SELECT poll_id, product_id, fetched_at, status, attempts, outcome FROM o WHERE outcome <> 'ok'
"""

INGEST_OUTCOMES_SQL = _POLL_OUTCOMES + "SELECT product_id, outcome, count(*) AS polls FROM o GROUP BY 1, 2"

LATEST_TICK_SQL = _POLL_OUTCOMES + """
SELECT product_id, arg_max(poll_id, ("timestamp", fetched_at, poll_id)) AS poll_id,
       max("timestamp") AS "timestamp", arg_max(fetched_at, ("timestamp", fetched_at, poll_id)) AS fetched_at,
       arg_max(price, ("timestamp", fetched_at, poll_id)) AS price
FROM k GROUP BY 1
"""

POLL_GAPS_SQL = _POLL_OUTCOMES + """
, l AS (SELECT product_id, lag(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at, poll_id) AS gap_start,
               fetched_at AS gap_end FROM k)
SELECT product_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM l WHERE epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000
"""

DAILY_POLL_HEALTH_SQL = _POLL_OUTCOMES + """
SELECT product_id, CAST(fetched_at AS DATE) AS day, count(*) AS polls,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'fetch_failed') AS fetch_failed,
       count(*) FILTER (WHERE outcome IN ('bad_payload', 'implausible_price')) AS rejected,
       count(*) FILTER (WHERE outcome = 'ok') / count(*) AS ok_share
FROM o GROUP BY 1, 2
"""

RUN_STATUS_BY_DAY_SQL = _POLL_OUTCOMES + """
, d AS (SELECT CAST(fetched_at AS DATE) AS day, product_id, bool_or(outcome = 'ok') AS has_tick FROM o GROUP BY 1, 2)
SELECT day, count(*) AS products_polled, count(*) FILTER (WHERE NOT has_tick) AS products_without_tick,
       CASE WHEN count(*) FILTER (WHERE NOT has_tick) > 0 THEN 1 ELSE 0 END::INT AS exit_code
FROM d GROUP BY 1
"""

LATE_POLLS_SQL = _POLL_OUTCOMES + """
, g AS (SELECT product_id, CAST(fetched_at AS DATE) AS day, (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS lag FROM o)
SELECT product_id, day, count(*) AS polls, count(*) FILTER (WHERE lag > 1) AS late, max(lag) AS max_lag_hours
FROM g GROUP BY 1, 2
"""

TICK_SPREAD_DAILY_SQL = _POLL_OUTCOMES + """
SELECT product_id, CAST("timestamp" AS DATE) AS day, count(*) AS quotes,
       avg(10000 * (ask - bid) / price) AS avg_spread_bps, max(10000 * (ask - bid) / price) AS max_spread_bps
FROM k WHERE bid IS NOT NULL AND ask IS NOT NULL AND ask >= bid GROUP BY 1, 2
"""

CROSSED_QUOTES_SQL = _POLL_OUTCOMES + """
SELECT poll_id, product_id, "timestamp", bid, ask, price FROM k WHERE bid > ask
"""

HOURLY_TICK_BARS_SQL = _POLL_OUTCOMES + """
SELECT product_id, date_trunc('hour', "timestamp") AS hour,
       first(price ORDER BY "timestamp", fetched_at, poll_id) AS "open", max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", fetched_at, poll_id) AS "close", count(*) AS ticks
FROM k GROUP BY 1, 2
"""

POLL_SCHEDULE_REQUESTS_SQL = """
SELECT DISTINCT product_id, timezone('UTC', due_at) AS due_at, '/products/' || product_id || '/ticker' AS path FROM poll_schedule
"""

POLL_SCHEDULE_STATUS_SQL = _POLL_OUTCOMES + """
, k_ids AS (SELECT poll_id FROM k),
made AS (SELECT DISTINCT poll_id, product_id, timezone('UTC', fetched_at) AS fetched_at, poll_id IN (SELECT poll_id FROM k_ids) AS ok FROM ticker_polls),
due AS (SELECT DISTINCT product_id, timezone('UTC', due_at) AS due_at FROM poll_schedule),
of AS (SELECT made.*, due.due_at FROM made ASOF JOIN due ON made.product_id = due.product_id AND made.fetched_at >= due.due_at)
SELECT due.product_id, due.due_at, count(of.poll_id) AS polls, min(of.fetched_at) AS first_fetched_at,
       (epoch_us(min(of.fetched_at)) - epoch_us(due.due_at)) / 1000000 AS delay_seconds,
       CASE WHEN bool_or(of.ok) THEN 'ok' WHEN count(of.poll_id) > 0 THEN 'failed' ELSE 'missed' END AS status
FROM due LEFT JOIN of ON due.product_id = of.product_id AND due.due_at = of.due_at GROUP BY 1, 2
"""

RECOVER_OLD_PAYLOADS_SQL = r"""
WITH p AS (SELECT DISTINCT poll_id, product_id, fetched_at, body FROM ticker_polls WHERE json_valid(body)),
a AS (SELECT poll_id, product_id, timezone('UTC', fetched_at) AS fetched_at, body ->> '$.data.amount' AS amount FROM p
      WHERE json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'price'))
SELECT poll_id, product_id, fetched_at, amount::DOUBLE AS price FROM a
WHERE regexp_matches(amount, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(amount::DOUBLE) AND amount::DOUBLE > 0
"""

TICK_PRICE_JUMPS_SQL = _POLL_OUTCOMES + """
, l AS (SELECT poll_id, product_id, "timestamp", price,
               lag(price) OVER (PARTITION BY product_id ORDER BY "timestamp", fetched_at, poll_id) AS prev_price FROM k)
SELECT poll_id, product_id, "timestamp", price, prev_price, price / prev_price - 1 AS change
FROM l WHERE prev_price IS NOT NULL AND abs(price / prev_price - 1) > 0.2
"""


def _existing_ids(spark: SparkSession, path: str, days: list[datetime.date]) -> DataFrame | None:
    """Ids of the stored polls that landed on ``days``; no other partition is read."""
    try:
        return spark.read.schema("poll_id BIGINT, landed_on DATE").parquet(path).where(F.col("landed_on").isin(days)).select("poll_id")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


def ingest_job(spark: SparkSession, polls: DataFrame, history_path: str, quarantine_path: str) -> DataFrame:
    """Append new ok ticks to the tick history and new failures to the quarantine.

    Polls whose id is already in either table are skipped, so re-running over
    polls already ingested adds no rows. Both tables are partitioned by landing
    date, and all copies of a poll have the same one, so ids are looked up only
    in the partitions of the dates that ``polls`` holds. Returns the per-product outcome counts of the polls ingested now.
    """
    outcomes = T.poll_outcomes(polls).withColumn("landed_on", F.to_date("landed_at"))
    days = [r[0] for r in polls.select(F.to_date("landed_at")).distinct().collect()]
    for path in (history_path, quarantine_path):
        seen = _existing_ids(spark, path, days)
        if seen is not None:
            outcomes = outcomes.join(seen, "poll_id", "left_anti")
    # Stored before the first write: which polls are new depends on the tables written below.
    new = scratch_path(spark, "new_polls")
    outcomes.write.parquet(new)
    outcomes = spark.read.parquet(new)
    (
        outcomes.where(F.col("outcome") == "ok").select(*T.TICK_COLUMNS, "landed_on")
        .repartitionByRange("landed_on", "product_id", "fetched_at")
        .write.mode("append").partitionBy("landed_on").parquet(history_path)
    )
    (
        outcomes.where(F.col("outcome") != "ok")
        .select("poll_id", "product_id", "fetched_at", "landed_at", "status", "attempts", "outcome", "landed_on")
        .repartitionByRange("landed_on", "poll_id")
        .write.mode("append").partitionBy("landed_on").parquet(quarantine_path)
    )
    return outcomes.groupBy("product_id", "outcome").agg(F.count(F.lit(1)).alias("polls"))
