"""Histories from several sources, written as tables: candles, prices and features.

Each job publishes its tables as one set (``TableSet``), so readers never meet half of it
and a rerun over the same inputs gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import backfill as B
from tickframe.operators import candles as C
from tickframe.operators import features as X
from tickframe.operators import model as M
from tickframe.operators import ticks as TK
from tickframe.operators import trades as TR
from tickframe.plans import backfill as PB
from tickframe.plans.archive import READ_TICK_HISTORY_SQL, REJECTED_HISTORY_LINES_SQL
from tickframe.plans.ticks import HOURLY_TICK_BARS_SQL, INGEST_TICKER_POLLS_SQL
from tickframe.plans.trades import OHLCV_CANDLES_SQL, SIDE_IMBALANCE_HOURLY_SQL
from tickframe.plans.candles import CANDLE_GAPS_SQL, ROLLING_FEATURES_SQL
from tickframe.plans.model import DIRECTION_LABELS_SQL
from tickframe.session import scratch_path, stored
from tickframe.sources import archive as A
from tickframe.sources import candle_files as CF
from tickframe.sources.table_sets import TableSet, published
from tickframe.sources.tables import read_table

PRICE_COLUMNS = ["product_id", "time", *C.HISTORY_COLUMNS[3:]]


def read_candle_files_job(lines: DataFrame, path: str) -> TableSet:
    """Publish the candles of the old files (``candles``) and the refused lines (``rejected``) under ``path``."""
    spark = lines.sparkSession
    classified = stored(CF.classify_candle_lines(lines), "candle_lines")
    tables = TableSet(spark, path)
    tables.publish({"candles": CF.latest_candles(classified), "rejected": CF.rejected_candle_lines(classified)})
    return tables


def read_candle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old JSON Lines candle files as one typed candle table."""
    tables = read_candle_files_job(read_table(spark, data_dir, "candle_lines"), scratch_path(spark, "candle_files"))
    return tables.read("candles").select(*PRICE_COLUMNS, "line_id")


def trade_candles_from_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles from trades for the hours missing inside each stored hourly history."""
    return C.fill_from_trades(PB.history_frame(spark, data_dir), TR.trade_candles(read_table(spark, data_dir, "trades"), 3600))


def hourly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly price per product from exchange candles, else trades, else polls, as a table."""
    trades = TR.trade_candles(read_table(spark, data_dir, "trades"), 3600)
    bars = TK.hourly_tick_bars(TK.ok_ticks(read_table(spark, data_dir, "ticker_polls")))
    series = C.hourly_price_series(PB.history_frame(spark, data_dir), trades, bars)
    return published(series, scratch_path(spark, "hourly_prices"), "prices")


def merge_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest hourly history: every backfill's candles and the old candle files, as a table."""
    bf = PB.backfill(spark, data_dir)
    hourly_runs = bf.runs.where(F.col("granularity") == 3600).select("run_id", "requested_at")
    files = CF.latest_candles(CF.classify_candle_lines(read_table(spark, data_dir, "candle_lines")))
    merged = C.merge_candles(bf.candles.join(hourly_runs, "run_id"), files)
    return published(merged, scratch_path(spark, "merged_candles"), "candles")


def enriched_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table with momentum, volatility, order flow and quoted spread, written for training."""
    history = PB.history_frame(spark, data_dir)
    imbalance = TR.side_imbalance_hourly(read_table(spark, data_dir, "trades"))
    ticks = TK.ok_ticks(read_table(spark, data_dir, "ticker_polls"))
    table = X.enriched_features(M.direction_labels(history), history, imbalance, ticks)
    assert not set(M.TARGETS) & set(table.columns), "a target is among the features"
    return published(table, scratch_path(spark, "enriched_features"), "features")


def resume_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that finish stopped backfills without fetching again what any run has."""
    runs = read_table(spark, data_dir, "backfill_runs")
    return B.resume_backfill_plan(runs, B.backfill_cutoff(runs, read_table(spark, data_dir, "candle_pages")))


def publish_histories_job(bf: B.Backfill, lines: DataFrame, path: str) -> TableSet:
    """Publish the candle history and archived ticks with what was set aside and each page's progress."""
    classified = stored(A.classify_lines(lines), "archive_lines")
    tables = TableSet(lines.sparkSession, path)
    tables.publish({
        "candle_history": bf.history(),
        "backfill_progress": bf.progress(),
        "rejected_candle_rows": bf.rejected,
        "read_tick_history": A.accepted_ticks(classified),
        "rejected_history_lines": A.rejected_lines(classified),
    })
    return tables


def publish_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both histories as one set; rows per table and product of what readers now see."""
    bf = PB.backfill(spark, data_dir)
    tables = publish_histories_job(bf, read_table(spark, data_dir, "tick_lines"), scratch_path(spark, "histories"))
    progress = tables.read("backfill_progress").join(bf.runs.select("run_id", "product_id"), "run_id")
    lines = tables.read("rejected_history_lines").withColumn("product_id", F.element_at(F.split("path", "/"), -2))
    own = {"backfill_progress": progress, "rejected_history_lines": lines}
    summary = None
    for name in ("candle_history", "backfill_progress", "rejected_candle_rows", "read_tick_history", "rejected_history_lines"):
        rows = own.get(name, None) or tables.read(name)
        part = rows.groupBy(F.lit(name).alias("table_name"), "product_id").agg(F.count("*").alias("n_rows"))
        summary = part if summary is None else summary.unionByName(part)
    return summary


# Reference SQL (DuckDB dialect), built on that of the tables the jobs start from.
_LINE = r"""
WITH l0 AS (SELECT line_id, split_part(path, '/', -1) AS file_name, path,
                   CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l FROM candle_lines),
l1 AS (SELECT line_id, file_name, path, CASE WHEN prefix(l, chr(65279)) THEN substr(l, 2) ELSE l END AS l FROM l0),
l2 AS (SELECT *, json_valid(l) AND json_type(CASE WHEN json_valid(l) THEN l ELSE 'null' END) = 'OBJECT' AS obj FROM l1
       WHERE NOT regexp_matches(l, '^\s*$')),
l3 AS (SELECT line_id, file_name, l ->> '$.symbol' AS product_id, json_type(l, '$.symbol') = 'VARCHAR' AS named, l ->> '$.time' AS t,
              l ->> '$.open' AS o, l ->> '$.high' AS h, l ->> '$.low' AS w, l ->> '$.close' AS c, l ->> '$.volume' AS v
       FROM l2 WHERE obj),
l4 AS (SELECT line_id, file_name, product_id, timezone('UTC', TRY_CAST(t AS TIMESTAMPTZ)) AS "time",
              TRY_CAST(o AS DOUBLE) AS "open", TRY_CAST(h AS DOUBLE) AS high, TRY_CAST(w AS DOUBLE) AS low,
              TRY_CAST(c AS DOUBLE) AS "close", TRY_CAST(v AS DOUBLE) AS volume
       FROM l3 WHERE named AND product_id <> '' AND regexp_matches(t, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')),
f AS (SELECT * FROM l4 WHERE "time" IS NOT NULL AND isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite("close") AND isfinite(volume)
      QUALIFY row_number() OVER (PARTITION BY product_id, "time" ORDER BY file_name DESC, line_id DESC) = 1)
"""

READ_CANDLE_FILES_SQL = _LINE + 'SELECT product_id, "time", "open", high, low, "close", volume, line_id FROM f'

TRADE_CANDLES_FROM_HISTORY_GAPS_SQL = f"""
WITH g AS ({CANDLE_GAPS_SQL}), c AS ({OHLCV_CANDLES_SQL})
SELECT c.* FROM c JOIN g ON c.product_id = g.product_id AND c."time" >= g.gap_start AND c."time" < g.gap_end
"""

HOURLY_PRICE_SERIES_SQL = f"""
WITH h AS ({PB.CANDLE_HISTORY_SQL}), c AS ({OHLCV_CANDLES_SQL}), b AS ({HOURLY_TICK_BARS_SQL}),
u AS (SELECT product_id, "time", "close" AS price, 0 AS k FROM h WHERE granularity = 3600 AND "time" = date_trunc('hour', "time")
      UNION ALL SELECT product_id, "time", "close", 1 FROM c UNION ALL SELECT product_id, hour, "close", 2 FROM b),
p AS (SELECT product_id, "time", arg_min(price, k) AS price, min(k) AS k FROM u WHERE isfinite(price) AND price > 0 GROUP BY 1, 2)
SELECT product_id, "time", price, ['exchange', 'trades', 'ticks'][k + 1] AS source,
       ((epoch("time") - epoch(lag("time") OVER (PARTITION BY product_id ORDER BY "time"))) / 3600 - 1)::BIGINT AS missing_before
FROM p
"""

MERGE_CANDLE_HISTORY_SQL = f"""
WITH b AS ({PB.BACKFILL_CANDLES_SQL}), files AS ({_LINE} SELECT * FROM f),
u AS (SELECT b.product_id, b."time", b."open", b.high, b.low, b."close", b.volume, 'backfill' AS source, b.run_id AS source_id,
             timezone('UTC', r.requested_at) AS seen
      FROM b JOIN backfill_runs r USING (run_id) WHERE r.granularity = 3600
      UNION ALL
      SELECT product_id, "time", "open", high, low, "close", volume, 'file', line_id, try_strptime(file_name, '%Y%m%dT%H%M%S.jsonl') FROM files)
SELECT * EXCLUDE (seen) FROM u
QUALIFY row_number() OVER (PARTITION BY product_id, "time" ORDER BY seen DESC NULLS LAST, source, source_id DESC) = 1
"""

ENRICHED_FEATURE_TABLE_SQL = f"""
WITH l AS ({DIRECTION_LABELS_SQL}), r AS ({ROLLING_FEATURES_SQL}), i AS ({SIDE_IMBALANCE_HOURLY_SQL}), k AS ({INGEST_TICKER_POLLS_SQL}),
s AS (SELECT product_id, date_trunc('hour', "timestamp") AS hour, avg(10000 * (ask - bid) / price) AS spread_bps FROM k WHERE ask >= bid GROUP BY 1, 2)
SELECT l.product_id, l."time", r.ret_1, CASE WHEN r.sma_24 <> 0 THEN r."close" / r.sma_24 END AS sma_ratio, r.vol_24,
       i.imbalance, s.spread_bps, l.target_up AS label
FROM l LEFT JOIN r ON l.product_id = r.product_id AND l."time" = r."time"
LEFT JOIN i ON l.product_id = i.product_id AND date_trunc('hour', l."time") = i.hour
LEFT JOIN s ON l.product_id = s.product_id AND date_trunc('hour', l."time") = s.hour
"""

PUBLISH_HISTORIES_SQL = f"""
WITH h AS ({PB.CANDLE_HISTORY_SQL}), p AS ({PB.BACKFILL_PROGRESS_SQL}), r AS ({PB.REJECTED_CANDLE_ROWS_SQL}),
t AS ({READ_TICK_HISTORY_SQL}), b AS ({REJECTED_HISTORY_LINES_SQL}),
u AS (SELECT 'candle_history' AS table_name, product_id FROM h
      UNION ALL SELECT 'backfill_progress', product_id FROM p JOIN backfill_runs USING (run_id)
      UNION ALL SELECT 'rejected_candle_rows', product_id FROM r
      UNION ALL SELECT 'read_tick_history', product_id FROM t
      UNION ALL SELECT 'rejected_history_lines', split_part(path, '/', -2) FROM b)
SELECT table_name, product_id, count(*) AS n_rows FROM u GROUP BY 1, 2
"""
