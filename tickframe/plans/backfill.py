"""Backfill jobs: from landed candle pages to the stored candle history.

``candle_history_job`` is the writer. It keeps, per product and width, the
candles of the newest acceptable run and replaces only the partitions of the
products and widths that such a run touched (dynamic partition overwrite), so a
refused or empty run leaves the stored data alone. Refused runs are reported
and, with ``strict=True``, fail the job after the accepted ones are written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators import backfill as B
from tickframe.session import scratch_path
from tickframe.sources.table_sets import TableSet
from tickframe.sources.tables import read_table

HISTORY_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("granularity", T.IntegerType()),
])

HISTORY_COLUMNS = ["product_id", "granularity", "time", "open", "high", "low", "close", "volume", "run_id"]


class BackfillRefused(RuntimeError):
    """Some runs could not replace the stored history (refused or empty)."""


def backfill(spark: SparkSession, data_dir: str) -> B.Backfill:
    """The backfill stages over a data folder's runs and landed pages."""
    return B.Backfill(read_table(spark, data_dir, "backfill_runs"), read_table(spark, data_dir, "candle_pages"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request windows of every run, newest first (page_no 0)."""
    return B.backfill_plan(read_table(spark, data_dir, "backfill_runs"))


def backfill_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each run's sequential backfill would have stopped, and why."""
    return B.backfill_cutoff(read_table(spark, data_dir, "backfill_runs"), read_table(spark, data_dir, "candle_pages"))


def backfill_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's de-duplicated, typed candle set; malformed rows of its pages are set aside beside it."""
    bf = backfill(spark, data_dir)
    tables = TableSet(spark, scratch_path(spark, "backfill_sets"))
    tables.publish({"candles": bf.candles, "rejected": bf.rejected})
    return tables.read("candles")


def rejected_candle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed elements of the pages each run keeps."""
    return backfill(spark, data_dir).rejected


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept page: window, elements returned, new and running distinct candles."""
    return backfill(spark, data_dir).progress()


def backfill_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status line per backfill run with its write verdict."""
    return backfill(spark, data_dir).run_report()


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned request windows for which nothing was ever landed."""
    return B.missing_pages(read_table(spark, data_dir, "backfill_runs"), read_table(spark, data_dir, "candle_pages"))


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles that changed between consecutive accepted runs of a product and width."""
    return backfill(spark, data_dir).revisions()


def history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle history as computed (not read back from storage)."""
    return backfill(spark, data_dir).history()


def write_history(history: DataFrame, path: str) -> None:
    """Write history partitioned by product and width, time-ordered within each file.

    Only the partitions present in ``history`` are replaced.
    """
    (
        history.repartition("product_id", "granularity")
        .sortWithinPartitions("product_id", "granularity", "time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("product_id", "granularity")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored candle history under its declared schema."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


APPLIED_COLUMNS = ["product_id", "granularity", "requested_at", "run_id"]


def _applied_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """Runs applied to a history so far; None before the first."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def candle_history_job(bf: B.Backfill, path: str, strict: bool = False) -> DataFrame:
    """Apply the runs to the stored history at ``path``; returns the run report.

    Runs count in requested_at order per product and width: the newest
    acceptable run's candles replace that partition, also when older runs are
    applied later. The runs applied are kept beside the history, in
    ``<path>_runs``. An empty result writes nothing; refused runs raise
    ``BackfillRefused`` when ``strict``.
    """
    spark = bf.runs.sparkSession
    report = bf.run_report()
    chosen = bf.selected_runs().join(bf.runs.select("run_id", "requested_at"), "run_id").select(*APPLIED_COLUMNS)
    before = _applied_runs(spark, f"{path}_runs")
    if before is not None:
        newest = before.groupBy("product_id", "granularity").agg(F.max(F.struct("requested_at", "run_id")).alias("_newest"))
        chosen = chosen.join(newest, ["product_id", "granularity"], "left").where(
            F.col("_newest").isNull() | (F.struct("requested_at", "run_id") >= F.col("_newest"))
        )
    # Stored first: the list must not change once the tables it depends on do.
    applied = scratch_path(spark, "applied_runs")
    chosen.select(*APPLIED_COLUMNS).write.parquet(applied)
    chosen = spark.read.parquet(applied)
    if not chosen.isEmpty():
        write_history(bf.history().join(chosen.select("run_id"), "run_id", "left_semi"), path)
        chosen.write.mode("append").parquet(f"{path}_runs")
    if strict:
        bad = report.where(F.col("verdict").isin("refused", "empty")).select("run_id", "verdict").collect()
        if bad:
            raise BackfillRefused(", ".join(f"{r['run_id']}:{r['verdict']}" for r in bad))
    return report


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history writer into a fresh folder under the shared root and read it back."""
    path = scratch_path(spark, "candle_history")
    candle_history_job(backfill(spark, data_dir), path)
    return read_history(spark, path)


def incremental_backfill_plan(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Windows needed to bring each hourly history up to ``as_of``."""
    return B.incremental_backfill_plan(history_frame(spark, data_dir), as_of)


def export_lines(history: DataFrame) -> DataFrame:
    """The history in the original line format: time as ISO text, the symbol, then OHLCV."""
    record = F.struct(
        F.date_format("time", "yyyy-MM-dd'T'HH:mm:ssxxx").alias("time"),
        F.col("product_id").alias("symbol"),
        "open", "high", "low", "close", "volume",
    )
    return history.select(
        F.col("granularity").alias("_granularity"), F.col("product_id").alias("_product"), "time", F.to_json(record).alias("value")
    )


def export_candles_jsonl(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write a JSON Lines file per candle width and product (oldest first) and return the lines read back.

    Files are partitioned by the width and a copy of the product id, so every
    line still carries its symbol.
    """
    path = path or scratch_path(spark, "candles_jsonl")
    lines = export_lines(history_frame(spark, data_dir))
    (
        lines.repartition("_granularity", "_product")
        .sortWithinPartitions("_granularity", "_product", "time")
        .select("_granularity", "_product", "value")
        .write.mode("overwrite")
        .partitionBy("_granularity", "_product")
        .text(path)
    )
    read = spark.read.schema("value STRING, _granularity INT, _product STRING").text(path)
    record = F.from_json(
        "value", "time STRING, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
    )
    return read.select(
        F.col("_product").alias("product_id"), F.col("_granularity").alias("granularity"), record.alias("r"), F.col("value").alias("line")
    ).select("product_id", "granularity", "r.*", "line")


# Reference SQL (DuckDB dialect) over the landing tables registered as views.
# The chain plans each run's windows, resolves one page per run and page number,
# cuts at the first failed, empty or missing page, validates the elements of the
# kept pages and keeps the last write of every candle time.
_DECIMAL = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"
_INTEGER = r"'^\s*[+-]?\d+\s*$'"

BACKFILL_CHAIN = rf"""
WITH runs AS (
  SELECT run_id, product_id, timezone('UTC', requested_at) AS requested_at, coalesce(days_back, 365) AS days,
         granularity, allow_partial
  FROM backfill_runs
),
plan0 AS (
  SELECT run_id, product_id, granularity, requested_at, days,
         unnest(range(0, CAST((days::BIGINT * 86400 + granularity::BIGINT * 300 - 1) // (granularity::BIGINT * 300) AS BIGINT))) AS k
  FROM runs WHERE days > 0
),
plan AS (
  SELECT run_id, product_id, k::INT AS page_no,
         make_timestamp(greatest(epoch_us(requested_at) - (k + 1) * granularity::BIGINT * 300000000,
                                 epoch_us(requested_at) - days::BIGINT * 86400000000)) AS window_start,
         make_timestamp(epoch_us(requested_at) - k * granularity::BIGINT * 300000000) AS window_end
  FROM plan0
),
pg AS (SELECT DISTINCT * FROM candle_pages),
res AS (
  SELECT * FROM pg
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
),
cls AS (
  SELECT page_id, run_id, page_no, timezone('UTC', window_start) AS window_start,
         timezone('UTC', window_end) AS window_end, body,
         CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'failed'
              WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'data' END AS kind
  FROM res
),
status AS (
  SELECT p.run_id, p.page_no, coalesce(c.kind, 'missing') AS kind
  FROM plan p LEFT JOIN cls c ON p.run_id = c.run_id AND p.page_no = c.page_no
),
stops AS (
  SELECT run_id, min(page_no) AS stop_page, arg_min(kind, page_no) AS stop_reason
  FROM status WHERE kind <> 'data' GROUP BY 1
),
planned AS (SELECT run_id, count(*) AS n FROM plan GROUP BY 1),
cutoff AS (
  SELECT r.run_id, r.product_id, coalesce(pl.n, 0)::INT AS planned_pages,
         coalesce(s.stop_page, pl.n, 0)::INT AS kept_pages, s.stop_page::INT AS stop_page, s.stop_reason
  FROM runs r LEFT JOIN planned pl USING (run_id) LEFT JOIN stops s USING (run_id)
),
kept AS (
  SELECT c.*, cutoff.product_id FROM cls c JOIN cutoff USING (run_id)
  WHERE c.page_no >= 0 AND c.page_no < cutoff.kept_pages
),
el AS (
  SELECT page_id, run_id, product_id, page_no, unnest(range(json_array_length(body)::BIGINT))::INT AS pos,
         unnest(json_extract(body, '$[*]')) AS e
  FROM kept WHERE kind = 'data'
),
cells AS (
  SELECT *, json_type(e) = 'ARRAY' AND json_array_length(e) = 6 AS six,
         json_extract_string(e, '$[0]') AS t0, json_extract_string(e, '$[1]') AS t1,
         json_extract_string(e, '$[2]') AS t2, json_extract_string(e, '$[3]') AS t3,
         json_extract_string(e, '$[4]') AS t4, json_extract_string(e, '$[5]') AS t5
  FROM el
),
typed AS (
  SELECT page_id, run_id, product_id, page_no, pos, e,
         coalesce(six AND regexp_matches(t0, {_INTEGER}) AND TRY_CAST(t0 AS BIGINT) BETWEEN -62135596800 AND 253402300799
                  AND regexp_matches(t1, {_DECIMAL}) AND regexp_matches(t2, {_DECIMAL})
                  AND regexp_matches(t3, {_DECIMAL}) AND regexp_matches(t4, {_DECIMAL})
                  AND regexp_matches(t5, {_DECIMAL}), false) AS valid,
         TRY_CAST(t0 AS BIGINT) AS epoch, TRY_CAST(t1 AS DOUBLE) AS low, TRY_CAST(t2 AS DOUBLE) AS high,
         TRY_CAST(t3 AS DOUBLE) AS "open", TRY_CAST(t4 AS DOUBLE) AS "close", TRY_CAST(t5 AS DOUBLE) AS volume
  FROM cells
),
cand AS (
  SELECT run_id, any_value(product_id) AS product_id, make_timestamp(epoch * 1000000) AS "time",
         arg_max("open", page_no * 1000000 + pos) AS "open", arg_max(high, page_no * 1000000 + pos) AS high,
         arg_max(low, page_no * 1000000 + pos) AS low, arg_max("close", page_no * 1000000 + pos) AS "close",
         arg_max(volume, page_no * 1000000 + pos) AS volume
  FROM typed WHERE valid GROUP BY run_id, epoch
),
accept AS (
  SELECT r.run_id, r.product_id, r.granularity, r.requested_at
  FROM runs r JOIN cutoff c USING (run_id)
  WHERE r.run_id IN (SELECT run_id FROM cand)
    AND (c.stop_reason IS NULL OR c.stop_reason = 'empty' OR r.allow_partial)
),
chosen AS (
  SELECT product_id, granularity, arg_max(run_id, (requested_at, run_id)) AS run_id FROM accept GROUP BY 1, 2
),
hist AS (
  SELECT ch.product_id, ch.granularity::INT AS granularity, c."time", c."open", c.high, c.low, c."close", c.volume,
         c.run_id
  FROM cand c JOIN chosen ch USING (run_id)
)
"""

BACKFILL_PLAN_SQL = BACKFILL_CHAIN + "SELECT run_id, product_id, page_no, window_start, window_end FROM plan"

BACKFILL_CUTOFF_SQL = BACKFILL_CHAIN + "SELECT * FROM cutoff"

BACKFILL_CANDLES_SQL = BACKFILL_CHAIN + """
SELECT run_id, product_id, "time", "open", high, low, "close", volume FROM cand
"""

REJECTED_CANDLE_ROWS_SQL = BACKFILL_CHAIN + """
SELECT page_id, run_id, product_id, pos, coalesce(CAST(e AS VARCHAR), 'null') AS element FROM typed WHERE NOT valid
"""

BACKFILL_PROGRESS_SQL = BACKFILL_CHAIN + """
, firsts AS (SELECT run_id, epoch, min(page_no) AS page_no FROM typed WHERE valid GROUP BY 1, 2),
news AS (SELECT run_id, page_no, count(*) AS n FROM firsts GROUP BY 1, 2)
SELECT k.run_id, k.page_no, k.window_start, k.window_end,
       CASE WHEN k.kind = 'data' THEN json_array_length(k.body) ELSE 0 END::INT AS elements,
       coalesce(n.n, 0) AS new_candles,
       sum(coalesce(n.n, 0)) OVER (PARTITION BY k.run_id ORDER BY k.page_no)::BIGINT AS total_candles
FROM kept k LEFT JOIN news n USING (run_id, page_no)
"""

CANDLE_HISTORY_SQL = BACKFILL_CHAIN + "SELECT * FROM hist"

BACKFILL_RUN_REPORT_SQL = BACKFILL_CHAIN + """
, landed AS (SELECT run_id, count(*) AS landed_pages, count(*) FILTER (WHERE kind = 'failed') AS failed_pages,
                    count(*) FILTER (WHERE kind = 'empty') AS empty_pages FROM cls GROUP BY 1),
cc AS (SELECT run_id, count(*) AS n FROM cand GROUP BY 1),
rj AS (SELECT run_id, count(*) AS n FROM typed WHERE NOT valid GROUP BY 1)
SELECT c.run_id, c.product_id, c.planned_pages, coalesce(l.landed_pages, 0)::INT AS landed_pages,
       coalesce(l.failed_pages, 0)::INT AS failed_pages, coalesce(l.empty_pages, 0)::INT AS empty_pages,
       c.kept_pages, coalesce(cc.n, 0)::BIGINT AS candles, coalesce(rj.n, 0)::BIGINT AS rejected_rows,
       CASE WHEN c.planned_pages = 0 THEN 'nothing_planned'
            WHEN coalesce(cc.n, 0) = 0 THEN 'empty'
            WHEN c.run_id NOT IN (SELECT run_id FROM accept) THEN 'refused'
            ELSE 'accepted' END AS verdict
FROM cutoff c LEFT JOIN landed l USING (run_id) LEFT JOIN cc USING (run_id) LEFT JOIN rj USING (run_id)
"""

MISSING_PAGES_SQL = BACKFILL_CHAIN + """
SELECT p.run_id, p.product_id, p.page_no, p.window_start, p.window_end FROM plan p
WHERE NOT EXISTS (SELECT 1 FROM candle_pages c WHERE c.run_id = p.run_id AND c.page_no = p.page_no)
"""

CANDLE_REVISIONS_SQL = BACKFILL_CHAIN + """
, seq AS (SELECT product_id, granularity, lag(run_id) OVER (PARTITION BY product_id, granularity
                 ORDER BY requested_at, run_id) AS old_run_id, run_id AS new_run_id FROM accept)
SELECT s.product_id, s.granularity::INT AS granularity, n."time", s.old_run_id, s.new_run_id,
       o."close" AS old_close, n."close" AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM seq s JOIN cand n ON n.run_id = s.new_run_id JOIN cand o ON o.run_id = s.old_run_id AND o."time" = n."time"
WHERE s.old_run_id IS NOT NULL
  AND (o."open" <> n."open" OR o.high <> n.high OR o.low <> n.low OR o."close" <> n."close" OR o.volume <> n.volume)
"""

INCREMENTAL_BACKFILL_PLAN_SQL = BACKFILL_CHAIN + """
, latest AS (SELECT product_id, epoch_us(max("time")) AS floor_us FROM hist WHERE granularity = 3600 GROUP BY 1),
w AS (SELECT product_id, floor_us, epoch_us(TIMESTAMP '2026-01-01 00:00:00') AS end_us FROM latest),
k AS (SELECT product_id, floor_us, end_us,
             unnest(range(0, CAST((end_us - floor_us + 1080000000000 - 1) // 1080000000000 AS BIGINT))) AS k
      FROM w WHERE end_us > floor_us)
SELECT product_id, k::INT AS page_no,
       make_timestamp(greatest(end_us - (k + 1) * 1080000000000, floor_us)) AS window_start,
       make_timestamp(end_us - k * 1080000000000) AS window_end
FROM k
"""


def candles_outside_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle rows of kept pages that fall outside the window their page asked for."""
    return B.candles_outside_window(backfill(spark, data_dir))


CANDLES_OUTSIDE_WINDOW_SQL = BACKFILL_CHAIN + """
SELECT t.run_id, t.page_id, t.page_no, t.pos, make_timestamp(t.epoch * 1000000) AS "time",
       k.window_start, k.window_end
FROM typed t JOIN kept k USING (page_id) JOIN runs r ON r.run_id = t.run_id
WHERE t.valid AND (t.epoch < epoch(k.window_start)::BIGINT - (epoch(k.window_start)::BIGINT % r.granularity)
                   OR t.epoch > epoch(k.window_end))
"""
