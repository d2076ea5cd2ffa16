"""Archive jobs: the old JSON Lines price files as a typed tick table, its quarantine
and census, and the merged tick history of archive and polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ticks as TK
from tickframe.session import scratch_path, stored
from tickframe.sources import archive as A
from tickframe.plans.ticks import _POLL_OUTCOMES
from tickframe.sources.table_sets import TableSet
from tickframe.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_lines")


def read_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted archive lines as a typed tick table; the refused ones are written to a table beside it."""
    classified = stored(A.classify_lines(_lines(spark, data_dir)), "archive_lines")
    tables = TableSet(spark, scratch_path(spark, "tick_archive"))
    tables.publish({"ticks": A.accepted_ticks(classified), "rejected": A.rejected_lines(classified)})
    return tables.read("ticks")


def rejected_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines that cannot become ticks, with the first reason that applies."""
    return A.rejected_history_lines(_lines(spark, data_dir))


def archive_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: lines by condition and format."""
    return A.archive_format_census(_lines(spark, data_dir))


def tick_history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the archive recorded more than once."""
    return A.tick_history_duplicates(A.read_tick_history(_lines(spark, data_dir)))


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ticks and poll ticks merged, each reading once per source (not written)."""
    archive = A.read_tick_history(_lines(spark, data_dir))
    ticks = TK.ok_ticks(read_table(spark, data_dir, "ticker_polls"))
    return A.merge_tick_history(archive, ticks)


def write_tick_history(merged: DataFrame, path: str, products: DataFrame | None = None) -> None:
    """Write the merged history partitioned by product.

    With ``products`` given, only those products' partitions are rewritten
    (dynamic overwrite), so new polls merge in without touching other products.
    Rerunning over the same inputs writes the same rows.
    """
    if products is not None:
        merged = merged.join(products.select("product_id").distinct(), "product_id", "left_semi")
    (
        merged.repartitionByRange("product_id", "timestamp")  # a busy product takes several tasks
        .sortWithinPartitions("product_id", "timestamp", "source", "source_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("product_id")
        .parquet(path)
    )


def merge_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archive and polls into a stored history and read it back."""
    path = scratch_path(spark, "tick_history")
    write_tick_history(merged_history(spark, data_dir), path)
    return spark.read.schema(
        "source STRING, source_id BIGINT, timestamp TIMESTAMP, fetched_at TIMESTAMP, price DOUBLE, "
        "bid DOUBLE, ask DOUBLE, volume_24h DOUBLE, product_id STRING"
    ).parquet(path).select("source", "source_id", *A.READING_COLUMNS)


# Reference SQL (DuckDB dialect). A line is cleaned of one trailing carriage
# return and a leading byte order mark; bare NaN or Infinity tokens make it
# invalid JSON; price must be a JSON number.
_ISO = r"'^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})$'"


def _iso(col: str) -> str:
    return (
        f"CASE WHEN json_type(l, '$.{col}') = 'VARCHAR' AND regexp_matches(json_extract_string(l, '$.{col}'), {_ISO}) "
        f"THEN timezone('UTC', TRY_CAST(regexp_extract(json_extract_string(l, '$.{col}'), {_ISO}, 1) || '.' || "
        f"rpad(substr(regexp_extract(json_extract_string(l, '$.{col}'), {_ISO}, 3), 1, 6), 6, '0') || "
        f"regexp_extract(json_extract_string(l, '$.{col}'), {_ISO}, 4) AS TIMESTAMPTZ)) END"
    )


def _num(col: str) -> str:
    return (
        f"CASE WHEN json_type(l, '$.{col}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
        f"AND isfinite(json_extract(l, '$.{col}')::DOUBLE) THEN json_extract(l, '$.{col}')::DOUBLE END"
    )


ARCHIVE_CHAIN = rf"""
WITH c0 AS (
  SELECT line_id, path, line_no, suffix(line, chr(13)) AS crlf,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l1
  FROM tick_lines
),
c1 AS (
  SELECT *, CASE WHEN prefix(l1, chr(65279)) THEN substr(l1, 2) ELSE l1 END AS l FROM c0
),
c2 AS (
  SELECT line_id, path, line_no, crlf, l, split_part(path, '/', -2) AS product_id,
         regexp_matches(l, '^\s*$') AS blank,
         CASE WHEN json_valid(l) THEN json_type(l) = 'OBJECT'
                   AND NOT regexp_matches(l, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]}}]') ELSE false END AS obj
  FROM c1
),
c3 AS (
  SELECT *,
    CASE WHEN obj THEN {_iso('timestamp')} END AS ts_p,
    CASE WHEN obj THEN {_iso('fetched_at')} END AS fa_p,
    CASE WHEN obj AND json_type(l, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN json_extract(l, '$.price')::DOUBLE END AS price,
    CASE WHEN obj THEN {_num('bid')} END AS bid,
    CASE WHEN obj THEN {_num('ask')} END AS ask,
    CASE WHEN obj THEN {_num('volume_24h')} END AS volume_24h,
    CASE WHEN obj THEN json_exists(l, '$.fetched_at') ELSE false END AS has_fa
  FROM c2
),
cl AS (
  SELECT *,
    CASE WHEN blank THEN NULL
         WHEN NOT obj THEN 'not_json'
         WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price'
         WHEN ts_p IS NULL AND fa_p IS NULL THEN 'bad_time' END AS reason
  FROM c3
),
acc AS (
  SELECT line_id, product_id, coalesce(ts_p, fa_p) AS "timestamp", fa_p AS fetched_at, price, bid, ask, volume_24h
  FROM cl WHERE NOT blank AND reason IS NULL
)
"""

READ_TICK_HISTORY_SQL = ARCHIVE_CHAIN + "SELECT * FROM acc"

REJECTED_HISTORY_LINES_SQL = ARCHIVE_CHAIN + """
SELECT line_id, path, line_no, reason FROM cl WHERE reason IS NOT NULL
"""

ARCHIVE_FORMAT_CENSUS_SQL = ARCHIVE_CHAIN + """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE crlf) AS crlf, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL AND has_fa) AS full_format,
       min(coalesce(ts_p, fa_p)) FILTER (WHERE NOT blank AND reason IS NULL) AS first_ts,
       max(coalesce(ts_p, fa_p)) FILTER (WHERE NOT blank AND reason IS NULL) AS last_ts
FROM cl GROUP BY 1
"""

TICK_HISTORY_DUPLICATES_SQL = ARCHIVE_CHAIN + """
SELECT min(line_id) AS first_line_id, product_id, "timestamp", price, count(*) AS copies
FROM acc GROUP BY product_id, "timestamp", fetched_at, price, bid, ask, volume_24h HAVING count(*) >= 2
"""


MERGE_TICK_HISTORY_SQL = ARCHIVE_CHAIN.rstrip() + ",\n" + _POLL_OUTCOMES.strip()[len("WITH"):] + """
, u AS (SELECT 'archive' AS source, line_id AS source_id, product_id, "timestamp", fetched_at, price, bid, ask,
               volume_24h FROM acc
        UNION ALL SELECT 'poll', poll_id, product_id, "timestamp", fetched_at, price, bid, ask, volume_24h FROM k)
SELECT source, min(source_id) AS source_id, product_id, "timestamp", fetched_at, price, bid, ask, volume_24h
FROM u GROUP BY source, product_id, "timestamp", fetched_at, price, bid, ask, volume_24h
"""
