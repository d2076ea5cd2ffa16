"""Per-product inventory of what every landing table holds, for operators.

One row per listed product: its status and listing times, then for each
source the number of records and the first and last time seen: distinct
trades, ok ticks from polls, accepted archive lines and hourly candles of the
stored history. Every source is aggregated per product before the joins, so
the joins only see one row per product and source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import ticks as TK
from tickframe.operators import trades as TR
from tickframe.operators.candles import hourly
from tickframe.plans.backfill import BACKFILL_CHAIN, history_frame
from tickframe.plans.archive import ARCHIVE_CHAIN
from tickframe.plans.ticks import _POLL_OUTCOMES
from tickframe.sources import archive as A
from tickframe.sources.tables import read_table


def _span(df: DataFrame, time_col: str, prefix: str) -> DataFrame:
    return df.groupBy("product_id").agg(
        F.count(F.lit(1)).alias(prefix),
        F.min(time_col).alias(f"first_{prefix}"),
        F.max(time_col).alias(f"last_{prefix}"),
    )


def product_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed product: records and time span in every source."""
    products = read_table(spark, data_dir, "products").select("product_id", "status", "listed_at", "delisted_at")
    parts = [
        _span(TR.dedupe_trades(read_table(spark, data_dir, "trades")), "ts", "trades"),
        _span(TK.ok_ticks(read_table(spark, data_dir, "ticker_polls")), "timestamp", "ticks"),
        _span(A.read_tick_history(read_table(spark, data_dir, "tick_lines")), "timestamp", "archive"),
        _span(hourly(history_frame(spark, data_dir)), "time", "candles"),
    ]
    out = products
    for part in parts:
        out = out.join(part, "product_id", "left")
    counts = ["trades", "ticks", "archive", "candles"]
    return out.select(
        "product_id", "status", "listed_at", "delisted_at",
        *[x for c in counts for x in (F.coalesce(F.col(c), F.lit(0)).alias(c), f"first_{c}", f"last_{c}")],
    )


PRODUCT_DATA_INVENTORY_SQL = (
    BACKFILL_CHAIN.rstrip() + ",\n" + _POLL_OUTCOMES.strip()[len("WITH"):].rstrip() + ",\n"
    + ARCHIVE_CHAIN.strip()[len("WITH"):] + """
, td AS (SELECT DISTINCT trade_id, product_id, timezone('UTC', ts) AS ts FROM trades),
a1 AS (SELECT product_id, count(*) AS n, min(ts) AS f, max(ts) AS l FROM td GROUP BY 1),
a2 AS (SELECT product_id, count(*) AS n, min("timestamp") AS f, max("timestamp") AS l FROM k GROUP BY 1),
a3 AS (SELECT product_id, count(*) AS n, min("timestamp") AS f, max("timestamp") AS l FROM acc GROUP BY 1),
a4 AS (SELECT product_id, count(*) AS n, min("time") AS f, max("time") AS l FROM hist WHERE granularity = 3600
       GROUP BY 1)
SELECT p.product_id, p.status, timezone('UTC', p.listed_at) AS listed_at, timezone('UTC', p.delisted_at) AS delisted_at,
       coalesce(a1.n, 0) AS trades, a1.f AS first_trades, a1.l AS last_trades,
       coalesce(a2.n, 0) AS ticks, a2.f AS first_ticks, a2.l AS last_ticks,
       coalesce(a3.n, 0) AS archive, a3.f AS first_archive, a3.l AS last_archive,
       coalesce(a4.n, 0) AS candles, a4.f AS first_candles, a4.l AS last_candles
FROM products p LEFT JOIN a1 USING (product_id) LEFT JOIN a2 USING (product_id) LEFT JOIN a3 USING (product_id)
LEFT JOIN a4 USING (product_id)
""")


def retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses of both fetchers by attempts used, final status and success.

    Each poll and each page counts once (copies share their id). A null status
    (no response at all) is a value of its own. Used to tune retry counts and
    pauses: many successes on the last attempt call for more attempts or longer
    pauses, many exhausted 429s for a slower request rate.
    """
    polls = read_table(spark, data_dir, "ticker_polls").dropDuplicates(["poll_id"]).select(
        F.lit("ticker").alias("source"), "attempts", "status", F.col("body").isNotNull().alias("succeeded"))
    pages = read_table(spark, data_dir, "candle_pages").dropDuplicates(["page_id"]).select(
        F.lit("candles").alias("source"), "attempts", "status", F.col("body").isNotNull().alias("succeeded"))
    return polls.unionByName(pages).groupBy("source", "attempts", "status", "succeeded").agg(
        F.count(F.lit(1)).alias("responses"))


RETRY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT poll_id, attempts, status, body IS NOT NULL AS succeeded FROM ticker_polls),
c AS (SELECT DISTINCT page_id, attempts, status, body IS NOT NULL AS succeeded FROM candle_pages)
SELECT 'ticker' AS source, attempts, status, succeeded, count(*) AS responses FROM p GROUP BY ALL
UNION ALL
SELECT 'candles', attempts, status, succeeded, count(*) FROM c GROUP BY ALL
"""
