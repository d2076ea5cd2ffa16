"""Jobs that judge trading ideas by the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.lead_lag import lead_lag
from tickframe.operators.trades import hourly_returns
from tickframe.sources.tables import read_table


def lead_lag_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others whose last hourly move says most about its next one."""
    return lead_lag(hourly_returns(read_table(spark, data_dir, "trades")))


LEAD_LAG_PRODUCTS_SQL = """
WITH t AS (SELECT DISTINCT trade_id, product_id, timezone('UTC', ts) AS ts, price FROM trades),
c AS (SELECT product_id, date_trunc('hour', ts) AS "time", last(price ORDER BY ts, trade_id) AS "close"
      FROM t WHERE price > 0 AND NOT isnan(price) GROUP BY 1, 2),
r AS (SELECT a.product_id, a."time", a."close" / b."close" - 1 AS ret
      FROM c a JOIN c b ON a.product_id = b.product_id AND b."time" = a."time" - INTERVAL 1 HOUR),
p AS (SELECT f.product_id AS follower, l.product_id AS leader, count(*) AS n_hours, corr(l.ret, f.ret) AS "corr"
      FROM r f JOIN r l ON l."time" = f."time" - INTERVAL 1 HOUR AND l.product_id <> f.product_id
      GROUP BY 1, 2
      HAVING count(*) >= 24 AND min(l.ret) < max(l.ret) AND min(f.ret) < max(f.ret))
SELECT follower, row_number() OVER (PARTITION BY follower ORDER BY round(abs("corr"), 12) DESC, leader)::INT AS rank,
       leader, n_hours, "corr"
FROM p QUALIFY rank <= 5
"""
