"""Trade-feed jobs against reference SQL over the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from tests.compare import check_query
from tickframe.operators import trades as T
from tickframe.plans import trades as P

CASES = [
    ("dedupe_trades", P.DEDUPE_TRADES_SQL, ["product_id", "trade_id"]),
    ("ohlcv_candles", P.OHLCV_CANDLES_SQL, ["product_id", "time"]),
    ("ohlcv_candles_widths", P.OHLCV_CANDLES_WIDTHS_SQL, ["product_id", "width", "time"]),
    ("trade_sequence_gaps", P.TRADE_SEQUENCE_GAPS_SQL, ["product_id", "after_id"]),
    ("feed_outages", P.FEED_OUTAGES_SQL, ["product_id", "outage_start"]),
    ("late_trades", P.LATE_TRADES_SQL, ["product_id", "day"]),
    ("vwap_hourly", P.VWAP_HOURLY_SQL, ["product_id", "hour"]),
    ("side_imbalance_hourly", P.SIDE_IMBALANCE_HOURLY_SQL, ["product_id", "hour"]),
    ("outlier_prints", P.OUTLIER_PRINTS_SQL, ["product_id", "trade_id"]),
    ("volume_by_hour_of_day", P.VOLUME_BY_HOUR_OF_DAY_SQL, ["product_id", "hour_of_day"]),
    ("return_correlation", P.RETURN_CORRELATION_SQL, ["product_id"]),
    ("unknown_products", P.UNKNOWN_PRODUCTS_SQL, ["source", "product_id"]),
    ("inactive_product_activity", P.INACTIVE_PRODUCT_ACTIVITY_SQL, ["source", "product_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql, key):
    check_query(spark, duck, getattr(P, name), sf_dir, sql, key, rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    from tests.conftest import duck_for
    check_query(spark, duck_for(odd_dir), getattr(P, name), odd_dir, sql, key, rtol=1e-7, atol=1e-9)


def test_more_trades_take_more_tasks(spark, monkeypatch, capsys):
    trades = spark.range(1000).select(
        F.lit("A-USD").alias("product_id"), F.col("id").alias("trade_id"), F.timestamp_seconds("id").alias("ts"),
        F.lit(1.0).alias("price"), F.lit(2.0).alias("size"),
    )
    monkeypatch.setattr(T, "TRADES_PER_TASK", 10)
    candles = T.trade_candles(trades)
    candles.explain()
    assert ", 100), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert [(r["volume"], r["trades"]) for r in candles.collect()] == [(2000.0, 1000)]
