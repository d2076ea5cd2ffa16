"""Approximate queries stay inside their stated error against exact counts and ranks."""

import numpy as np
import pytest

from tickframe.operators import ticks as TK
from tickframe.operators import trades as TR


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf0.01" else odd_dir


def _rank_ok(values: np.ndarray, reported: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    ranks = np.flatnonzero(values == reported) + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_distinct_trades_within_five_percent(spark, folder):
    trades = spark.read.parquet(f"{folder}/trades.parquet")
    got = TR.approx_distinct_trades_daily(trades).toPandas()
    exact = (trades.selectExpr("product_id", "to_date(ts) AS day", "trade_id").distinct()
             .groupBy("product_id", "day").count().toPandas())
    merged = got.merge(exact, on=["product_id", "day"])
    assert len(merged) == len(exact) == len(got)
    assert ((merged.trades_approx - merged["count"]).abs() <= 0.05 * merged["count"]).all()


def test_trade_size_quantiles_within_rank_error(spark, folder):
    trades = spark.read.parquet(f"{folder}/trades.parquet")
    got = TR.approx_trade_size_quantiles(trades).toPandas().set_index("product_id")
    sizes = TR.dedupe_trades(trades).select("product_id", "size").toPandas()
    for product, g in sizes.groupby("product_id"):
        row = got.loc[product]
        assert row.trades == len(g)
        for q, col in ((0.5, "p50"), (0.99, "p99")):
            assert _rank_ok(g["size"].to_numpy(), row[col], q), (product, col)


def test_tick_age_quantiles_within_rank_error(spark, folder):
    polls = spark.read.parquet(f"{folder}/ticker_polls.parquet")
    got = TK.tick_age_quantiles(polls).toPandas().set_index("product_id")
    o = TK.poll_outcomes(polls).where("outcome = 'ok' AND time_from_payload").selectExpr(
        "product_id", "(unix_micros(fetched_at) - unix_micros(timestamp)) / 1e6 AS age").toPandas()
    for product, g in o.groupby("product_id"):
        row = got.loc[product]
        assert row.ticks == len(g)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(g["age"].to_numpy(), row[col], q), (product, col)
