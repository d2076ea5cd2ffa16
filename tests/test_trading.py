"""Leading products and paper orders against reference SQL and plain loops."""

import datetime as dt
import random

import numpy as np
import pytest

from tests.compare import check_query
from tests.conftest import duck_for
from tickframe.operators.lead_lag import lead_lag
from tickframe.operators.orders import fill_orders
from tickframe.plans import trading as P

START = dt.datetime(2025, 1, 1, 22, 59, 58)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaders_match_reference_sql(spark, sf_dir, odd_dir, folder):
    data_dir = odd_dir if folder == "odd" else sf_dir
    check_query(spark, duck_for(data_dir), P.lead_lag_products, data_dir, P.LEAD_LAG_PRODUCTS_SQL, ["follower", "rank"], rtol=1e-7, atol=1e-9)


def test_leaders_are_those_of_all_pairs(spark):
    """Made-up returns: one product repeats another an hour later, one never moves, one is a copy."""
    rng = np.random.default_rng(1)
    hours = 60
    base = rng.normal(0, 1e-3, hours)
    series = {"A": base, "B": np.r_[0.0, base[:-1]], "C": base, "D": np.full(hours, 0.1), "E": rng.normal(0, 1e-3, hours)}
    rows = [(p, START.replace(minute=0, second=0) + dt.timedelta(hours=h), float(v)) for p, s in series.items() for h, v in enumerate(s) if p != "E" or h % 9]
    rows += [("E", START, float("nan")), ("short", START, 0.5)]
    returns = spark.createDataFrame(rows, "product_id string, time timestamp, ret double")
    for block in (1, 2, 100):
        got = {(r["follower"], r["rank"]): r for r in lead_lag(returns, leaders=2, block=block).collect()}
        assert [got["B", i]["leader"] for i in (1, 2)] == ["A", "C"]
        assert got["B", 1]["corr"] == pytest.approx(1) and got["B", 1]["n_hours"] == hours - 1
        assert not {"D", "short"} & {x for f, r in got.items() for x in (f[0], r["leader"])}
        assert all(f != r["leader"] for (f, _), r in got.items())


def test_orders_fill_on_the_first_trade_that_reaches_them(spark):
    """Made-up trades and orders, many within one second and around the end of an hour and a day."""
    draw = random.Random(2)
    step = lambda most: START + dt.timedelta(microseconds=draw.randrange(most))
    trades = [("P", step(m), i, float(draw.randrange(0, 12))) for i, m in enumerate([3_000_000] * 60 + [90_000_000_000] * 60)]
    trades += trades[:20] + [("P", trades[0][1], 500, 5.0), ("P", None, 501, 5.0), ("P", START, 502, None), ("P", START, 503, float("nan"))]
    orders = [(i, draw.choice(["buy", "sell"]), "P", step(m), float(draw.randrange(0, 13))) for i, m in enumerate([3_000_000] * 80 + [90_000_000_000] * 80)]
    orders += [(900, "buy", "Q", START, 5.0), (901, "sell", "P", trades[0][1], 1.0)]
    got = fill_orders(
        spark.createDataFrame(orders, "id long, side string, product_id string, placed_at timestamp, limit_price double"),
        spark.createDataFrame(trades, "product_id string, ts timestamp, trade_id long, price double"), ["id"], valid_hours=5,
    ).collect()
    want = {}
    for i, side, product, placed, limit in orders:
        fits = [(ts, n) for p, ts, n, price in trades if p == product and ts and price and price > 0 and placed < ts <= placed + dt.timedelta(hours=5)
                and (price <= limit if side == "buy" else price >= limit)]
        want[i] = min(fits, default=(None, None))
    sides = {o[0]: 1 if o[1] == "buy" else -1 for o in orders}
    assert len(got) == len(orders) and any(w[0] is None for w in want.values())
    for r in got:
        at = want[r["id"]][0]
        position = sum(sides[i] for i, (t, _) in want.items() if t and t <= at) if at else None
        assert (r["filled_at"], r["trade_id"], r["position"]) == (*want[r["id"]], position)
