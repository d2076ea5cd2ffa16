"""Reports over the candle history and the labelled table against reference SQL."""

import pandas as pd
import pytest

from tests.compare import assert_same, check_query
from tests.conftest import duck_for
from tickframe.plans import candles as C
from tickframe.plans import model as M

CASES = [
    (C, "resample_candles", C.RESAMPLE_CANDLES_SQL, ["product_id", "day"]),
    (C, "candle_gaps", C.CANDLE_GAPS_SQL, ["product_id", "gap_start"]),
    (C, "candle_integrity", C.CANDLE_INTEGRITY_SQL, ["product_id", "granularity", "time"]),
    (C, "candle_coverage", C.CANDLE_COVERAGE_SQL, ["product_id", "granularity"]),
    (C, "head_candles", C.HEAD_CANDLES_SQL, ["product_id", "granularity", "time"]),
    (C, "describe_candles", C.DESCRIBE_CANDLES_SQL, ["product_id", "granularity", "measure"]),
    (C, "rolling_features", C.ROLLING_FEATURES_SQL, ["product_id", "time"]),
    (C, "max_drawdown", C.MAX_DRAWDOWN_SQL, ["product_id"]),
    (C, "top_movers_daily", C.TOP_MOVERS_DAILY_SQL, ["day", "rank"]),
    (C, "candle_reconciliation", C.CANDLE_RECONCILIATION_SQL, ["product_id", "time"]),
    (C, "ewma_close", C.EWMA_CLOSE_SQL, ["product_id", "time"]),
    (C, "tick_candle_divergence", C.TICK_CANDLE_DIVERGENCE_SQL, ["poll_id"]),
    (M, "direction_labels", M.DIRECTION_LABELS_SQL, ["product_id", "time"]),
    (M, "feature_table", M.FEATURE_TABLE_SQL, ["product_id", "time"]),
    (M, "train_test_split", M.TRAIN_TEST_SPLIT_SQL, ["product_id", "time"]),
    (M, "chronological_split", M.CHRONOLOGICAL_SPLIT_SQL, ["product_id", "time"]),
    (M, "label_balance", M.LABEL_BALANCE_SQL, ["product_id", "split"]),
    (M, "describe_labelled", M.DESCRIBE_LABELLED_SQL, ["product_id", "measure"]),
    (M, "label_candles", M.LABEL_CANDLES_SQL, ["product_id", "time"]),
]


@pytest.mark.parametrize("mod,name,sql,key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, mod, name, sql, key):
    check_query(spark, duck, getattr(mod, name), sf_dir, sql, key, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("mod,name,sql,key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, mod, name, sql, key):
    check_query(spark, duck_for(odd_dir), getattr(mod, name), odd_dir, sql, key, rtol=1e-9, atol=1e-9)


def test_ewma_matches_recursion(spark, sf_dir):
    got = C.ewma_close(spark, sf_dir).toPandas().sort_values(["product_id", "time"])
    alpha = 2 / 25
    expected = []
    for _, g in got.groupby("product_id", sort=False):
        ema = None
        for close in g["close"]:
            ema = close if ema is None else alpha * close + (1 - alpha) * ema
            expected.append(ema)
    assert len(got) > 0
    assert pd.Series(expected).sub(got["ema"].reset_index(drop=True)).abs().max() < 1e-9 * got["close"].abs().max()


def test_approx_profile_within_rank_error(spark, sf_dir):
    exact = C.describe_candles(spark, sf_dir).toPandas()
    approx = C.approx_describe_candles(spark, sf_dir).toPandas()
    key = ["product_id", "granularity", "measure"]
    assert_same(approx.drop(columns=["q25", "q50", "q75"]), exact.drop(columns=["q25", "q50", "q75"]), key)
    hist = C.history_frame(spark, sf_dir).toPandas()
    merged = approx.set_index(key)
    for (p, g, m), row in merged.iterrows():
        values = sorted(hist[(hist.product_id == p) & (hist.granularity == g)][m])
        n = len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (p, g, m, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
