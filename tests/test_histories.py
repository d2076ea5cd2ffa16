"""Tables made from several sources, against reference SQL on generated and odd tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import check_query
from tests.conftest import duck_for
from tickframe.operators import backfill as B
from tickframe.operators import ticks as TK
from tickframe.plans import histories as H
from tickframe.plans import model as PM
from tickframe.plans import ticks as PT
from tickframe.sources import archive as A
from tickframe.sources.table_sets import TableSet
from tickframe.sources.tables import read_table

QUERIES = {
    "read_candle_files": (H.read_candle_files, H.READ_CANDLE_FILES_SQL, ["product_id", "time"]),
    "trade_candles_from_history_gaps": (H.trade_candles_from_history_gaps, H.TRADE_CANDLES_FROM_HISTORY_GAPS_SQL, ["product_id", "time"]),
    "hourly_price_series": (H.hourly_price_series, H.HOURLY_PRICE_SERIES_SQL, ["product_id", "time"]),
    "merge_candle_history": (H.merge_candle_history, H.MERGE_CANDLE_HISTORY_SQL, ["product_id", "time"]),
    "enriched_feature_table": (H.enriched_feature_table, H.ENRICHED_FEATURE_TABLE_SQL, ["product_id", "time"]),
    "publish_histories": (H.publish_histories, H.PUBLISH_HISTORIES_SQL, ["table_name", "product_id"]),
    "poll_schedule_requests": (PT.poll_schedule_requests, PT.POLL_SCHEDULE_REQUESTS_SQL, ["product_id", "due_at"]),
    "poll_schedule_status": (PT.poll_schedule_status, PT.POLL_SCHEDULE_STATUS_SQL, ["product_id", "due_at"]),
    "recover_old_payloads": (PT.recover_old_payloads, PT.RECOVER_OLD_PAYLOADS_SQL, ["poll_id"]),
}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_reference_sql(spark, request, name, folder):
    run, sql, key = QUERIES[name]
    data = request.getfixturevalue(folder)
    check_query(spark, duck_for(data), run, data, sql, key)


def test_resumed_backfill_covers_what_is_open_and_nothing_kept(spark, sf_dir):
    runs = read_table(spark, sf_dir, "backfill_runs")
    cutoff = {r["run_id"]: r for r in B.backfill_cutoff(runs, read_table(spark, sf_dir, "candle_pages")).collect()}
    opened, kept = {}, {}
    for w in B.backfill_plan(runs, with_granularity=True).collect():
        key, c = (w["product_id"], w["granularity"]), cutoff[w["run_id"]]
        if w["page_no"] < c["kept_pages"]:
            kept.setdefault(key, []).append((w["window_start"], w["window_end"]))
        elif c["stop_reason"] in ("failed", "missing"):
            opened.setdefault(key, []).append((w["window_start"], w["window_end"]))
    want = {}
    for key, spans in opened.items():
        edges = sorted({t for s in spans + kept.get(key, []) for t in s})
        inside = lambda a, b, of: any(s <= a and b <= e for s, e in of)
        free = [(a, b) for a, b in zip(edges, edges[1:]) if inside(a, b, spans) and not inside(a, b, kept.get(key, []))]
        stretches = []
        for a, b in free:
            if stretches and stretches[-1][1] == a:
                a = stretches.pop()[0]
            stretches.append((a, b))
        pages = []
        for a, b in reversed(stretches):
            while b > a:
                start = max(a, b - datetime.timedelta(seconds=key[1] * 300))
                pages.append((start, b))
                b = start
        want |= {(*key, i): p for i, p in enumerate(pages)}
    got = H.resume_backfill_plan(spark, sf_dir).collect()
    assert want and {tuple(r)[:3]: (r["window_start"], r["window_end"]) for r in got} == want


def test_readers_keep_the_earlier_set_until_the_next_is_whole(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path / "set"))
    with pytest.raises(LookupError):
        tables.read("a")
    tables.publish({"a": spark.range(3), "b": spark.range(1)})
    broken = spark.range(1).select(F.raise_error(F.lit("stopped midway")).alias("id"))
    with pytest.raises(Exception, match="stopped midway"):
        tables.publish({"a": spark.range(5), "b": broken})
    assert tables.read("a").count() == 3
    tables.publish({"a": spark.range(4), "b": spark.range(2)})
    tables.drop_replaced()
    assert TableSet(spark, str(tmp_path / "set")).read("a").count() == 4


def test_backtest_follows_from_its_scores(spark, sf_dir):
    rows = PM.backtest_direction_model(spark, sf_dir).orderBy("product_id", "time").collect()
    split = PM.chronological_split(spark, sf_dir).where("split = 'test'")
    assert {(r["product_id"], r["time"]) for r in rows} == {(r["product_id"], r["time"]) for r in split.collect()}
    product = None
    for r in rows:
        if r["product_id"] != product:
            product, held, always = r["product_id"], 1.0, 1.0
        gain = r["next_return"] or 0.0
        assert 0 <= r["prob_up"] <= 1 and r["position"] == (r["prob_up"] > 0.5)
        held, always = held * (1 + r["position"] * gain), always * (1 + gain)
        assert r["strategy_growth"] == pytest.approx(held) and r["hold_growth"] == pytest.approx(always)


@pytest.mark.parametrize("text", ["{'price':'5'}", '{"price":5,"bid":NaN}', '{"price":"5"}'])
def test_only_valid_json_counts(spark, text):
    """Made-up bodies: single quotes and NaN aren't JSON."""
    good = text == '{"price":"5"}'
    poll = spark.sql("SELECT 1L poll_id, 'A' product_id, now() fetched_at, now() landed_at, 200 status, 1 attempts").withColumn("body", F.lit(text))
    assert TK.poll_outcomes(poll).first()["outcome"] == ("ok" if good else "bad_payload")
    line = text.replace('"5"', '5,"timestamp":"2024-01-01T00:00:00Z"').replace("'5'", "5,'timestamp':'2024-01-01T00:00:00Z'")
    lines = spark.createDataFrame([(1, "a/P/prices.jsonl", 1, line)], "line_id long, path string, line_no long, line string")
    assert A.classify_lines(lines).first()["status"] == ("accepted" if good else "rejected")


@pytest.mark.parametrize("body,kind", [("[['1704067200',1,2,3,4,5]]", "failed"), ("[[1704067200,NaN,2,3,4,5]]", "failed"), ("[[1704067200,1,2,3,4,5]]", "data")])
def test_only_valid_json_pages_count(spark, body, kind):
    """Made-up page bodies."""
    page = spark.sql("SELECT 1L page_id, 1L run_id, 0 page_no, now() fetched_at").withColumn("body", F.lit(body))
    assert B.resolved_pages(page).first()["kind"] == kind
