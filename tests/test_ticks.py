"""Ticker-poll jobs against reference SQL, plus the payload cases one by one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import check_query
from tests.conftest import duck_for
from tickframe.operators import ticks as T
from tickframe.plans import ticks as P

CASES = [
    ("ingest_ticker_polls", P.INGEST_TICKER_POLLS_SQL, ["poll_id"]),
    ("rejected_polls", P.REJECTED_POLLS_SQL, ["poll_id"]),
    ("ingest_outcomes", P.INGEST_OUTCOMES_SQL, ["product_id", "outcome"]),
    ("latest_tick", P.LATEST_TICK_SQL, ["product_id"]),
    ("poll_gaps", P.POLL_GAPS_SQL, ["product_id", "gap_start"]),
    ("daily_poll_health", P.DAILY_POLL_HEALTH_SQL, ["product_id", "day"]),
    ("run_status_by_day", P.RUN_STATUS_BY_DAY_SQL, ["day"]),
    ("late_polls", P.LATE_POLLS_SQL, ["product_id", "day"]),
    ("tick_spread_daily", P.TICK_SPREAD_DAILY_SQL, ["product_id", "day"]),
    ("crossed_quotes", P.CROSSED_QUOTES_SQL, ["poll_id"]),
    ("hourly_tick_bars", P.HOURLY_TICK_BARS_SQL, ["product_id", "hour"]),
    ("tick_price_jumps", P.TICK_PRICE_JUMPS_SQL, ["poll_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql, key):
    check_query(spark, duck, getattr(P, name), sf_dir, sql, key, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    check_query(spark, duck_for(odd_dir), getattr(P, name), odd_dir, sql, key, rtol=1e-9, atol=1e-12)


FETCHED = dt.datetime(2024, 1, 1, 0, 0, 5)

# Made-up ticker bodies covering each validation rule.
BODIES = [
    ('{"price":"100.5","time":"2024-01-01T00:00:01.123456789Z","bid":"100.4","ask":"100.6","volume":"12"}', "ok"),
    ('{"price":100.5}', "ok"),
    ('{"price":"100.5","time":"","bid":"x","ask":"-1"}', "ok"),
    ('{"price":"100.5","time":"junk"}', "ok"),
    ('{"message":"error"}', "bad_payload"),
    ('{"price":null}', "bad_payload"),
    ('{"price":"abc"}', "bad_payload"),
    ('{"price":"1.5d"}', "bad_payload"),
    ('{"data":{"amount":"100.5"}}', "bad_payload"),
    ("[]", "bad_payload"),
    ("null", "bad_payload"),
    ('"text"', "bad_payload"),
    ("{}", "bad_payload"),
    ('{"price":"0"}', "implausible_price"),
    ('{"price":"-3"}', "implausible_price"),
    ('{"price":"-0.0"}', "implausible_price"),
    ('{"price":"NaN"}', "bad_payload"),
    ('{"price":"inf"}', "bad_payload"),
    ('{"price":true}', "bad_payload"),
    ('{"price":"1_000"}', "bad_payload"),
    ('{"price":"0x1p3"}', "bad_payload"),
    ('{"price":"1e999"}', "implausible_price"),
    ('{"price":1e999}', "implausible_price"),
    ('{"price":-1e999}', "implausible_price"),
    ('{"price":"Infinity","volume":1e999}', "bad_payload"),
    ('{"price":" 7.25 "}', "ok"),
    ('{"Price":"7"}', "bad_payload"),
    (None, "fetch_failed"),
]


def test_payload_cases(spark):
    rows = [(i, "ABC-USD", FETCHED, FETCHED, 200, 1, body, None) for i, (body, _) in enumerate(BODIES)]
    polls = spark.createDataFrame(
        rows, "poll_id BIGINT, product_id STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, status INT, "
              "attempts INT, body STRING, error STRING")
    got = {r["poll_id"]: r for r in T.poll_outcomes(polls).collect()}
    for i, (body, expected) in enumerate(BODIES):
        assert got[i]["outcome"] == expected, (body, got[i]["outcome"])
    first = got[0]
    assert first["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 1, 123456)
    assert (first["bid"], first["ask"], first["volume_24h"]) == (100.4, 100.6, 12.0)
    assert got[1]["timestamp"] == FETCHED
    assert got[2]["bid"] is None and got[2]["ask"] == -1.0 and got[2]["timestamp"] == FETCHED
    assert got[3]["timestamp"] == FETCHED


def test_copies_count_once_and_outcomes_cover_every_poll(spark, sf_dir):
    polls = spark.read.parquet(f"{sf_dir}/ticker_polls.parquet")
    distinct = polls.select("poll_id").distinct().count()
    total = T.ingest_outcomes(polls).agg(F.sum("polls")).first()[0]
    assert total == distinct
    ok = T.ok_ticks(polls).count()
    rejected = T.rejected_polls(polls).count()
    assert ok + rejected == distinct
