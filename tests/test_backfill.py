"""Backfill jobs against reference SQL, and the worked page example end to end."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import check_query
from tests.conftest import duck_for
from tickframe.operators.backfill import Backfill, backfill_plan, page_rows
from tickframe.plans import backfill as P

CASES = [
    ("backfill_plan", P.BACKFILL_PLAN_SQL, ["run_id", "page_no"]),
    ("backfill_cutoff", P.BACKFILL_CUTOFF_SQL, ["run_id"]),
    ("backfill_candles", P.BACKFILL_CANDLES_SQL, ["run_id", "time"]),
    ("backfill_progress", P.BACKFILL_PROGRESS_SQL, ["run_id", "page_no"]),
    ("candle_history", P.CANDLE_HISTORY_SQL, ["product_id", "granularity", "time"]),
    ("backfill_run_report", P.BACKFILL_RUN_REPORT_SQL, ["run_id"]),
    ("missing_pages", P.MISSING_PAGES_SQL, ["run_id", "page_no"]),
    ("candle_revisions", P.CANDLE_REVISIONS_SQL, ["product_id", "granularity", "time", "new_run_id"]),
    ("incremental_backfill_plan", P.INCREMENTAL_BACKFILL_PLAN_SQL, ["product_id", "page_no"]),
    ("candles_outside_window", P.CANDLES_OUTSIDE_WINDOW_SQL, ["page_id", "pos"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql, key):
    check_query(spark, duck, getattr(P, name), sf_dir, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    check_query(spark, duck_for(odd_dir), getattr(P, name), odd_dir, sql, key)


def test_rejected_rows_match_reference_positions(spark, duck, sf_dir):
    got = P.rejected_candle_rows(spark, sf_dir).select("page_id", "pos").orderBy("page_id", "pos").collect()
    want = duck.execute(P.REJECTED_CANDLE_ROWS_SQL).fetchall()
    assert [(r[0], r[1]) for r in got] == sorted((r[0], r[3]) for r in want)


RUNS = "run_id BIGINT, product_id STRING, requested_at TIMESTAMP, days_back INT, granularity INT, allow_partial BOOLEAN"
PAGES = ("page_id BIGINT, run_id BIGINT, product_id STRING, page_no INT, window_start TIMESTAMP, "
         "window_end TIMESTAMP, fetched_at TIMESTAMP, status INT, attempts INT, body STRING, error STRING")


def _pages(spark, bodies, run_id=1, product="ABC-USD"):
    t = dt.datetime(2024, 1, 1, 6)
    rows = [(run_id * 100 + i, run_id, product, i, t, t, t, 200, 1, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGES)


def test_plan_sizes(spark):
    t = dt.datetime(2025, 1, 1, 12, 30, 15, 123456)
    runs = spark.createDataFrame([(1, "A", t, None, 3600, False), (2, "A", t, 25, 3600, False),
                                  (3, "A", t, 1, 3600, False), (4, "A", t, 0, 3600, False)], RUNS)
    counts = {r["run_id"]: r["count"] for r in backfill_plan(runs).groupBy("run_id").count().collect()}
    assert counts == {1: 30, 2: 2, 3: 1}
    oldest = backfill_plan(runs).where("run_id = 1 AND page_no = 29").first()
    assert oldest["window_end"] - oldest["window_start"] == dt.timedelta(hours=60)
    assert oldest["window_start"] == t - dt.timedelta(days=365)


def test_worked_pages(spark):
    """Overlapping pages: the older window wins, labels and cut-off follow (made-up pages)."""
    bodies = [
        "[[1704085200,100,106,101,105,5],[1704078000,100,103,102,101,4],[1704074400,90,110,102,99,3]]",
        "[[1704074400,101,103,102,102,3],[1704070800,99,103,100,102,2],[1704067200,98,101,99,100,1]]",
        "[]",
        "[[1704063600,1,1,1,1,1]]",
    ]
    # 200 days of hourly candles plan 17 pages, so pages 0..3 are all inside the plan.
    runs = spark.createDataFrame([(1, "ABC-USD", dt.datetime(2024, 1, 1, 6), 200, 3600, False)], RUNS)
    bf = Backfill(runs, _pages(spark, bodies))
    cut = bf.cutoff.first()
    assert (cut["stop_page"], cut["stop_reason"], cut["kept_pages"]) == (2, "empty", 2)
    candles = {r["time"].hour: (r["open"], r["high"], r["low"], r["close"], r["volume"])
               for r in bf.candles.collect()}
    assert candles == {0: (99, 101, 98, 100, 1), 1: (100, 103, 99, 102, 2), 2: (102, 103, 101, 102, 3),
                       3: (102, 103, 100, 101, 4), 5: (101, 106, 100, 105, 5)}
    progress = [(r["page_no"], r["elements"], r["new_candles"], r["total_candles"])
                for r in bf.progress().orderBy("page_no").collect()]
    assert progress == [(0, 3, 3, 3), (1, 3, 2, 5)]
    assert bf.run_report().first()["verdict"] == "accepted"


def test_failed_page_refuses_unless_partial(spark):
    bodies = ["[[1704085200,100,106,101,105,5]]", None]
    for partial, verdict in ((False, "refused"), (True, "accepted")):
        runs = spark.createDataFrame([(1, "ABC-USD", dt.datetime(2024, 1, 1, 6), 200, 3600, partial)], RUNS)
        bf = Backfill(runs, _pages(spark, bodies))
        assert bf.run_report().first()["verdict"] == verdict
        assert bf.history().count() == (1 if partial else 0)


def test_malformed_rows_are_quarantined(spark):
    body = '[[1704085200,100,106,101,105,5],[1704081600,1,2,3],{"a":1},null,[1704078000,"1","2","3","4",null]]'
    runs = spark.createDataFrame([(1, "ABC-USD", dt.datetime(2024, 1, 1, 6), 1, 3600, False)], RUNS)
    bf = Backfill(runs, _pages(spark, [body]))
    assert bf.candles.count() == 1
    assert sorted(r["pos"] for r in bf.rejected.collect()) == [1, 2, 3, 4]


def test_history_write_replaces_only_touched_partitions(spark, tmp_path):
    from tickframe.plans.backfill import read_history, write_history
    path = str(tmp_path / "history")
    runs = spark.createDataFrame([(1, "A-USD", dt.datetime(2024, 1, 1, 6), 1, 3600, False),
                                  (2, "B-USD", dt.datetime(2024, 1, 1, 6), 1, 3600, False)], RUNS)
    pages = _pages(spark, ["[[1704085200,100,106,101,105,5]]"], 1, "A-USD").unionByName(
        _pages(spark, ["[[1704085200,200,206,201,205,5]]"], 2, "B-USD"))
    write_history(Backfill(runs, pages).history(), path)
    newer = spark.createDataFrame([(3, "A-USD", dt.datetime(2024, 1, 2, 6), 1, 3600, False)], RUNS)
    write_history(Backfill(newer, _pages(spark, ["[[1704171600,7,9,8,8,1]]"], 3, "A-USD")).history(), path)
    got = {(r["product_id"], r["run_id"]) for r in read_history(spark, path).collect()}
    assert got == {("A-USD", 3), ("B-USD", 2)}
    assert read_history(spark, path).where(F.col("product_id") == "A-USD").count() == 1


def test_candle_outside_its_window_is_reported(spark):
    # Made-up page: its second row is a day older than the window it answers.
    body = "[[1704085200,100,106,101,105,5],[1703998800,1,2,1,2,1]]"
    runs = spark.createDataFrame([(1, "ABC-USD", dt.datetime(2024, 1, 1, 6), 1, 3600, False)], RUNS)
    t = dt.datetime(2024, 1, 1, 6)
    pages = spark.createDataFrame([(100, 1, "ABC-USD", 0, t - dt.timedelta(hours=24), t, t, 200, 1, body, None)],
                                  PAGES)
    from tickframe.operators.backfill import candles_outside_window
    got = candles_outside_window(Backfill(runs, pages)).collect()
    assert [(r["pos"], r["time"]) for r in got] == [(1, dt.datetime(2023, 12, 31, 5))]


def test_incremental_plan_stops_at_the_latest_candle(spark):
    from tickframe.operators.backfill import incremental_backfill_plan

    schema = ("product_id STRING, granularity INT, time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
              "close DOUBLE, volume DOUBLE, run_id BIGINT")
    history = spark.createDataFrame([
        ("A-USD", 3600, dt.datetime(2025, 12, 31, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1),
        ("B-USD", 3600, dt.datetime(2026, 1, 1, 0), 1.0, 1.0, 1.0, 1.0, 1.0, 2),
        ("C-USD", 86400, dt.datetime(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 3),
    ], schema)
    plan = incremental_backfill_plan(history, "2026-01-01 00:00:00").collect()
    assert [(r["product_id"], r["page_no"], r["window_start"], r["window_end"]) for r in plan] == [
        ("A-USD", 0, dt.datetime(2025, 12, 31, 1), dt.datetime(2026, 1, 1))]


def test_strict_history_job_fails_visibly_but_keeps_accepted(spark, tmp_path):
    from tickframe.plans.backfill import BackfillRefused, candle_history_job, read_history

    runs = spark.createDataFrame([(1, "A-USD", dt.datetime(2024, 1, 1, 6), 200, 3600, False),
                                  (2, "B-USD", dt.datetime(2024, 1, 1, 6), 1, 3600, False)], RUNS)
    pages = _pages(spark, ["[[1704085200,100,106,101,105,5]]", None], 1, "A-USD").unionByName(
        _pages(spark, ["[[1704085200,200,206,201,205,5]]"], 2, "B-USD"))
    path = str(tmp_path / "history")
    with pytest.raises(BackfillRefused):
        candle_history_job(Backfill(runs, pages), path, strict=True)
    assert {r["product_id"] for r in read_history(spark, path).collect()} == {"B-USD"}


def test_later_pages_count_in_the_same_session(spark, tmp_path):
    """A query sees pages that landed after an earlier query on the same folder (made-up pages)."""
    t = dt.datetime(2024, 1, 1, 6)
    runs = spark.createDataFrame([(1, "A-USD", t, 1, 3600, False), (2, "B-USD", t, 1, 3600, False)], RUNS)
    runs.write.parquet(f"{tmp_path}/backfill_runs.parquet")
    pages = f"{tmp_path}/candle_pages.parquet"
    _pages(spark, ["[[1704085200,1,3,2,2,5]]"], 1, "A-USD").write.parquet(pages)
    assert P.backfill_candles(spark, str(tmp_path)).count() == 1
    _pages(spark, ["[[1704085200,1,3,2,2,5],[-3600,1,3,2,2,5]]"], 2, "B-USD").write.mode("append").parquet(pages)
    assert P.backfill_candles(spark, str(tmp_path)).count() == 3  # one of them before 1970


def test_older_run_applied_later_changes_nothing(spark, tmp_path):
    path, t = str(tmp_path / "history"), dt.datetime(2024, 1, 1, 6)
    for run, day in ((2, 1), (1, 0)):
        runs = spark.createDataFrame([(run, "A-USD", t + dt.timedelta(days=day), 1, 3600, False)], RUNS)
        P.candle_history_job(Backfill(runs, _pages(spark, ["[[1704085200,1,3,2,2,5]]"], run, "A-USD")), path)
    assert [r["run_id"] for r in P.read_history(spark, path).collect()] == [2]


def test_text_after_a_page_makes_it_failed(spark):
    """Made-up damaged page: a whole array, then more text."""
    runs = spark.createDataFrame([(1, "ABC-USD", dt.datetime(2024, 1, 1, 6), 1, 3600, False)], RUNS)
    assert Backfill(runs, _pages(spark, ["[[1704085200,1,3,2,2,5]] tail"])).cutoff.first()["stop_reason"] == "failed"


def test_text_that_holds_a_row_is_no_row(spark):
    """Made-up damaged page: its second element is a string with an array in it."""
    runs = spark.createDataFrame([(1, "ABC-USD", dt.datetime(2024, 1, 1, 6), 1, 3600, False)], RUNS)
    body = '[[1704085200,1,3,2,2,5], "[1704088800,1,3,2,2,5]", ["1704092400","1",3,2,2,5]]'
    rows = Backfill(runs, _pages(spark, [body])).rows
    assert [r["valid"] for r in rows.orderBy("pos").collect()] == [True, False, True]
    assert rows.where("pos = 1").first()["element"] == '"[1704088800,1,3,2,2,5]"'


def test_pages_left_in_one_task_are_parsed_in_several(spark):
    kept = spark.range(64).select(
        F.col("id").alias("page_id"), F.lit(1).alias("run_id"), F.lit("A-USD").alias("product_id"), F.lit(0).alias("page_no"),
        F.array(F.lit("[3600, 1, 2, 1, 2, 5]")).alias("elements"),
    ).coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a table would be put together again
    try:
        rows = page_rows(kept).where("valid").select(F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 64 and len({r["task"] for r in rows}) > 4
