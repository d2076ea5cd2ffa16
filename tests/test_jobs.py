"""Writing jobs: idempotent reruns, partition layout and merge equivalence."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same
from tickframe.operators import ticks as TK
from tickframe.operators import trades as TR
from tickframe.plans import ticks as PT
from tickframe.plans import trades as P


def test_deduped_trade_table_is_idempotent(spark, sf_dir, tmp_path):
    trades = spark.read.parquet(f"{sf_dir}/trades.parquet").where(F.col("product_id").isin(
        [r[0] for r in spark.read.parquet(f"{sf_dir}/trades.parquet").select("product_id").distinct()
         .orderBy("product_id").limit(3).collect()]))
    path = str(tmp_path / "trades")
    P.write_deduped_trades(trades, path)
    P.write_deduped_trades(trades, path)
    stored = P.read_deduped_trades(spark, path)
    assert stored.count() == TR.dedupe_trades(trades).count()
    assert all(d.startswith("product_id=") for d in os.listdir(path) if not d.startswith(("_", ".")))
    first = sorted(os.listdir(path))[-1]
    assert all(d.startswith("day=") for d in os.listdir(os.path.join(path, first)) if not d.startswith((".", "_")))


def test_daily_merge_equals_whole_feed_and_reapply_changes_nothing(spark, sf_dir, tmp_path):
    trades = spark.read.parquet(f"{sf_dir}/trades.parquet")
    some = [r[0] for r in trades.select("product_id").distinct().orderBy("product_id").limit(4).collect()]
    trades = trades.where(F.col("product_id").isin(some) & (F.col("received_at") < "2025-10-08"))
    store = str(tmp_path / "store")
    days = [r[0] for r in trades.select(F.to_date("received_at")).distinct().orderBy(1).collect()]
    for day in days:
        P.merge_trade_batch(spark, trades.where(F.to_date("received_at") == F.lit(day)), day, store)
    once = P.read_candle_store(spark, store).toPandas()
    P.merge_trade_batch(spark, trades.where(F.to_date("received_at") == F.lit(days[2])), days[2], store)
    twice = P.read_candle_store(spark, store).toPandas()
    want = TR.trade_candles(trades, 3600).toPandas()
    assert_same(once, want, ["product_id", "time"], rtol=1e-9, atol=1e-9)
    assert_same(twice, want, ["product_id", "time"], rtol=1e-9, atol=1e-9)


def test_second_ingest_reports_the_new_polls(spark, sf_dir, tmp_path):
    polls = spark.read.parquet(f"{sf_dir}/ticker_polls.parquet")
    history, quarantine = str(tmp_path / "ticks"), str(tmp_path / "quarantine")
    half = polls.where("poll_id % 2 = 0")
    PT.ingest_job(spark, half, history, quarantine)
    second = PT.ingest_job(spark, polls, history, quarantine)
    new = polls.where("poll_id % 2 <> 0").select("poll_id").distinct().count()
    assert second.agg(F.sum("polls")).first()[0] == new > 0


def test_text_after_a_ticker_body_is_a_bad_payload(spark, sf_dir):
    """Made-up damaged bodies: an object, then more text or another object."""
    one = spark.read.parquet(f"{sf_dir}/ticker_polls.parquet").limit(1)
    for body, outcome in (('{"price":"5"}', "ok"), ('{"price":"5"} x', "bad_payload"), ('{"price":"5"}{"price":"6"}', "bad_payload")):
        assert TK.poll_outcomes(one.withColumn("body", F.lit(body))).first()["outcome"] == outcome


def test_ingest_rerun_adds_no_rows(spark, sf_dir, tmp_path):
    polls = spark.read.parquet(f"{sf_dir}/ticker_polls.parquet")
    history, quarantine = str(tmp_path / "ticks"), str(tmp_path / "quarantine")
    first = PT.ingest_job(spark, polls, history, quarantine)
    assert first.agg(F.sum("polls")).first()[0] == polls.select("poll_id").distinct().count()
    second = PT.ingest_job(spark, polls, history, quarantine)
    assert second.count() == 0
    stored = spark.read.parquet(history)
    assert stored.count() == TK.ok_ticks(polls).count()
    assert spark.read.parquet(quarantine).count() == TK.rejected_polls(polls).count()
