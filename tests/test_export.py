"""JSON Lines export round trip and the scheduler exit status."""

import glob
import json
import os
from datetime import datetime

from tickframe.plans import backfill as P
from tickframe.plans import ticks as T


def test_export_round_trip(spark, sf_dir, tmp_path):
    path = str(tmp_path / "jsonl")
    P.export_candles_jsonl(spark, sf_dir, path)
    history = P.history_frame(spark, sf_dir).toPandas()
    folders = sorted(glob.glob(f"{path}/_granularity=*/_product=*"))
    found = {(int(f.split("_granularity=")[1].split("/")[0]), os.path.basename(f).split("=", 1)[1]) for f in folders}
    assert found == set(zip(history.granularity, history.product_id))
    for folder in folders:
        product = os.path.basename(folder).split("=", 1)[1]
        files = [f for f in glob.glob(f"{folder}/*") if not os.path.basename(f).startswith((".", "_"))]
        assert len(files) == 1, files
        with open(files[0], encoding="utf-8") as fh:
            records = [json.loads(line) for line in fh.read().splitlines()]
        times = [datetime.fromisoformat(r["time"]) for r in records]
        assert times == sorted(times)
        assert {r["symbol"] for r in records} == {product}
        assert list(records[0]) == ["time", "symbol", "open", "high", "low", "close", "volume"]
        width = int(folder.split("_granularity=")[1].split("/")[0])
        mine = history[(history.product_id == product) & (history.granularity == width)].sort_values("time")
        assert len(mine) == len(records)
        assert [r["close"] for r in records] == mine["close"].tolist()


def test_exit_code_signals_days_without_ticks(spark, sf_dir):
    status = T.run_status_by_day(spark, sf_dir).toPandas()
    failing = status[status.exit_code == 1].day.iloc[0]
    passing = status[status.exit_code == 0]
    assert T.run_exit_code(spark, sf_dir, str(failing)) == 1
    if len(passing):
        assert T.run_exit_code(spark, sf_dir, str(passing.day.iloc[0])) == 0
