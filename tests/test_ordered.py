"""Bucketed gap and lag operators against plain per-key windows on a skewed table."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickframe.operators.ordered import bucketed_gaps, bucketed_lag


def _skewed(spark, seed=7):
    """Made-up readings: one hot key with most rows, a few quiet keys, ties and repeats."""
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(6000):
        key = "HOT" if rng.random() < 0.7 else rng.choice(["A", "B", "C"])
        t = start + dt.timedelta(seconds=rng.choice([rng.randint(0, 40 * 86400), 3600 * rng.randint(0, 960)]))
        rows.append((i, key, t, rng.uniform(1, 100)))
    rows += [(10_000 + i, k, t, p) for i, (_, k, t, p) in enumerate(rows[:50])]
    return spark.createDataFrame(rows, "id BIGINT, key STRING, t TIMESTAMP, v DOUBLE")


def test_bucketed_gaps_equal_plain_window(spark):
    df = _skewed(spark)
    for seconds in (1800.0, 6 * 3600.0):
        got = bucketed_gaps(df, "key", "t", seconds).toPandas()
        w = Window.partitionBy("key").orderBy("t")
        plain = (
            df.select("key", "t").distinct()
            .select("key", F.lag("t").over(w).alias("gap_start"), F.col("t").alias("gap_end"))
            .where((F.unix_micros("gap_end") - F.unix_micros("gap_start")) > int(seconds * 1e6))
            .toPandas()
        )
        assert len(got) > 0
        assert_same(got, plain, ["key", "gap_start"])


def test_bucketed_lag_equals_plain_lag(spark):
    df = _skewed(spark)
    got = bucketed_lag(df, "key", ["t", "id"], F.to_date("t"), "v", "prev").select("id", "prev").toPandas()
    w = Window.partitionBy("key").orderBy("t", "id")
    plain = df.select("id", F.lag("v").over(w).alias("prev")).toPandas()
    assert_same(got, plain, ["id"])
