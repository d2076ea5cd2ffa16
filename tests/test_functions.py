"""Column functions against plain Python versions of the same rules."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tickframe.functions import DECIMAL_TEXT, iso_instant, strict_double

ALPHABET = "0123456789+-.eE xd_NaninfT:Z"


def _python_double(text):
    if text is None or not re.fullmatch(r"[ \t\n\r\f\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\r\f\v]*", text):
        return None
    return float(text.strip())


def test_strict_double_matches_python(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    texts += ["1e999", " 7.25 ", "-0.0", ".5", "5.", "1_000", "0x1p3", "1.5d", "NaN", "inf", "+3", "1e-3", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r["i"]: r["v"] for r in df.select("i", strict_double(F.col("t")).alias("v")).collect()}
    for i, text in enumerate(texts):
        want = _python_double(text)
        have = got[i]
        assert have == want, (text, have)
    assert DECIMAL_TEXT.startswith("^")


def test_iso_instant_accepts_only_full_instants(spark):
    cases = [
        ("2024-01-01T00:00:01.123456789Z", dt.datetime(2024, 1, 1, 0, 0, 1, 123456)),
        ("2024-01-01T00:00:01Z", dt.datetime(2024, 1, 1, 0, 0, 1)),
        ("2024-01-01T05:30:01.5+05:30", dt.datetime(2024, 1, 1, 0, 0, 1, 500000)),
        ("2024-01-01T00:00:01-01:00", dt.datetime(2024, 1, 1, 1, 0, 1)),
        ("2024-02-30T00:00:01Z", None),
        ("2024-01-01 00:00:01Z", None),
        ("2024-01-01T00:00:01", None),
        ("2026", None),
        ("junk", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i INT, t STRING")
    got = {r["i"]: r["v"] for r in df.select("i", iso_instant(F.col("t")).alias("v")).collect()}
    for i, (text, want) in enumerate(cases):
        assert got[i] == want, (text, got[i])
