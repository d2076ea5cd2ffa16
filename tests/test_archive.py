"""Archive jobs against reference SQL, and line cases one by one."""

import pytest

from tests.compare import check_query
from tests.conftest import duck_for
from tickframe.plans import archive as P
from tickframe.sources import archive as A

CASES = [
    ("read_tick_history", P.READ_TICK_HISTORY_SQL, ["line_id"]),
    ("rejected_history_lines", P.REJECTED_HISTORY_LINES_SQL, ["line_id"]),
    ("archive_format_census", P.ARCHIVE_FORMAT_CENSUS_SQL, ["path"]),
    ("tick_history_duplicates", P.TICK_HISTORY_DUPLICATES_SQL, ["first_line_id"]),
    ("merge_tick_history", P.MERGE_TICK_HISTORY_SQL, ["source", "source_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, name, sql, key):
    check_query(spark, duck, getattr(P, name), sf_dir, sql, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql, key):
    check_query(spark, duck_for(odd_dir), getattr(P, name), odd_dir, sql, key)


# Made-up archive lines, one per condition.
LINES = [
    ('{"timestamp": "2024-02-12T11:31:42.704835+00:00", "price": 46420.3}\r', "accepted"),
    ('\ufeff{"timestamp": "2024-02-12T11:31:42.704835+00:00", "price": 1.5}', "accepted"),
    ('{"timestamp": "junk", "fetched_at": "2024-10-20T03:02:46.295965+00:00", "price": 81.2, "bid": null}', "accepted"),
    ('{"timestamp": "2024-08-31T23:54:46.590411+00:00", "price": NaN}', "not_json"),
    ('{"timestamp": "2024-08-31T23:54:46.590411+00:00", "price": Infinity}', "not_json"),
    ('{"timestamp": "2024-08-31T23:54:46.590411+00:00", "pri', "not_json"),
    ('{"timestamp": "2024-08-31T23:54:46.590411+00:00", "price": "12.5"}', "bad_price"),
    ('{"timestamp": "2024-08-31T23:54:46.590411+00:00", "price": 0}', "bad_price"),
    ('{"timestamp": "2024-08-31T23:54:46.590411+00:00", "price": -2.5}', "bad_price"),
    ('{"timestamp": "2024-08-31T23:54:46.590411+00:00"}', "bad_price"),
    ('{"timestamp": "junk", "price": 3.0}', "bad_time"),
    ("", "blank"),
    ("   \r", "blank"),
    ("[1, 2]", "not_json"),
]


def test_line_cases(spark):
    rows = [(i, "archive/poller-00/ABC-USD/prices.jsonl", i + 1, line) for i, (line, _) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "line_id BIGINT, path STRING, line_no BIGINT, line STRING")
    got = {r["line_id"]: r for r in A.classify_lines(lines).collect()}
    for i, (line, expected) in enumerate(LINES):
        status = got[i]["status"] if got[i]["status"] != "rejected" else got[i]["reason"]
        assert status == expected, (line, got[i])
    assert got[0]["product_id"] == "ABC-USD" and got[0]["crlf"]
    assert got[2]["timestamp"] == got[2]["fetched_at"] and got[2]["bid"] is None


def test_merge_keeps_each_reading_once_per_source(spark, sf_dir):
    merged = P.merged_history(spark, sf_dir)
    keys = ["source", "product_id", "timestamp", "fetched_at", "price", "bid", "ask", "volume_24h"]
    assert merged.count() == merged.dropDuplicates(keys).count()
    assert merged.count() == merged.select("source", "source_id").distinct().count()
