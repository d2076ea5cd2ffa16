"""The request fetcher with a made-up transport: retries, pauses and failed rows."""

import datetime as dt

from tickframe.sources.fetch import _fetch_one, fetch_requests

# Made-up scripted answers per request id; each entry is (status, body) for one attempt.
SCRIPTS = {
    1: [(200, "[]")],
    2: [(500, None), ("timeout", None), (200, "[[1,2,3,4,5,6]]")],
    3: [(429, None), (429, None), (429, None)],
    4: [(200, "<html>"), (200, "<html>"), (200, "<html>")],
}


class ScriptedTransport:
    def __init__(self):
        self.calls = {}

    def __call__(self, request):
        i = request["req"]
        n = self.calls.get(i, 0)
        self.calls[i] = n + 1
        status, body = SCRIPTS[i][n]
        if status == "timeout":
            return None, None, "TimeoutError: read timed out"
        return status, body, None


def test_retries_and_failed_rows(spark):
    requests = spark.createDataFrame([(i, "http://example.invalid/x") for i in SCRIPTS], "req INT, url STRING")
    got = {r["req"]: r for r in fetch_requests(requests, ScriptedTransport(), pause_seconds=0.0,
                                               partitions=1).collect()}
    assert (got[1]["attempts"], got[1]["status"], got[1]["body"]) == (1, 200, "[]")
    assert (got[2]["attempts"], got[2]["status"], got[2]["body"]) == (3, 200, "[[1,2,3,4,5,6]]")
    assert got[3]["attempts"] == 3 and got[3]["body"] is None and got[3]["status"] == 429
    assert got[4]["attempts"] == 3 and got[4]["body"] is None and "JSON" in got[4]["error"]
    assert all(isinstance(r["fetched_at"], dt.datetime) for r in got.values())


def test_pause_after_every_failure_but_the_last():
    transport = ScriptedTransport()
    pauses = []
    for i in SCRIPTS:
        _fetch_one({"req": i}, transport, 3, 5.0, pauses.append)
    # two pauses for request 2, two each for the exhausted 3 and 4, none for 1
    assert pauses == [5.0] * 6
