"""Request fetcher: turn a table of planned requests into landed responses.

Each request gets up to ``max_attempts`` attempts. An attempt succeeds on
status 200 with a JSON body; after a failure the task pauses before the next
attempt, except after the last one. Exhausted requests are landed as failed
rows (null body, last error), never raised, so one bad window cannot stop a
backfill.

Requests are spread over ``partitions`` tasks; with a per-task pause between
requests, ``partitions / pause`` bounds the request rate against the exchange.
Because fetching has side effects, land the responses once and compute from
the landed table: recomputing this DataFrame would fetch again.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A transport sends one request and returns (status, body text, error text);
# status is None when no response came.
Transport = Callable[[dict], tuple]

# Paths of the exchange's public market-data endpoints, below a base URL.
CANDLE_PATH = "/products/%s/candles"
TICKER_PATH = "/products/%s/ticker"

RESPONSE_FIELDS = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


class HttpTransport:
    """Plain HTTPS GET with connect and read timeouts (standard library only)."""

    def __init__(self, timeout_seconds: float = 10.0, user_agent: str = "tickframe"):
        self.timeout = timeout_seconds
        self.user_agent = user_agent

    def __call__(self, request: dict) -> tuple:
        query = {k: request[k] for k in ("start", "end", "granularity") if request.get(k) is not None}
        url = request["url"] + (("?" + urllib.parse.urlencode(query)) if query else "")
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as err:
            return err.code, None, f"HTTP {err.code} {err.reason}"
        except Exception as err:
            return None, None, f"{type(err).__name__}: {err}"


def _is_json(body: str | None) -> bool:
    if body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def _fetch_one(request: dict, transport: Transport, max_attempts: int, pause_seconds: float,
               sleep: Callable[[float], None]) -> tuple:
    status, body, error = None, None, None
    for attempt in range(1, max_attempts + 1):
        status, body, error = transport(request)
        if status == 200 and _is_json(body):
            return datetime.now(timezone.utc).replace(tzinfo=None), status, attempt, body, error
        if error is None:
            error = f"HTTP {status}" if status != 200 else "response is not JSON"
        if attempt < max_attempts:
            sleep(pause_seconds)
    return datetime.now(timezone.utc).replace(tzinfo=None), status, max_attempts, None, error


def fetch_requests(requests: DataFrame, transport: Transport, max_attempts: int = 3, pause_seconds: float = 5.0,
                   request_pause_seconds: float = 0.0, partitions: int | None = None,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send every request row and return one response row per request.

    ``requests`` needs a ``url`` column; ``start``, ``end`` and ``granularity``
    are passed along when present. The output keeps every request column and
    adds fetched_at, status, attempts, body and error.
    """
    fields = requests.schema.fields
    out_schema = T.StructType(list(fields) + RESPONSE_FIELDS)
    names = [f.name for f in fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for record in pdf.to_dict("records"):
                request = dict(record)
                for key in ("start", "end"):
                    if isinstance(request.get(key), pd.Timestamp):
                        request[key] = request[key].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
                rows.append([record[n] for n in names]
                            + list(_fetch_one(request, transport, max_attempts, pause_seconds, sleep)))
                if request_pause_seconds:
                    sleep(request_pause_seconds)
            yield pd.DataFrame(rows, columns=names + [f.name for f in RESPONSE_FIELDS])

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(run, out_schema)


def candle_requests(plan: DataFrame, runs: DataFrame, base_url: str) -> DataFrame:
    """Candle requests from a backfill plan: one per run and page with its window and width."""
    return plan.join(runs.select("run_id", "granularity"), "run_id").select(
        "run_id", "product_id", "page_no",
        F.col("window_start").alias("start"), F.col("window_end").alias("end"), "granularity",
        F.format_string(base_url.rstrip("/") + CANDLE_PATH, F.col("product_id")).alias("url"),
    )


def ticker_requests(schedule: DataFrame, base_url: str) -> DataFrame:
    """Ticker requests from a (product_id, due_at) schedule; entries that repeat give one request."""
    return ticker_plan(schedule).select("product_id", "due_at", F.concat(F.lit(base_url.rstrip("/")), "path").alias("url"))


def ticker_plan(schedule: DataFrame) -> DataFrame:
    """Path of the ticker request for each product and due time of a schedule."""
    return schedule.select("product_id", "due_at").distinct().select(
        "product_id", "due_at", F.format_string(TICKER_PATH, F.col("product_id")).alias("path")
    )
