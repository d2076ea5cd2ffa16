"""Ticker polls: validation into ticks, outcome accounting and tick reports.

A poll is one landed response of a product's ticker endpoint. Validation
follows one rule set:

* ``fetch_failed``: no body was landed (every attempt failed);
* ``bad_payload``: the body is not a JSON object, has no price, or the price
  is not a plain decimal literal (booleans, null, NaN, inf, ``1.5d``, ``1_000``
  and hex all fail);
* ``implausible_price``: the price is not finite or not above zero;
* ``ok``: a tick is recorded.

Bodies are read as text under an explicit schema (``schemas.TICKER_BODY``).
Parsing happens before the de-duplication shuffle so that only the narrow
parsed record, never the raw body, crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import STRICT_JSON, finite, iso_instant, single_json, strict_double
from tickframe.operators.ordered import bucketed_lag, bucketed_gaps

OUTCOMES = ("ok", "fetch_failed", "bad_payload", "implausible_price")

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", **STRICT_JSON}

# Only a number this long or with such an exponent can exceed the doubles.
_MAY_OVERFLOW = r"\d[eE]\+?\d{3}|\d{309}"


def _optional_quote(text):
    value = strict_double(text)
    return F.when(finite(value), value)


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """One row per distinct poll with its outcome and, for ok polls, its tick values.

    Columns: poll_id, product_id, fetched_at, landed_at, status, attempts,
    outcome, timestamp, price, bid, ask, volume_24h, time_from_payload.
    """
    # Rows equal in poll_id are copies of one landing, so one key suffices.
    return parse_polls(polls).dropDuplicates(["poll_id"])


def parse_polls(polls: DataFrame) -> DataFrame:
    """Validate every landed poll row (copies included); a narrow, row-local map."""
    body = F.from_json("body", schemas.TICKER_BODY, _JSON_OPTIONS)
    parsed = polls.select(
        "poll_id", "product_id", "fetched_at", "landed_at", "status", "attempts",
        F.col("body").isNull().alias("_no_body"),
        single_json("body").alias("_single"),
        body.alias("_b"),
        F.when(F.col("body").rlike(_MAY_OVERFLOW), F.from_json("body", "price DOUBLE", _JSON_OPTIONS)["price"]).alias("_number"),
    )
    # A bare number that overflows has no decimal text, but reads as infinity.
    overflow = F.when(F.abs("_number") == float("inf"), F.col("_number"))
    price = F.coalesce(strict_double(F.col("_b.price")), overflow)
    payload_time = iso_instant(F.col("_b.time"))
    outcome = (
        F.when(F.col("_no_body"), F.lit("fetch_failed"))
        .when(~F.col("_single") | F.col("_b").isNull() | F.col("_b._corrupt_record").isNotNull() | price.isNull(),
              F.lit("bad_payload"))
        .when(~(finite(price) & (price > 0)), F.lit("implausible_price"))
        .otherwise(F.lit("ok"))
    )
    out = parsed.select(
        "poll_id", "product_id", "fetched_at", "landed_at", "status", "attempts",
        outcome.alias("outcome"),
        F.coalesce(payload_time, F.col("fetched_at")).alias("timestamp"),
        price.alias("price"),
        _optional_quote(F.col("_b.bid")).alias("bid"),
        _optional_quote(F.col("_b.ask")).alias("ask"),
        _optional_quote(F.col("_b.volume")).alias("volume_24h"),
        payload_time.isNotNull().alias("time_from_payload"),
    )
    return out


TICK_COLUMNS = ["poll_id", "product_id", "timestamp", "fetched_at", "price", "bid", "ask", "volume_24h"]


def ok_ticks(polls: DataFrame) -> DataFrame:
    """The clean tick of every distinct poll whose outcome is ok."""
    return poll_outcomes(polls).where(F.col("outcome") == "ok").select(*TICK_COLUMNS)


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Every distinct poll that yields no tick, with its outcome, for inspection."""
    return (
        poll_outcomes(polls)
        .where(F.col("outcome") != "ok")
        .select("poll_id", "product_id", "fetched_at", "status", "attempts", "outcome")
    )


def ingest_outcomes(polls: DataFrame) -> DataFrame:
    """Distinct polls per product and outcome; replaces the script's messages and exit code."""
    return (
        poll_outcomes(polls)
        .groupBy("product_id", "outcome")
        .agg(F.count(F.lit(1)).alias("polls"))
    )


def latest_tick(ticks: DataFrame) -> DataFrame:
    """The most recent ok tick of each product (ties: later fetch, then larger poll id).

    A hash aggregation finds each product's newest timestamp; a semi-join on
    that one row per product keeps only the ticks at it, and the tie-break by
    (fetched_at, poll_id) runs on those few rows.
    """
    newest = ticks.groupBy("product_id").agg(F.max("timestamp").alias("timestamp"))
    at_newest = ticks.join(newest, ["product_id", "timestamp"], "left_semi")
    best = F.max_by(F.struct("poll_id", "fetched_at", "price"), F.struct("fetched_at", "poll_id"))
    return (
        at_newest.groupBy("product_id", "timestamp")
        .agg(best.alias("t"))
        .select("product_id", "t.poll_id", "timestamp", "t.fetched_at", "t.price")
    )


def poll_gaps(ticks: DataFrame, max_gap_hours: float = 6.0) -> DataFrame:
    """Stretches longer than ``max_gap_hours`` between consecutive ok ticks of a product.

    Consecutive ticks are ordered by fetched_at; any gap longer than the bucket
    width crosses a bucket boundary, so the search runs over per-bucket minima
    and maxima instead of over every tick of a busy product in one task.
    """
    gaps = bucketed_gaps(
        ticks, key="product_id", time_col="fetched_at",
        threshold_seconds=max_gap_hours * 3600.0,
    )
    return gaps.select(
        "product_id",
        F.col("gap_start"),
        F.col("gap_end"),
        ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )


def daily_poll_health(polls: DataFrame) -> DataFrame:
    """Per product and UTC day of fetch: polls run and how many produced a tick."""
    o = poll_outcomes(polls)
    return (
        o.groupBy("product_id", F.to_date("fetched_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count(F.when(F.col("outcome") == "ok", 1)).alias("ok"),
            F.count(F.when(F.col("outcome") == "fetch_failed", 1)).alias("fetch_failed"),
            F.count(F.when(F.col("outcome").isin("bad_payload", "implausible_price"), 1)).alias("rejected"),
        )
        .withColumn("ok_share", F.try_divide(F.col("ok").cast("double"), F.col("polls")))
    )


def run_status_by_day(polls: DataFrame, as_of=None) -> DataFrame:
    """Scheduler status per UTC day: products without a valid reading and an exit code.

    ``as_of`` (a date or timestamp) bounds the report to days up to that date,
    so the result never depends on the current clock.
    """
    o = poll_outcomes(polls).select("product_id", "fetched_at", "outcome")
    if as_of is not None:
        o = o.where(F.to_date("fetched_at") <= F.to_date(F.lit(as_of)))
    per_product = o.groupBy(F.to_date("fetched_at").alias("day"), "product_id").agg(
        F.max((F.col("outcome") == "ok").cast("int")).alias("has_tick")
    )
    return (
        per_product.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("products_polled"),
            F.count(F.when(F.col("has_tick") == 0, 1)).alias("products_without_tick"),
        )
        .withColumn("exit_code", F.when(F.col("products_without_tick") > 0, 1).otherwise(0).cast("int"))
    )


def late_polls(polls: DataFrame, late_hours: float = 1.0) -> DataFrame:
    """Per product and UTC day of fetch: how long polls waited before landing."""
    lag = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    return (
        polls.dropDuplicates(["poll_id"])
        .select("product_id", F.to_date("fetched_at").alias("day"), lag.alias("lag"))
        .groupBy("product_id", "day")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count(F.when(F.col("lag") > late_hours, 1)).alias("late"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


def tick_age_quantiles(polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of tick age at capture (fetch time minus exchange time).

    Only ticks whose time came from the payload count. ``percentile_approx``
    keeps a bounded sketch per product and merges partial sketches, so a busy
    product never gathers its ages in one task.
    """
    o = poll_outcomes(polls).where((F.col("outcome") == "ok") & F.col("time_from_payload"))
    age = (F.unix_micros("fetched_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx(age, [0.5, 0.9, 0.99], accuracy)
    return (
        o.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("ticks"), q.alias("q"))
        .select("product_id", "ticks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def tick_spread_daily(ticks: DataFrame) -> DataFrame:
    """Daily bid-ask spread in basis points of price, over ticks with an uncrossed quote."""
    quoted = ticks.where(F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("ask") >= F.col("bid")))
    bps = F.try_divide(F.lit(10000.0) * (F.col("ask") - F.col("bid")), F.col("price"))
    return (
        quoted.groupBy("product_id", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("quotes"), F.avg(bps).alias("avg_spread_bps"), F.max(bps).alias("max_spread_bps"))
    )


def crossed_quotes(ticks: DataFrame) -> DataFrame:
    """Ticks whose bid exceeds the ask, a sign of a bad quote field."""
    return ticks.where(F.col("bid") > F.col("ask")).select("poll_id", "product_id", "timestamp", "bid", "ask", "price")


def hourly_tick_bars(ticks: DataFrame) -> DataFrame:
    """Hourly price bars from polled ticks; order within an hour is (timestamp, fetched_at, poll_id).

    One hash shuffle on (product, hour, timestamp) feeds three hash
    aggregations, each ordering by one long key (poll_id, then fetched_at,
    then timestamp), so no step sorts the ticks.
    """
    staged = ticks.select(
        "product_id", F.date_trunc("hour", "timestamp").alias("hour"), "timestamp", "fetched_at", "poll_id", "price"
    ).repartition("product_id", "hour", "timestamp")
    by_fetch = staged.groupBy("product_id", "hour", "timestamp", "fetched_at").agg(
        F.min_by("price", "poll_id").alias("_first"), F.max_by("price", "poll_id").alias("_last"),
        F.max("price").alias("_high"), F.min("price").alias("_low"), F.count(F.lit(1)).alias("_n"),
    )
    by_time = by_fetch.groupBy("product_id", "hour", "timestamp").agg(
        F.min_by("_first", "fetched_at").alias("_first"), F.max_by("_last", "fetched_at").alias("_last"),
        F.max("_high").alias("_high"), F.min("_low").alias("_low"), F.sum("_n").alias("_n"),
    )
    return by_time.groupBy("product_id", "hour").agg(
        F.min_by("_first", "timestamp").alias("open"),
        F.max("_high").alias("high"),
        F.min("_low").alias("low"),
        F.max_by("_last", "timestamp").alias("close"),
        F.sum("_n").alias("ticks"),
    )


def tick_price_jumps(ticks: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Ticks whose price moved more than ``threshold`` from the product's previous tick.

    The previous tick comes from a bucketed lag: ticks are ordered within
    (product, day) groups and the first tick of each group looks up the last
    tick of the preceding non-empty day, so no product is sorted in one task.
    """
    with_prev = bucketed_lag(
        ticks, key="product_id", order_cols=["timestamp", "fetched_at", "poll_id"],
        bucket=F.to_date("timestamp"), value_col="price", out_col="prev_price",
    )
    change = F.try_divide(F.col("price"), F.col("prev_price")) - 1
    return (
        with_prev.where(F.col("prev_price").isNotNull())
        .withColumn("change", change)
        .where(F.abs(F.col("change")) > threshold)
        .select("poll_id", "product_id", "timestamp", "price", "prev_price", "change")
    )


def poll_schedule_status(schedule: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per product and due time: the polls it led to, the first one's delay, and ``status``.

    A poll belongs to its product's latest due time at or before its fetch. Due times and
    polls are put in one order per product and day; what comes before a day's first due time
    belongs to the last one of an earlier day, so no task needs the whole of a busy product.
    """
    due = schedule.select("product_id", F.col("due_at").alias("_at"), F.col("due_at")).distinct()
    made = poll_outcomes(polls).select("product_id", F.col("fetched_at").alias("_at"), "fetched_at", (F.col("outcome") == "ok").alias("_ok"))
    rows = due.unionByName(made, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    last_due = due.groupBy("product_id", F.to_date("due_at").alias("_day")).agg(F.max("due_at").alias("_last"))
    days = rows.select("product_id", "_day").distinct().join(last_due, ["product_id", "_day"], "left")
    earlier = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("product_id", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    in_day = Window.partitionBy("product_id", "_day").orderBy("_at", F.col("due_at").isNull())
    own = F.last("due_at", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("_own", own).join(carried, ["product_id", "_day"]).withColumn("due_at", F.coalesce("_own", "_carried"))
    status = F.when(F.max("_ok"), "ok").when(F.count("fetched_at") > 0, "failed").otherwise("missed")
    return placed.where(F.col("due_at").isNotNull()).groupBy("product_id", "due_at").agg(
        F.count("fetched_at").alias("polls"),
        F.min("fetched_at").alias("first_fetched_at"),
        ((F.unix_micros(F.min("fetched_at")) - F.unix_micros("due_at")) / F.lit(1_000_000.0)).alias("delay_seconds"),
        status.alias("status"),
    )


def recovered_payloads(polls: DataFrame) -> DataFrame:
    """Prices of rejected polls whose body has the older shape ``{"data": {"amount": ...}}``.

    The amount must pass the rules for prices; a body that also has a ``price`` isn't old.
    """
    body = F.from_json("body", "data STRUCT<amount: STRING>", STRICT_JSON)
    old = F.col("body").rlike(r"^\s*\{") & single_json("body") & ~F.array_contains(F.json_object_keys("body"), "price")
    price = strict_double(body["data"]["amount"])
    found = polls.where(old).select("poll_id", "product_id", "fetched_at", price.alias("price"))
    return found.where(finite(F.col("price")) & (F.col("price") > 0)).dropDuplicates(["poll_id"])
