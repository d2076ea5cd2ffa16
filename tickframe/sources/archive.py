"""The old JSON Lines price archive, one row per physical line.

Lines are read under two explicit schemas: a text view that detects lines
which are not JSON objects (cut-short lines, ``NaN`` and ``Infinity`` tokens)
and keeps the time fields as text, and a numeric view in which a field is
non-null only when it holds a JSON number. Nothing is inferred.

A line is cleaned by dropping one trailing carriage return and a leading byte
order mark; a line that is then empty or white space is blank and skipped.
Every other line is either accepted as a tick or quarantined with a reason:
``not_json``, ``bad_price`` (missing, not a number, not finite or not above
zero) or ``bad_time`` (neither ``timestamp`` nor ``fetched_at`` is a full ISO
instant).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import STRICT_JSON, finite, iso_instant, single_json

_TEXT_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", **STRICT_JSON}

HISTORY_COLUMNS = ["line_id", "product_id", "timestamp", "fetched_at", "price", "bid", "ask", "volume_24h"]


def clean_line(line: Column) -> Column:
    """The column ``line`` without one trailing carriage return and a leading byte order mark."""
    no_cr = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return F.when(no_cr.startswith("\ufeff"), F.substring(no_cr, 2, 1 << 30)).otherwise(no_cr)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every archive line with its condition and, when accepted, its tick values.

    Columns: line_id, path, line_no, product_id, crlf, status (blank, accepted
    or rejected), reason, has_fetched_at, timestamp, fetched_at, price, bid,
    ask, volume_24h.
    """
    cleaned = lines.select(
        "line_id", "path", "line_no",
        F.col("line").endswith("\r").alias("crlf"),
        clean_line(F.col("line")).alias("_l"),
    )
    text = F.from_json("_l", schemas.ARCHIVE_LINE_TEXT, _TEXT_OPTIONS)
    numbers = F.from_json("_l", schemas.ARCHIVE_LINE_NUMBERS, STRICT_JSON)
    staged = cleaned.select(
        "line_id", "path", "line_no", "crlf",
        F.element_at(F.split("path", "/"), -2).alias("product_id"),
        F.col("_l").rlike(r"^\s*$").alias("_blank"),
        (F.col("_l").rlike(r"^\s*\{") & single_json("_l")).alias("_object"),
        text.alias("_t"),
        numbers.alias("_n"),
        F.json_object_keys("_l").alias("_keys"),
    )
    ts = iso_instant(F.col("_t.timestamp"))
    fetched = iso_instant(F.col("_t.fetched_at"))
    price = F.col("_n.price")

    def optional(c):
        return F.when(finite(F.col(c)), F.col(c))

    not_json = (~F.col("_object")) | F.col("_t").isNull() | F.col("_t._corrupt_record").isNotNull()
    bad_price = price.isNull() | ~finite(price) | (price <= 0)
    reason = (
        F.when(F.col("_blank"), F.lit(None).cast("string"))
        .when(not_json, F.lit("not_json"))
        .when(bad_price, F.lit("bad_price"))
        .when(ts.isNull() & fetched.isNull(), F.lit("bad_time"))
    )
    status = F.when(F.col("_blank"), F.lit("blank")).when(reason.isNotNull(), F.lit("rejected")).otherwise(
        F.lit("accepted")
    )
    return staged.select(
        "line_id", "path", "line_no", "product_id", "crlf",
        status.alias("status"), reason.alias("reason"),
        F.coalesce(F.array_contains("_keys", "fetched_at"), F.lit(False)).alias("has_fetched_at"),
        F.coalesce(ts, fetched).alias("timestamp"),
        fetched.alias("fetched_at"),
        price.alias("price"),
        optional("_n.bid").alias("bid"),
        optional("_n.ask").alias("ask"),
        optional("_n.volume_24h").alias("volume_24h"),
    )


def accepted_ticks(classified: DataFrame) -> DataFrame:
    """The ticks among classified lines."""
    return classified.where(F.col("status") == "accepted").select(*HISTORY_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The refused ones among classified lines, with the reason."""
    return classified.where(F.col("status") == "rejected").select("line_id", "path", "line_no", "reason")


def read_tick_history(lines: DataFrame) -> DataFrame:
    """Accepted archive lines as typed ticks, one row per line (repeats included)."""
    return accepted_ticks(classify_lines(lines))


def rejected_history_lines(lines: DataFrame) -> DataFrame:
    """Quarantine report: non-blank lines that cannot become ticks, with the reason."""
    return rejected_lines(classify_lines(lines))


def archive_format_census(lines: DataFrame) -> DataFrame:
    """Per archive file: lines by condition and format, to track drift and damage."""
    c = classify_lines(lines)
    accepted = F.col("status") == "accepted"
    return c.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("crlf"), 1)).alias("crlf"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when(accepted & F.col("has_fetched_at"), 1)).alias("full_format"),
        F.min(F.when(accepted, F.col("timestamp"))).alias("first_ts"),
        F.max(F.when(accepted, F.col("timestamp"))).alias("last_ts"),
    )


READING_COLUMNS = ["product_id", "timestamp", "fetched_at", "price", "bid", "ask", "volume_24h"]


def tick_history_duplicates(history: DataFrame) -> DataFrame:
    """Readings the archive recorded more than once (all reading fields equal, nulls equal)."""
    return (
        history.groupBy(*READING_COLUMNS)
        .agg(F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_line_id", "product_id", "timestamp", "price", "copies")
    )


def merge_tick_history(archive: DataFrame, ticks: DataFrame) -> DataFrame:
    """One tick history from archived lines and validated polls, each reading once.

    Readings equal in every field (nulls equal) within one source are one
    reading and keep the smallest source id; the two sources are never merged
    with each other.
    """
    a = archive.select(F.lit("archive").alias("source"), F.col("line_id").alias("source_id"), *READING_COLUMNS)
    p = ticks.select(F.lit("poll").alias("source"), F.col("poll_id").alias("source_id"), *READING_COLUMNS)
    return (
        a.unionByName(p)
        .groupBy("source", *READING_COLUMNS)
        .agg(F.min("source_id").alias("source_id"))
        .select("source", "source_id", *READING_COLUMNS)
    )
