"""The old hourly candle files in JSON Lines, one row per physical line.

A line is cleaned like those of the price archive; blank ones are skipped. It is accepted
when it is one JSON object with a text ``symbol``, a full ISO instant as ``time`` and five
finite numbers, bare or quoted. Values are kept as they are: a candle that breaks a candle
law is a matter for the reports over the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe import schemas
from tickframe.functions import STRICT_JSON, finite, iso_instant, single_json, strict_double
from tickframe.sources.archive import clean_line

CANDLE_LINE = T.StructType([T.StructField(c, T.StringType()) for c in ("time", "symbol", *schemas.CANDLE_COLUMNS)])


def classify_candle_lines(lines: DataFrame) -> DataFrame:
    """Every line that isn't blank: line_id, path, line_no, file_name, reason (null when accepted) and its candle.

    The reason is the first that applies: ``not_json``, ``bad_symbol``, ``bad_time`` or ``bad_number``.
    """
    cleaned = lines.select("line_id", "path", "line_no", clean_line(F.col("line")).alias("_l")).where(~F.col("_l").rlike(r"^\s*$"))
    # Read as text, a bare number and a quoted one look alike; the symbol must be quoted.
    symbol = F.try_variant_get(F.try_parse_json("_l"), "$.symbol", "variant")
    staged = cleaned.select(
        "line_id", "path", "line_no",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.from_json("_l", CANDLE_LINE, STRICT_JSON).alias("_c"),
        (F.col("_l").rlike(r"^\s*\{") & single_json("_l")).alias("_object"),
        (F.schema_of_variant(symbol) == "STRING").alias("_named"),
    )
    numbers = {c: strict_double(F.col(f"_c.{c}")) for c in schemas.CANDLE_COLUMNS}
    complete = F.lit(True)
    for value in numbers.values():
        complete = complete & F.coalesce(finite(value), F.lit(False))
    time = iso_instant(F.col("_c.time"))
    reason = (
        F.when(~F.col("_object") | F.col("_c").isNull(), "not_json")
        .when(~F.coalesce(F.col("_named") & (F.col("_c.symbol") != ""), F.lit(False)), "bad_symbol")
        .when(time.isNull(), "bad_time")
        .when(~complete, "bad_number")
    )
    return staged.select(
        "line_id", "path", "line_no", "file_name", reason.alias("reason"),
        F.col("_c.symbol").alias("product_id"), time.alias("time"), *[v.alias(c) for c, v in numbers.items()],
    )


def latest_candles(classified: DataFrame) -> DataFrame:
    """One candle per product and time: that of the greatest file name, then of the largest line_id.

    File names hold the time of the export, so a candle that was still open at an earlier one is replaced.
    """
    values = F.struct(*schemas.CANDLE_COLUMNS, "line_id", "file_name")
    best = F.max_by(values, F.struct("file_name", "line_id")).alias("c")
    return classified.where(F.col("reason").isNull()).groupBy("product_id", "time").agg(best).select("product_id", "time", "c.*")


def rejected_candle_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: lines that give no candle, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "path", "line_no", "reason")
