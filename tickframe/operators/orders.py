"""A paper broker: when limit orders would have filled against real trades.

An order needs the first trade after it that reaches its limit. Trades are summed up by their
lowest and highest price per second and per hour, so an order looks through the seconds of its
own hour, then through the hours after it, and meets single trades only in the two seconds that
can hold its fill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.ordered import running_total
from tickframe.session import stored

ORDER_COLUMNS = ["side", "product_id", "placed_at", "limit_price"]


def _reaches(low: Column, high: Column) -> Column:
    return F.when(F.col("side") == "buy", low <= F.col("limit_price")).otherwise(high >= F.col("limit_price"))


def _first(spans: str, after: Column, name: str) -> Column:
    """The first of an ordered array of spans that starts after ``after`` and reaches the limit."""
    return F.get(F.filter(spans, lambda s: (s[name] > after) & _reaches(s["low"], s["high"])), F.lit(0))[name]


def fill_orders(orders: DataFrame, trades: DataFrame, key: Sequence[str], valid_hours: int = 24) -> DataFrame:
    """``orders`` with ``filled_at``, ``trade_id`` and ``position``; all three are null for expired orders.

    ``orders`` is any table with the columns ``side`` (buy or sell), ``product_id``, ``placed_at`` and
    ``limit_price``, in which ``key`` names a row. An order is for one unit and fills on the product's
    earliest trade, by time and then id, after it was placed and at most ``valid_hours`` later, at its
    limit or better. One trade may fill many orders. ``position`` is what was bought less what was
    sold of the product up to that time. Trades without a price above zero don't count.
    """
    tape = trades.where((F.col("price") > 0) & ~F.isnan("price")).select("product_id", "ts", "trade_id", "price", F.unix_seconds("ts").alias("second"))
    span = F.min("price").alias("low"), F.max("price").alias("high")
    seconds = tape.groupBy("product_id", "second").agg(*span).withColumn("hour", F.floor(F.col("second") / 3600))
    hours = stored(seconds.groupBy("product_id", "hour").agg(
        F.sort_array(F.collect_list(F.struct("second", "low", "high"))).alias("seconds"),  # at most 3600
        F.min("low").alias("low"), F.max("high").alias("high"),
    ), "hourly_prices")
    day = F.floor(F.col("hour") / 24)
    ahead = -(-valid_hours // 24)
    days = hours.select("product_id", "hour", "low", "high", F.explode(F.sequence(day - ahead, day)).alias("day")).groupBy("product_id", "day").agg(
        F.sort_array(F.collect_list(F.struct("hour", "low", "high"))).alias("hours")
    )

    placed = F.unix_seconds("placed_at")
    waiting = orders.select(*key, *[c for c in ORDER_COLUMNS if c not in key]).withColumn("hour", F.floor(placed / 3600))
    own = waiting.join(hours.select("product_id", "hour", "seconds"), ["product_id", "hour"], "left")
    own = own.withColumn("found", _first("seconds", placed, "second")).drop("seconds").withColumn("day", day)
    later = own.join(days, ["product_id", "day"], "left")
    later = later.withColumn("hour", F.when(F.col("found").isNull(), _first("hours", F.col("hour"), "hour"))).drop("hours", "day")
    later = later.join(hours.select("product_id", "hour", "seconds"), ["product_id", "hour"], "left")
    later = later.withColumn("found", F.coalesce("found", _first("seconds", placed, "second"))).drop("seconds", "hour")

    # The order's own second, of which only a part counts, and the first later one that reaches its limit.
    tried = later.withColumn("second", F.explode(F.array_compact(F.array(placed, "found"))))
    in_time = (F.col("ts") > F.col("placed_at")) & (F.col("ts") <= F.col("placed_at") + F.make_dt_interval(hours=F.lit(valid_hours)))
    fills = tried.join(tape, ["product_id", "second"]).where(in_time & _reaches(F.col("price"), F.col("price")))
    fills = fills.groupBy(*key).agg(F.min(F.struct("ts", "trade_id")).alias("fill"))
    done = stored(orders.join(fills, list(key), "left").select(*orders.columns, F.col("fill.ts").alias("filled_at"), F.col("fill.trade_id").alias("trade_id")), "fills")

    unit = F.when(F.col("side") == "buy", 1).otherwise(-1).cast("long")
    filled = running_total(done.where("filled_at IS NOT NULL").withColumn("_unit", unit), "product_id", "filled_at", F.date_trunc("hour", "filled_at"), "_unit", "position")
    expired = done.where("filled_at IS NULL").withColumn("position", F.lit(None).cast("long"))
    return filled.select(expired.columns).unionByName(expired)
