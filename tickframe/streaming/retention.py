"""A log of candle changes whose old batches go once a snapshot covers them.

Each batch of a product holds the part that one delivery of trades adds to its hourly
candles. A snapshot sums up all batches of the product so far. Batches and snapshots are
published together, so readers see the candles of either before or after a clean-up, and a
clean-up that stops midway is simply run again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.trades import CANDLE_OUT, priced_trades
from tickframe.sources.table_sets import TableSet


def candle_changes(trades: DataFrame, batch: F.Column) -> DataFrame:
    """What each ``batch`` of trades adds to the hourly candles of its product; copies of a trade count once."""
    order = F.struct("ts", "trade_id")
    return priced_trades(trades).groupBy("product_id", batch.alias("batch"), F.date_trunc("hour", "ts").alias("time")).agg(
        F.min(F.struct("ts", "trade_id", "price")).alias("first"), F.max(F.struct("ts", "trade_id", "price")).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"),
    )


def sum_changes(changes: DataFrame, *more: str) -> DataFrame:
    """One change per product and hour out of many."""
    return changes.groupBy("product_id", *more, "time").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("trades").alias("trades"),
    )


class CandleChanges:
    """The log under ``path``, as three tables.

    ``batches``: product_id, batch (a date), written_at. ``changes``: those of the batches, from
    ``candle_changes``. ``snapshots``: summed changes, with the last batch that they cover as ``batch``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableSet(spark, path)

    def write(self, batches: DataFrame, changes: DataFrame, snapshots: DataFrame) -> None:
        self.tables.publish({"batches": batches, "changes": changes, "snapshots": snapshots})

    def _covered(self) -> DataFrame:
        return self.tables.read("snapshots").groupBy("product_id").agg(F.max("batch").alias("upto"))

    def candles(self) -> DataFrame:
        """Hourly candles: each product's newest snapshot and the batches after it."""
        covered = self._covered()
        newest = self.tables.read("snapshots").join(covered, "product_id").where(F.col("batch") == F.col("upto"))
        later = self.tables.read("changes").join(covered, "product_id", "left").where(F.col("upto").isNull() | (F.col("batch") > F.col("upto")))
        summed = sum_changes(newest.unionByName(later))
        return summed.withColumn("open", F.col("first.price")).withColumn("close", F.col("last.price")).select(*CANDLE_OUT)

    def remove_covered(self, keep: datetime.timedelta) -> None:
        """Remove batches that a snapshot covers and that are at least ``keep`` older than the newest batch of all.

        What remains is published as a new set. The set before it is deleted if this object wrote
        it; one that another process wrote stays on disk, unread, for its owner to delete.
        """
        batches = self.tables.read("batches")
        newest = batches.agg(F.max("written_at")).first()[0]
        if newest is None:
            return
        old = batches.join(self._covered(), "product_id").where((F.col("batch") <= F.col("upto")) & (F.col("written_at") <= F.lit(newest - keep)))
        old = old.select("product_id", "batch")
        if not old.isEmpty():
            left = {name: self.tables.read(name).join(old, ["product_id", "batch"], "left_anti") for name in ("batches", "changes")}
            self.write(**left, snapshots=self.tables.read("snapshots"))
        self.tables.drop_replaced()
