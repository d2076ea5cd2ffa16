"""Column profiles: count, mean, standard deviation, min, quartiles and max.

Columns are unpivoted to (group..., measure, value) and profiled by one
aggregation, so adding a column adds rows, not a pass over the data. The exact
profile uses Spark's ``percentile`` (linear interpolation at q * (count - 1),
as pandas does); the approximate one uses ``percentile_approx`` sketches,
which merge partial results and suit very long histories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def _long(df: DataFrame, groups: Sequence[str], measures: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in measures)
    stacked = F.expr(f"stack({len(measures)}, {pairs}) AS (measure, value)")
    long = df.select(*groups, stacked)
    # NaN is not a value for profiling; pandas skips it like a null.
    return long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def describe(df: DataFrame, groups: Sequence[str], measures: Sequence[str], approximate: bool = False,
             accuracy: int = 10_000) -> DataFrame:
    """Profile ``measures`` per group: one row per group and measure."""
    long = _long(df, groups, measures)
    if approximate:
        q = F.percentile_approx("value", QUARTILES, accuracy)
    else:
        q = F.percentile("value", F.array(*[F.lit(x) for x in QUARTILES]))
    agg = long.groupBy(*groups, "measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        *groups, "measure", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )
