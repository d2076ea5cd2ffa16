"""Which products' moves come an hour before those of others.

Every ordered pair of products is judged. Products are dealt into blocks, and one task
takes one block of leaders against one block of followers, each product as one series
over the covered hours. Matrix products give the sums behind all correlations of such a
pair of blocks at once, so no row is ever made for a pair at an hour.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numbers import finite
from tickframe.session import stored

_HOURS_AT_ONCE = 8192


def _matrix(series: pd.DataFrame, first: int, last: int) -> np.ndarray:
    """One line per product, one column per hour, NaN where it has no return."""
    out = np.full((len(series), last - first + 1), np.nan)
    for line, (hours, rets) in enumerate(zip(series["hours"], series["rets"])):
        out[line, np.asarray(hours) - first] = rets
    return out


def _correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    """Shared hours of two series and their correlation, None where either is constant over them."""
    both = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both], y[both]
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return len(x), None
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()  # squares of tiny returns would vanish
    return len(x), float(np.clip((x @ y) / np.sqrt((x @ x) * (y @ y)), -1, 1))


def _estimates(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared hours and absolute correlation of each line of ``x`` with each of ``y``.

    NaN marks pairs whose sums are too close to those of a constant series to tell.
    """
    n = sx = sy = sxx = syy = sxy = 0.0
    for at in range(0, x.shape[1], _HOURS_AT_ONCE):
        a, b = x[:, at : at + _HOURS_AT_ONCE], y[:, at : at + _HOURS_AT_ONCE]
        has_a, has_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float).T
        a, b = np.nan_to_num(a), np.nan_to_num(b).T
        n, sx, sy = n + has_a @ has_b, sx + a @ has_b, sy + has_a @ b
        sxx, syy, sxy = sxx + (a * a) @ has_b, syy + has_a @ (b * b), sxy + a @ b
    vx, vy = n * sxx - sx * sx, n * syy - sy * sy
    clear = (vx > 1e-6 * n * sxx) & (vy > 1e-6 * n * syy)
    with np.errstate(all="ignore"):
        return n, np.where(clear, np.abs(n * sxy - sx * sy) / np.sqrt(vx) / np.sqrt(vy), np.nan)


def lead_lag(returns: DataFrame, leaders: int = 5, min_hours: int = 24, block: int = 128) -> DataFrame:
    """For each product, the ``leaders`` others whose return an hour earlier correlates most with its own.

    ``returns`` has one ``ret`` per ``product_id`` and ``time``; null and non-finite ones are left
    out. Pairs that share fewer than ``min_hours`` hours, or where one side never changes, are not
    ranked. Ties go to the leader whose id comes first.
    """
    hour = F.floor(F.unix_seconds("time") / 3600)
    series = returns.where(finite(F.col("ret"))).groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(hour.alias("hour"), "ret"))).alias("s")  # as long as the covered time
    )
    series = stored(series.select("product_id", F.col("s.hour").alias("hours"), F.col("s.ret").alias("rets")), "return_series")
    blocks = max(1, -(-series.count() // block))
    mine, each = F.pmod(F.xxhash64("product_id"), F.lit(blocks)), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    following = series.select("*", F.lit(False).alias("leads"), mine.alias("f"), each.alias("l"))
    an_hour_on = F.transform("hours", lambda h: h + 1).alias("hours")
    leading = series.select("product_id", an_hour_on, "rets", F.lit(True).alias("leads"), each.alias("f"), mine.alias("l"))

    def best(group: pd.DataFrame) -> pd.DataFrame:
        first, second, out = group[group["leads"]], group[~group["leads"]], []
        if len(first) and len(second):
            every = np.concatenate(group["hours"].tolist())
            x, y = (_matrix(s, int(every.min()), int(every.max())) for s in (first, second))
            names, followers = first["product_id"].tolist(), second["product_id"].tolist()
            shared, sizes = _estimates(x, y)
            for j, follower in enumerate(followers):
                able = [i for i in np.flatnonzero(shared[:, j] >= min_hours) if names[i] != follower]
                known = sorted((sizes[i, j] for i in able if not np.isnan(sizes[i, j])), reverse=True)
                # Whatever may be among the best is computed again with centred values, which settles ties.
                least = known[leaders - 1] - 1e-6 if len(known) >= leaders else -1.0
                found = [(names[i], *_correlation(x[i], y[j])) for i in able if not sizes[i, j] < least]
                found = sorted((f for f in found if f[2] is not None), key=lambda f: (-abs(f[2]), f[0]))
                out += [(follower, *f) for f in found[:leaders]]
        return pd.DataFrame(out, columns=["follower", "leader", "n_hours", "corr"])

    pairs = leading.unionByName(following).groupBy("l", "f").applyInPandas(best, "follower string, leader string, n_hours bigint, corr double")
    order = Window.partitionBy("follower").orderBy(F.abs("corr").desc(), "leader")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= leaders)
    return ranked.select("follower", "rank", "leader", "n_hours", "corr")
