"""Candle backfills: request planning, page resolution, the sequential cut-off,
row validation, de-duplication, progress and run reports.

A backfill run asks the exchange for a product's candles over ``days_back``
days, one request window of at most 300 candles at a time, newest window
first. The exchange's answers land in ``candle_pages``; everything below is a
declarative job over those landed pages, so recomputation never repeats a
request.

The sequential script stopped at the first failed or empty page; here that
becomes a per-run ``stop_page`` and a filter, with all pages fetched. Within
the kept pages the last write of a candle wins: the page with the greater
page_no (the older window) and, inside one page, the later position.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe import schemas
from tickframe.functions import STRICT_JSON, strict_double, strict_long
from tickframe.session import stored

DEFAULT_DAYS = 365
CANDLES_PER_REQUEST = 300
_US = 1_000_000

# First and last epoch second a Spark timestamp can hold (years 1 to 9999).
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def plan_windows(df: DataFrame, end_us: Column, floor_us: Column, span_us: Column, keep: list[str]) -> DataFrame:
    """Cut (floor, end] into windows of ``span_us`` going backwards from ``end_us``.

    Page 0 ends at ``end_us``; each window starts at max(end - span, floor) and
    the next page ends where the previous one started. No rows when end <= floor.
    """
    staged = df.select(*keep, end_us.alias("_end"), floor_us.alias("_floor"), span_us.alias("_span"))
    pages = F.when(
        F.col("_end") > F.col("_floor"),
        F.expr("CAST((_end - _floor + _span - 1) DIV _span AS INT)"),
    ).otherwise(F.lit(0))
    staged = staged.withColumn("_pages", pages).where(F.col("_pages") > 0)
    exploded = staged.select(
        *keep, "_end", "_floor", "_span",
        F.explode(F.sequence(F.lit(0), F.col("_pages") - 1)).alias("page_no"),
    )
    window_end = F.col("_end") - F.col("page_no").cast("long") * F.col("_span")
    return exploded.select(
        *keep,
        F.col("page_no").cast("int"),
        F.timestamp_micros(F.greatest(window_end - F.col("_span"), F.col("_floor"))).alias("window_start"),
        F.timestamp_micros(window_end).alias("window_end"),
    )


def backfill_plan(runs: DataFrame, with_granularity: bool = False) -> DataFrame:
    """Request windows of every run: run_id, product_id, page_no, window_start, window_end."""
    days = F.coalesce(F.col("days_back"), F.lit(DEFAULT_DAYS)).cast("long")
    end = F.unix_micros("requested_at")
    floor = end - days * F.lit(86400 * _US)
    span = F.col("granularity").cast("long") * F.lit(CANDLES_PER_REQUEST * _US)
    keep = ["run_id", "product_id"] + (["granularity"] if with_granularity else [])
    valid = runs.where(days > 0)
    return plan_windows(valid, end, floor, span, keep)


def planned_pages(runs: DataFrame) -> DataFrame:
    """Number of planned request windows per run (0 when nothing is to be fetched)."""
    days = F.coalesce(F.col("days_back"), F.lit(DEFAULT_DAYS)).cast("long")
    total_s = days * F.lit(86400)
    span_s = F.col("granularity").cast("long") * F.lit(CANDLES_PER_REQUEST)
    # Integer ceiling without floating point: (a + b - 1) div b.
    pages = F.when(days > 0, F.floor((total_s + span_s - 1) / span_s)).otherwise(F.lit(0))
    return runs.select("run_id", pages.cast("int").alias("planned_pages"))


def _page_elements(body: str) -> Column:
    """The page's elements as JSON text; null unless it is one JSON array.

    Spark reads a JSON string as its bare content, so a string that holds an array
    would pass for a candle row. Pages with such strings get their quotes back.
    """
    # In an array of its own, text after the page would be invalid or a second element.
    pages = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(schemas.CANDLE_PAGE_BODY), STRICT_JSON)
    elements = F.when(F.size(pages) == 1, pages[0])
    values = F.try_parse_json(F.col(body)).cast("array<variant>")
    is_text = F.transform(values, lambda v: F.schema_of_variant(v) == "STRING")
    quoted = F.zip_with(
        elements, is_text,
        lambda e, t: F.when(t, F.concat(F.lit('"'), F.regexp_replace(e, r'(["\\])', r"\\$1"), F.lit('"'))).otherwise(e),
    )
    return F.when(elements.isNotNull() & F.col(body).rlike(r'"\s*\['), F.coalesce(quoted, elements)).otherwise(elements)


def resolved_pages(pages: DataFrame) -> DataFrame:
    """One landed page per (run_id, page_no), classified and parsed.

    Copies of a page_id are identical, and when distinct landings share a run
    and page number the latest fetch (then the larger page_id) counts; one
    ranking over (run_id, page_no) does both. ``kind`` is ``failed`` when the
    body is missing or not a JSON array, ``empty`` for ``[]``, else ``data``.
    ``elements`` holds the page's elements as JSON text.
    """
    w = Window.partitionBy("run_id", "page_no").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    winners = pages.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    parsed = winners.withColumn("elements", _page_elements("body"))
    kind = (
        F.when(F.col("elements").isNull(), F.lit("failed"))
        .when(F.size("elements") == 0, F.lit("empty"))
        .otherwise(F.lit("data"))
    )
    return parsed.withColumn("kind", kind).drop("body")


def backfill_cutoff(runs: DataFrame, pages: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Where each run's sequential backfill would have stopped.

    Columns: run_id, product_id, planned_pages, kept_pages, stop_page,
    stop_reason (failed, empty or missing; null when every planned page has data).
    """
    resolved = resolved if resolved is not None else resolved_pages(pages)
    plan = backfill_plan(runs).select("run_id", "page_no")
    status = plan.join(resolved.select("run_id", "page_no", "kind"), ["run_id", "page_no"], "left").select(
        "run_id", "page_no", F.coalesce(F.col("kind"), F.lit("missing")).alias("kind")
    )
    stops = status.where(F.col("kind") != "data").groupBy("run_id").agg(
        F.min("page_no").alias("stop_page"),
        F.min_by("kind", F.col("page_no")).alias("stop_reason"),
    )
    planned = planned_pages(runs)
    return (
        runs.select("run_id", "product_id")
        .join(planned, "run_id", "left")
        .join(stops, "run_id", "left")
        .select(
            "run_id", "product_id", "planned_pages",
            F.coalesce(F.col("stop_page"), F.col("planned_pages")).cast("int").alias("kept_pages"),
            F.col("stop_page").cast("int"),
            "stop_reason",
        )
    )


def kept_pages(runs: DataFrame, pages: DataFrame, resolved: DataFrame | None = None,
               cutoff: DataFrame | None = None) -> DataFrame:
    """The resolved pages each run keeps: page numbers 0 .. kept_pages - 1."""
    resolved = resolved if resolved is not None else resolved_pages(pages)
    cutoff = cutoff if cutoff is not None else backfill_cutoff(runs, pages, resolved)
    limits = cutoff.select("run_id", "kept_pages")
    return (
        resolved.drop("product_id")
        .join(limits, "run_id")
        .where((F.col("page_no") >= 0) & (F.col("page_no") < F.col("kept_pages")))
        .drop("kept_pages")
        .join(runs.select("run_id", "product_id"), "run_id")
    )


def page_rows(kept: DataFrame) -> DataFrame:
    """Every element of the kept pages, validated.

    A valid candle row is an array of exactly six elements: an integer epoch
    second, then low, high, open, close and volume (the wire order), each a
    JSON number or numeric text. Columns: page_id, run_id, product_id,
    page_no, pos, element, valid, epoch, open, high, low, close, volume.

    Pages are dealt out by their id first: they come from a join with the few rows of
    the runs, which Spark may leave in one task, and parsing is most of the work.
    """
    exploded = kept.repartition("page_id").select(
        "page_id", "run_id", "product_id", "page_no",
        F.posexplode("elements").alias("pos", "element"),
    )
    row = F.from_json(F.col("element"), schemas.CANDLE_ROW, STRICT_JSON)
    staged = exploded.withColumn("_row", row)

    def cell(i: int) -> Column:
        return F.get(F.col("_row"), i)

    epoch = strict_long(cell(0))
    values = {
        "low": strict_double(cell(1)),
        "high": strict_double(cell(2)),
        "open": strict_double(cell(3)),
        "close": strict_double(cell(4)),
        "volume": strict_double(cell(5)),
    }
    valid = (
        F.col("_row").isNotNull()
        & (F.size("_row") == 6)
        & epoch.isNotNull()
        & epoch.between(_MIN_EPOCH, _MAX_EPOCH)
    )
    for v in values.values():
        valid = valid & v.isNotNull()
    return staged.select(
        "page_id", "run_id", "product_id", "page_no", F.col("pos").cast("int"),
        F.coalesce(F.col("element"), F.lit("null")).alias("element"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        epoch.alias("epoch"),
        values["open"].alias("open"), values["high"].alias("high"), values["low"].alias("low"),
        values["close"].alias("close"), values["volume"].alias("volume"),
    )


def rejected_candle_rows(rows: DataFrame) -> DataFrame:
    """Quarantine: the malformed elements of kept pages."""
    return rows.where(~F.col("valid")).select("page_id", "run_id", "product_id", "pos", "element")


def dedupe_candles(rows: DataFrame) -> DataFrame:
    """One candle per run and time; the older window, then the later position, wins.

    The write order (page_no, pos) is packed into one long so that every
    ``max_by`` keeps a fixed-width buffer and Spark can hash-aggregate.
    """
    order = F.col("page_no").cast("long") * F.lit(1 << 32) + F.col("pos").cast("long")
    staged = rows.where(F.col("valid")).withColumn("_order", order)
    return (
        staged.groupBy("run_id", "epoch")
        .agg(
            F.first("product_id").alias("product_id"),
            *[F.max_by(c, "_order").alias(c) for c in ("open", "high", "low", "close", "volume")],
        )
        .select(
            "run_id", "product_id", F.timestamp_seconds("epoch").alias("time"),
            "open", "high", "low", "close", "volume",
        )
    )


class Backfill:
    """The stages of the backfill job over one set of runs and landed pages.

    Parsed pages and candles are stored once per object, in fresh tables under the shared
    folder, and every later stage starts from them. A new object sees pages that landed since.
    """

    def __init__(self, runs: DataFrame, pages: DataFrame):
        self.runs = runs
        self.pages = pages
        self.resolved = stored(resolved_pages(pages), "resolved_pages")
        self.cutoff = backfill_cutoff(runs, pages, self.resolved)
        self.kept = kept_pages(runs, pages, self.resolved, self.cutoff)
        self.rows = page_rows(self.kept)
        self.rejected = rejected_candle_rows(self.rows)

    @cached_property
    def candles(self) -> DataFrame:
        """Each run's candles, one per time."""
        return stored(dedupe_candles(self.rows), "backfill_candles")

    def plan(self) -> DataFrame:
        return backfill_plan(self.runs)

    def progress(self) -> DataFrame:
        """Per kept page: its window, elements returned, new and running distinct candles."""
        times = self.rows.where(F.col("valid")).select("run_id", "page_no", "epoch")
        first_seen = times.groupBy("run_id", "epoch").agg(F.min("page_no").alias("page_no"))
        new = first_seen.groupBy("run_id", "page_no").agg(F.count(F.lit(1)).alias("new_candles"))
        pages = self.kept.select(
            "run_id", "page_no", "window_start", "window_end", F.size("elements").cast("int").alias("elements")
        )
        w = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            pages.join(new, ["run_id", "page_no"], "left")
            .withColumn("new_candles", F.coalesce(F.col("new_candles"), F.lit(0)).cast("long"))
            .withColumn("total_candles", F.sum("new_candles").over(w).cast("long"))
        )

    def acceptable_runs(self) -> DataFrame:
        """Runs whose candles may replace the stored history.

        A run qualifies when it produced candles and was not cut by a failed or
        missing page, unless it allows partial results.
        """
        produced = self.candles.groupBy("run_id").agg(F.count(F.lit(1)).alias("candles"))
        return (
            self.runs.select("run_id", "product_id", "granularity", "requested_at", "allow_partial")
            .join(self.cutoff.select("run_id", "stop_reason"), "run_id")
            .join(produced, "run_id")
            .where(F.col("stop_reason").isNull() | (F.col("stop_reason") == "empty") | F.col("allow_partial"))
        )

    def selected_runs(self) -> DataFrame:
        """Per product and width, the newest acceptable run (ties: larger run_id)."""
        return self.acceptable_runs().groupBy("product_id", "granularity").agg(
            F.max_by("run_id", F.struct("requested_at", "run_id")).alias("run_id")
        )

    def history(self) -> DataFrame:
        """The candle history: the selected run's candles per product and width."""
        chosen = self.selected_runs()
        return self.candles.drop("product_id").join(chosen, "run_id").select(
            "product_id", F.col("granularity").cast("int"), "time",
            "open", "high", "low", "close", "volume", "run_id",
        )

    def run_report(self) -> DataFrame:
        """One status line per run: pages planned, landed, failed, kept, candles and verdict."""
        landed = self.resolved.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("landed_pages"),
            F.count(F.when(F.col("kind") == "failed", 1)).alias("failed_pages"),
            F.count(F.when(F.col("kind") == "empty", 1)).alias("empty_pages"),
        )
        candles = self.candles.groupBy("run_id").agg(F.count(F.lit(1)).alias("candles"))
        rejected = self.rejected.groupBy("run_id").agg(F.count(F.lit(1)).alias("rejected_rows"))
        accepted = self.acceptable_runs().select("run_id", F.lit(True).alias("_ok"))
        report = (
            self.cutoff
            .join(landed, "run_id", "left")
            .join(candles, "run_id", "left")
            .join(rejected, "run_id", "left")
            .join(accepted, "run_id", "left")
        )

        def zero(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(0))

        verdict = (
            F.when(F.col("planned_pages") == 0, F.lit("nothing_planned"))
            .when(zero("candles") == 0, F.lit("empty"))
            .when(F.col("_ok").isNull(), F.lit("refused"))
            .otherwise(F.lit("accepted"))
        )
        return report.select(
            "run_id", "product_id", "planned_pages",
            zero("landed_pages").cast("int").alias("landed_pages"),
            zero("failed_pages").cast("int").alias("failed_pages"),
            zero("empty_pages").cast("int").alias("empty_pages"),
            "kept_pages",
            zero("candles").cast("long").alias("candles"),
            zero("rejected_rows").cast("long").alias("rejected_rows"),
            verdict.alias("verdict"),
        )

    def revisions(self) -> DataFrame:
        """Candles whose values changed between consecutive acceptable runs of a product and width."""
        runs = self.acceptable_runs().select("run_id", "product_id", "granularity", "requested_at")
        w = Window.partitionBy("product_id", "granularity").orderBy("requested_at", "run_id")
        pairs = runs.select(
            "product_id", "granularity",
            F.lag("run_id").over(w).alias("old_run_id"), F.col("run_id").alias("new_run_id"),
        ).where(F.col("old_run_id").isNotNull())
        c = self.candles.select("run_id", "time", "open", "high", "low", "close", "volume")
        new = c.toDF("new_run_id", "time", "n_open", "n_high", "n_low", "n_close", "n_volume")
        old = c.toDF("old_run_id", "time", "o_open", "o_high", "o_low", "o_close", "o_volume")
        joined = pairs.join(new, "new_run_id").join(old, ["old_run_id", "time"])
        changed = F.lit(False)
        for m in schemas.CANDLE_COLUMNS:
            changed = changed | ~F.col(f"n_{m}").eqNullSafe(F.col(f"o_{m}"))
        return joined.where(changed).select(
            "product_id", F.col("granularity").cast("int"), "time", "old_run_id", "new_run_id",
            F.col("o_close").alias("old_close"), F.col("n_close").alias("new_close"),
            F.col("o_volume").alias("old_volume"), F.col("n_volume").alias("new_volume"),
        )


def missing_pages(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Planned request windows for which no response was ever landed."""
    landed = pages.select("run_id", "page_no").distinct()
    return backfill_plan(runs).join(landed, ["run_id", "page_no"], "left_anti").select(
        "run_id", "product_id", "page_no", "window_start", "window_end"
    )


def resume_backfill_plan(runs: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Windows that finish the runs which stopped at a failed or missing page.

    Such a run leaves open the time from its oldest window up to its stop page. Per product
    and width, the open times of all runs are united and what any run kept is taken away; the
    stretches that remain are cut like a backfill, newest first. At each edge of an open or
    kept window two running counts tell how many of either cover the time up to the next edge.
    """
    key = ["product_id", "granularity"]
    windows = backfill_plan(runs, with_granularity=True).join(cutoff.select("run_id", "kept_pages", "stop_page", "stop_reason"), "run_id")
    kept = windows.where(F.col("page_no") < F.col("kept_pages")).select(*key, "window_start", "window_end", F.lit(0).alias("open"), F.lit(1).alias("kept"))
    stopped = windows.where(F.col("stop_reason").isin("failed", "missing") & (F.col("page_no") >= F.col("stop_page")))
    left = stopped.groupBy("run_id", *key).agg(F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"))
    spans = left.select(*key, "window_start", "window_end", F.lit(1).alias("open"), F.lit(0).alias("kept")).unionByName(kept)
    edges = F.explode(F.array(*[F.struct(F.unix_micros(c).alias("at"), F.lit(sign).alias("sign")) for c, sign in (("window_start", 1), ("window_end", -1))]))
    turns = spans.select(*key, "open", "kept", edges.alias("e")).groupBy(*key, F.col("e.at").alias("at")).agg(
        F.sum(F.col("open") * F.col("e.sign")).alias("open"), F.sum(F.col("kept") * F.col("e.sign")).alias("kept")
    )
    order = Window.partitionBy(*key).orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = (F.sum("open").over(so_far) > 0) & (F.sum("kept").over(so_far) == 0)
    changes = turns.select(*key, "at", wanted.alias("wanted")).withColumn("_before", F.lag("wanted", 1, False).over(order))
    # Only where a stretch starts or ends: neighbouring pieces of one stretch fall together.
    ends = changes.where(F.col("wanted") != F.col("_before")).withColumn("_end", F.lead("at").over(order)).where("wanted")
    span = F.col("granularity").cast("long") * F.lit(CANDLES_PER_REQUEST * _US)
    pages = plan_windows(ends, F.col("_end"), F.col("at"), span, key)
    newest_first = Window.partitionBy(*key).orderBy(F.desc("window_end"))
    return pages.select(*key, (F.row_number().over(newest_first) - 1).alias("page_no"), "window_start", "window_end")


def incremental_backfill_plan(history: DataFrame, as_of, granularity: int = 3600) -> DataFrame:
    """Windows that bring each product's history of the given width up to ``as_of``.

    The floor is the latest stored candle (refetched, as it may have been open
    when stored); windows go backwards from ``as_of`` 300 candles at a time.
    """
    latest = (
        history.where(F.col("granularity") == granularity)
        .groupBy("product_id")
        .agg(F.max("time").alias("_latest"))
    )
    end = F.unix_micros(F.to_timestamp(F.lit(as_of)))
    floor = F.unix_micros("_latest")
    span = F.lit(granularity * CANDLES_PER_REQUEST * _US).cast("long")
    return plan_windows(latest, end, floor, span, ["product_id"]).select(
        "product_id", "page_no", "window_start", "window_end"
    )


def candles_outside_window(bf: Backfill) -> DataFrame:
    """Valid candle rows of kept pages whose bucket lies outside the page's request window.

    A request for (window_start, window_end] should only return buckets that
    start between the bucket holding window_start and window_end; anything
    else points at a shifted or mislabelled page.
    """
    width = bf.runs.select("run_id", "granularity")
    pages = bf.kept.select("page_id", "window_start", "window_end")
    rows = bf.rows.where(F.col("valid")).select("page_id", "run_id", "page_no", "pos", "epoch")
    joined = rows.join(pages, "page_id").join(width, "run_id")
    first_bucket = F.unix_seconds("window_start") - F.pmod(F.unix_seconds("window_start"), F.col("granularity"))
    outside = (F.col("epoch") < first_bucket) | (F.col("epoch") > F.unix_seconds("window_end"))
    return joined.where(outside).select(
        "run_id", "page_id", "page_no", "pos", F.timestamp_seconds("epoch").alias("time"),
        "window_start", "window_end",
    )
