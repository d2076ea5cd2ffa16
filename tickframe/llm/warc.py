"""Write web pages as WARC archives and read such archives back, whatever the pages hold.

A page may contain the text that starts a WARC record, so finding that text isn't enough.
The reader takes each place where it occurs as a *candidate*, with the place where its
record would end by its own headers. Only candidates that the chain of such ends reaches
from the start of the file are records. Candidates whose end is the next candidate form
stretches; pointer jumping over stretches, of which there is one unless a page plays a
record, finds the reachable ones. A record's text is then put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.stored import stored
from tickframe.session import scratch_path

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written."""
    hexes = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexes, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_records(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """One WARC record per page, as column ``value`` without its last line feed.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id
    is a response and the others are revisits that name it and carry no payload. A null
    payload is empty; a page without an id is a response.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    sizes = rows.select("id", "digest", F.octet_length("payload").alias("bytes")).where(F.col("bytes") >= least_bytes)
    first = sizes.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written out, so that Spark knows how small the list of repeated payloads is.
    first = stored(first.select("digest", "first"))
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("id") < F.col("first"), F.lit(False)))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END)
    )
    body = F.when(F.col("again"), http).otherwise(F.concat(http, F.col("payload").cast("string")))
    name = lambda of: F.concat(F.lit("<urn:page:"), of.cast("string"), F.lit(">"))
    line = lambda key, value: F.coalesce(F.concat(F.lit(key + ": "), value, F.lit("\r\n")), F.lit(""))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    return rows.select(
        F.concat(
            F.lit(MAGIC),
            line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
            line("WARC-Record-ID", F.coalesce(name(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))),
            line("WARC-Date", F.lit(date)),
            line("WARC-Target-URI", url),
            line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            F.when(F.col("again"), line("WARC-Refers-To", name(F.col("first")))).otherwise(""),
            F.when(F.col("again"), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
            line("Content-Type", F.lit("application/http; msgtype=response")),
            line("Content-Length", F.octet_length(body).cast("string")),
            F.lit("\r\n"),
            body,
            F.lit("\r\n\r"),
        ).alias("value")
    )


def write_archives(pages: DataFrame, path: str, date: str, **columns: str | int) -> None:
    """Write ``pages`` as compressed WARC files into the new folder ``path``, one file per task."""
    archive_records(pages, date, **columns).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def _header(name: str, text: Column) -> Column:
    value = F.regexp_extract(text, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in ``path``: file, offset, headers, and the whole payload.

    Columns: ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``digest``, ``payload_bytes`` (of the payload itself, also where a revisit leaves it
    out) and ``payload`` (null for revisits). Text after the last reachable record is left out.
    """
    raw = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("row")
    )
    in_file = Window.partitionBy("file").orderBy("part", "row")
    size = F.octet_length("value") + len(MAGIC)
    head = F.substring_index("value", END, 1)
    told = F.octet_length(head) + len(END) + _header("Content-Length", head).try_cast("bigint") + len(END)

    def located(frame: DataFrame) -> DataFrame:
        """Each candidate's offset: where its first line begins."""
        return frame.withColumn("offset", F.sum("size").over(in_file) - F.col("size") - len(MAGIC)).where("offset >= 0")

    marks = located(raw.select("file", "part", "row", size.alias("size"), (told + len(MAGIC)).alias("told")))
    marks = marks.select("file", "offset", (F.col("offset") + F.col("told")).alias("next"), F.lead("offset").over(in_file).alias("beside"))
    marks = stored(marks)
    false = _unreachable(marks)
    rows = located(raw.withColumn("size", size)).join(false.withColumn("false", F.lit(True)), ["file", "offset"], "left")
    # A false candidate is text of the record before it.
    rows = rows.withColumn("record", F.last(F.when(F.col("false").isNull(), F.col("offset")), True).over(Window.partitionBy("file").orderBy("offset")))
    own = Window.partitionBy("file", "record").orderBy("offset")
    whole = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("all", F.when(F.count("*").over(whole) > 1, F.array_join(F.collect_list("value").over(whole), MAGIC)).otherwise(F.col("value")))
    rows = rows.where("record = offset")
    head = F.substring_index("all", END, 1)
    block = F.substring(F.col("all").cast("binary"), F.octet_length(head) + len(END) + 1, _header("Content-Length", head).cast("int"))
    rows = rows.select("file", "offset", head.alias("head"), block.alias("block"))
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    kind = _header("WARC-Type", F.col("head"))
    body = F.substring(F.col("block"), F.octet_length(http) + len(END) + 1, F.octet_length("block"))
    return rows.select(
        "file",
        "offset",
        kind.alias("record_type"),
        _header("WARC-Record-ID", F.col("head")).alias("record_id"),
        _header("WARC-Refers-To", F.col("head")).alias("refers_to"),
        _header("WARC-Target-URI", F.col("head")).alias("url"),
        F.regexp_replace(_header("WARC-Payload-Digest", F.col("head")), "^sha1:", "").alias("digest"),
        F.when(kind == "revisit", _header("Content-Length", http).cast("bigint")).otherwise(F.octet_length(body).cast("bigint")).alias("payload_bytes"),
        F.when(kind != "revisit", body).alias("payload"),
    )


def _unreachable(marks: DataFrame) -> DataFrame:
    """Candidates (file, offset) that no chain of record ends reaches from offset 0."""
    jumps = marks.where("beside IS NULL OR next IS NULL OR next <> beside")
    landed = jumps.select("file", F.col("next").alias("offset")).distinct().withColumn("landed", F.lit(True))
    before = F.lag("next").over(Window.partitionBy("file").orderBy("offset"))
    heads = marks.join(landed, ["file", "offset"], "left").withColumn("opens", F.col("landed").isNotNull() | before.isNull() | (before != F.col("offset")))
    run = Window.partitionBy("file").orderBy("offset")
    heads = heads.withColumn("stretch", F.sum(F.col("opens").cast("int")).over(run))
    ends = heads.groupBy("file", "stretch").agg(F.min("offset").alias("head"), F.max_by("next", "offset").alias("to"))
    ends = stored(ends)
    reached = stored(ends.where("head = 0").select("file", "head"))
    hops, count = ends.select("file", "head", "to"), reached.count()
    if ends.count() > count:  # else every file is one stretch
        while True:  # each pass doubles how far a hop goes
            further = hops.select("file", F.col("head").alias("from"), F.col("to").alias("head")).join(reached.select("file", F.col("head").alias("from")), ["file", "from"])
            found = further.join(ends.select("file", "head"), ["file", "head"]).select("file", "head")
            reached = stored(reached.union(found).distinct())
            twice = hops.select("file", F.col("head").alias("to"), F.col("to").alias("far"))
            hops = stored(hops.join(twice, ["file", "to"], "left").select("file", "head", F.col("far").alias("to")))
            if (now := reached.count()) == count:
                break
            count = now
    good = heads.join(ends.join(reached, ["file", "head"]).select("file", "stretch"), ["file", "stretch"], "left_anti")
    return stored(good.select("file", "offset"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read the archives back, and tell how each page was kept."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"), path, "2026-01-01T00:00:00Z")
    number = lambda of: F.regexp_extract(of, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")
    )
