"""Schemas of the landing tables and of the tables the jobs produce."""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("quote_currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("delisted_at", T.TimestampType()),
    T.StructField("tick_size", T.DoubleType()),
])

BACKFILL_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("days_back", T.IntegerType()),
    T.StructField("granularity", T.IntegerType()),
    T.StructField("allow_partial", T.BooleanType()),
])

CANDLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

TICKER_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TICK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

POLL_SCHEDULE = T.StructType([
    T.StructField("due_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("due_at", T.TimestampType()),
])

CANDLE_LINES = TICK_LINES

LANDING = {
    "products": PRODUCTS,
    "backfill_runs": BACKFILL_RUNS,
    "candle_pages": CANDLE_PAGES,
    "ticker_polls": TICKER_POLLS,
    "trades": TRADES,
    "tick_lines": TICK_LINES,
    "poll_schedule": POLL_SCHEDULE,
    "candle_lines": CANDLE_LINES,
}

TICKS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
])

CANDLE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Ticker payload: every field is read as text, so a quoted number, a JSON number
# and a bad value all arrive intact for the validation rules.
TICKER_BODY = T.StructType([
    T.StructField("price", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("bid", T.StringType()),
    T.StructField("ask", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

# Archive line, text view: detects lines that are not JSON objects and keeps the
# time fields as text.
ARCHIVE_LINE_TEXT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

# Archive line, numeric view: a field is non-null only when it holds a JSON number.
ARCHIVE_LINE_NUMBERS = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
])

# A candle page is an array of elements kept as JSON text; each element is then
# read as an array of texts so that quoted and bare numbers both survive.
CANDLE_PAGE_BODY = T.ArrayType(T.StringType())
CANDLE_ROW = T.ArrayType(T.StringType())
