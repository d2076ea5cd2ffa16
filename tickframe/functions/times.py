"""Time parsing and epoch arithmetic.

Spark's string-to-timestamp cast is lenient (``2026`` becomes 1 January), so an
event time is only accepted in the full ISO 8601 shape with an explicit zone.
Fractions longer than microseconds are truncated, as Spark timestamps hold
microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, an optional fraction, then Z or a +HH:MM / -HH:MM offset.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})$"


def iso_instant(text: Column) -> Column:
    """The text as a UTC timestamp when it is a valid full ISO instant, else null."""
    base = F.regexp_extract(text, ISO_INSTANT, 1)
    fraction = F.rpad(F.substring(F.regexp_extract(text, ISO_INSTANT, 3), 1, 6), 6, "0")
    zone = F.regexp_extract(text, ISO_INSTANT, 4)
    normalized = F.concat(base, F.lit("."), fraction, zone)
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(ISO_INSTANT), parsed)


def ts_to_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def micros_to_ts(micros: Column) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(micros)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of a timestamp."""
    return F.unix_seconds(ts)


def floor_time(ts: Column, width_seconds: int | Column) -> Column:
    """Start of the epoch-aligned bucket of the given width that holds ``ts``."""
    width = width_seconds if isinstance(width_seconds, Column) else F.lit(width_seconds)
    micros = width.cast("long") * F.lit(1_000_000)
    at = F.unix_micros(ts)
    return F.timestamp_micros(at - F.pmod(at, micros))
