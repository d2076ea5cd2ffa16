"""Column expressions shared by the jobs; all built from Spark's own functions."""

from tickframe.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT, STRICT_JSON, finite, single_json, strict_double, strict_long
from tickframe.functions.times import epoch_seconds, floor_time, iso_instant, micros_to_ts, ts_to_micros

__all__ = [
    "DECIMAL_TEXT", "INTEGER_TEXT", "STRICT_JSON", "finite", "single_json", "strict_double", "strict_long",
    "epoch_seconds", "floor_time", "iso_instant", "micros_to_ts", "ts_to_micros",
]
