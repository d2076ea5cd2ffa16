"""Strict number parsing.

Spark's own string-to-double cast accepts spellings such as ``1.5d`` or
``0x1p3`` and rejects ``1_000``; payload validation instead accepts only plain
decimal literals, so every text goes through one pattern before the cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal literal with an optional sign, fraction and exponent,
# surrounded by optional white space.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An integer literal (no fraction, no exponent), surrounded by optional white space.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

_EDGE_SPACE = r"^\s+|\s+$"

# Spark's JSON reader accepts 'text' and NaN by default; neither is JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def strict_double(text: Column) -> Column:
    """The text as a double when it is a plain decimal literal, else null.

    ``1e999`` matches and becomes infinity; callers decide whether to keep it.
    """
    return F.when(text.rlike(DECIMAL_TEXT), _stripped(text).try_cast("double"))


def strict_long(text: Column) -> Column:
    """The text as a long when it is an integer literal that fits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), _stripped(text).try_cast("long"))


def finite(value: Column) -> Column:
    """True when a double is neither NaN nor infinite (null stays null)."""
    return (~F.isnan(value)) & (F.abs(value) < F.lit(float("inf")))


def single_json(column: str) -> Column:
    """Whether the text is one JSON value with nothing after it (false for null).

    Spark's JSON reader stops after the first value; within an array, anything
    that follows makes the whole text invalid or a second element.
    """
    values = F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce(F.size(values) == 1, F.lit(False))
