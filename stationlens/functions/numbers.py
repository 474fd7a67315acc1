"""Strict number parsing for text exports, and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent. NaN is the only non-numeric spelling accepted for doubles.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_TEXT = "NaN"
# A whole number with an optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text: Column | str) -> Column:
    t = _col(text)
    return t.rlike(DECIMAL_PATTERN) | (t == F.lit(NAN_TEXT))


def is_whole_text(text: Column | str) -> Column:
    return _col(text).rlike(WHOLE_PATTERN)


def parse_double(text: Column | str) -> Column:
    """Text to double: NULL when empty, NULL when not a decimal number or NaN."""
    t = _col(text)
    return F.when(is_decimal_text(t), t.try_cast("double"))


def parse_int(text: Column | str) -> Column:
    """Text to int: NULL when empty, not a whole number, or out of the int range."""
    t = _col(text)
    return F.when(is_whole_text(t), t.try_cast("int"))


def safe_divisor(value: Column, fallback: float = 1.0) -> Column:
    """``value`` unless it is 0 or NULL, in which case ``fallback``; keeps divisions ANSI-safe."""
    return F.when(value.isNull() | (value == F.lit(0.0)), F.lit(fallback)).otherwise(value)
