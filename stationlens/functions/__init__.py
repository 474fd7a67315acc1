"""Column expressions shared by the operators: time parsing and UTC calendar parts, strict number
parsing and guarded division. All of them are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from stationlens.functions.numbers import is_decimal_text, is_whole_text, parse_double, parse_int, safe_divisor
from stationlens.functions.timeparse import (
    parse_event_time,
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_month,
)

__all__ = [
    "is_decimal_text",
    "is_whole_text",
    "parse_double",
    "parse_int",
    "safe_divisor",
    "parse_event_time",
    "utc_date",
    "utc_day_of_week",
    "utc_hour",
    "utc_month",
]
