"""Reading-time parsing and calendar parts, always in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlens.schemas import TIMESTAMP_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse reading-time text as a UTC instant; unreadable text, impossible dates and NULL give NULL.

    The text must match ``fmt`` exactly (no surrounding blanks, no other layouts). A UTC designator
    is appended before parsing, so the session time zone never shifts the result and local
    daylight-saving gaps cannot swallow a reading.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(fmt + "X"))


def _epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(_epoch_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of an instant in UTC."""
    return F.floor(F.pmod(_epoch_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """ISO day of week in UTC: Monday 1 to Sunday 7."""
    return (F.weekday(utc_date(ts)) + F.lit(1)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """Month 1-12 of an instant in UTC."""
    return F.month(utc_date(ts)).cast("int")
