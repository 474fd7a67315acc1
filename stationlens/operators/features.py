"""Calendar features of clean readings, all taken in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions import utc_day_of_week, utc_hour, utc_month
from stationlens.schemas import PEAK_HOUR_RANGES


def time_features(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``hour`` (0-23), ``day_of_week`` (Monday 1 to Sunday 7) and ``month`` (1-12)."""
    return df.withColumns({
        "hour": utc_hour(ts_col),
        "day_of_week": utc_day_of_week(ts_col),
        "month": utc_month(ts_col),
    })


def peak_hour_flag(df: DataFrame, hour_col: str = "hour") -> DataFrame:
    """Add ``is_peak_hour``: 1 in the morning and evening rush hours, else 0."""
    h = F.col(hour_col)
    cond = None
    for lo, hi in PEAK_HOUR_RANGES:
        part = h.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return df.withColumn("is_peak_hour", F.when(cond, 1).otherwise(0))


def add_time_features(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Hour, ISO day of week, month and the rush-hour flag."""
    return peak_hour_flag(time_features(df, ts_col))
