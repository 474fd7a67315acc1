"""Cleaning of raw readings: time parsing, per-key deduplication, incomplete-record drop and
default filling, plus the accounting of what each step removed or filled.

Order matters and is kept: deduplication runs before the incomplete-record drop, so a
(station, time) pair whose first delivered record lacks PM2.5 is lost even when a later re-send
carries a value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions import parse_event_time
from stationlens.schemas import CLEAN_COLUMNS, DOUBLE_READINGS, FILL_DEFAULTS, VALUE_COLUMNS

DEDUPE_KEYS = ("station_id", "ts")

# Readings that one task sorts to find copies, about 150 bytes each.
ROWS_PER_PART = 1_000_000

_RANK = "_copy_rank"


def with_event_time(df: DataFrame, text_col: str = "timestamp", keep_text: bool = False) -> DataFrame:
    """Add ``ts`` parsed from the reading-time text; drop the text unless ``keep_text``."""
    out = df.withColumn("ts", parse_event_time(text_col))
    return out if keep_text else out.drop(text_col)


def to_reading_layout(df: DataFrame, lead: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Order columns as ``lead``, station_id, ts, then the reading values."""
    return df.select(*lead, "station_id", "ts", *VALUE_COLUMNS)


def _copy_rank(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    # NULL keys form groups of their own; ties on order_by are exact copies of one record.
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return F.row_number().over(w)


def dedupe_readings(
    df: DataFrame,
    keys: Sequence[str] = DEDUPE_KEYS,
    order_by: Sequence[str] = ("ingest_seq",),
    deal_by: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """Keep one record per key tuple: the one first in ``order_by`` (earliest delivered).

    NULL counts as a key value, so NULL pairs collapse too. Nothing is dropped or filled here.
    The work is one shuffle on the full key (uniform even when one station is very large) and a
    sort within each partition. The rows are dealt out before they are ranked, or every task would sort
    its whole part of the input first, which takes memory in proportion to the input's files. ``parts`` is the number of tasks that they
    are dealt to (see ``parts_for``), by default the session's; ``deal_by`` names those keys to deal
    them by, if later steps need such rows together.
    """
    dealt = deal_by or keys
    rows = df.repartition(*dealt) if parts is None else df.repartition(parts, *dealt)
    return rows.withColumn(_RANK, _copy_rank(keys, order_by)).where(F.col(_RANK) == 1).drop(_RANK)


def parts_for(df: DataFrame) -> int:
    """Tasks to deal the rows of a stored table to, so that what one task sorts does not grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_PART))


def is_complete() -> Column:
    """A readable time, a station and a PM2.5 value that is neither NULL nor NaN."""
    return (
        F.col("ts").isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("pm25").isNotNull()
        & ~F.isnan("pm25")
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop records lacking a readable time, a station or a PM2.5 value (NULL or NaN)."""
    return df.where(is_complete())


def is_missing(name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if name in DOUBLE_READINGS else c.isNull()


def fill_defaults(df: DataFrame, defaults: dict[str, object] = FILL_DEFAULTS) -> DataFrame:
    """Replace NULL (and, for doubles, NaN) optional readings with fixed defaults; idempotent."""
    return df.withColumns({
        name: F.when(is_missing(name), F.lit(value)).otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, value in defaults.items()
    })


def clean_readings(
    df: DataFrame,
    order_by: Sequence[str] = ("ingest_seq",),
    parse_time: bool = True,
    slice_by: Sequence[str] = (),
    parts: int | None = None,
) -> DataFrame:
    """Parse time, deduplicate per (station_id, ts), drop incomplete records, fill defaults.

    Pairs with a NULL time or station can never survive the incomplete-record drop, so they are
    filtered before the shuffle; the result is the same and less data moves. Columns ``slice_by``, which
    must follow from station and time, are kept, and rows stay dealt out by station and these.
    """
    parsed = with_event_time(df) if parse_time else df
    keyed = parsed.where(F.col("ts").isNotNull() & F.col("station_id").isNotNull())
    deal_by = ("station_id", *slice_by) if slice_by else ()
    deduped = dedupe_readings(keyed, (*DEDUPE_KEYS, *slice_by), order_by, deal_by, parts)
    return fill_defaults(drop_incomplete(deduped)).select(*order_by, *CLEAN_COLUMNS[1:], *slice_by)


# PM2.5 value that monitors report when the sensor fails.
PM25_SENTINEL = -999.0


def cleaning_summary(
    df: DataFrame,
    order_by: Sequence[str] = ("ingest_seq",),
    by: Sequence[str] = (),
    sentinels: bool = False,
) -> DataFrame:
    """Account for every raw record: duplicates, incomplete, kept, and filled values.

    One row overall, or one row per ``by`` group (for example per station, to find failing
    monitors). The first record of each (station_id, ts) pair is found by a grouped minimum, which
    is combined before the shuffle, so the many records without a readable time do not meet in one
    task. With ``sentinels`` the kept rows carrying the sensor-failure PM2.5 value are counted too.
    """
    parsed = with_event_time(df, keep_text=True)
    keys = list(dict.fromkeys([*DEDUPE_KEYS, *by]))
    order = F.struct(*order_by)
    pairs = parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("timestamp").isNotNull() & F.col("ts").isNull()).alias("_unreadable"),
        F.min_by(F.struct(*VALUE_COLUMNS), order).alias("_first"),
    ).select(*keys, "_rows", "_unreadable", "_first.*")
    kept = is_complete()

    fill_counts = {f"filled_{n}": F.count_if(kept & is_missing(n)) for n in FILL_DEFAULTS}
    extra = [F.count_if(kept & (F.col("pm25") == F.lit(PM25_SENTINEL))).alias("sentinel_pm25")] if sentinels else []
    grouped = pairs.groupBy(*by) if by else pairs
    agg = grouped.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("_unreadable"), F.lit(0)).alias("unreadable_ts"),
        F.count(F.lit(1)).alias("_survivors"),
        F.count_if(kept).alias("clean_rows"),
        *[c.alias(n) for n, c in fill_counts.items()],
        *extra,
    )
    return agg.select(
        *by,
        "raw_rows",
        "unreadable_ts",
        (F.col("raw_rows") - F.col("_survivors")).alias("duplicate_rows"),
        (F.col("_survivors") - F.col("clean_rows")).alias("incomplete_rows"),
        "clean_rows",
        *fill_counts.keys(),
        *(["sentinel_pm25"] if sentinels else []),
    )
