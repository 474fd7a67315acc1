"""Reports over clean or enriched readings: station, line and hour-of-day statistics, the top
station-hours, anomaly listings and counts, the latest network snapshot, hourly-window rescoring
and the per-station overview.

Every sorted report breaks ties on its key columns so its order is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions import safe_divisor, utc_date
from stationlens.operators.cleaning import PM25_SENTINEL
from stationlens.operators.graph import both_ways
from stationlens.schemas import Z_THRESHOLD

# Rank error of the approximate percentile is about n / PERCENTILE_ACCURACY rows.
PERCENTILE_ACCURACY = 10000


def station_stats(clean: DataFrame, percentile: float = 0.95) -> DataFrame:
    """PM2.5 mean, min, max and approximate 95th percentile, CO2 and noise means per station.

    The percentile is a mergeable sketch, so the aggregation stays partial on the map side.
    """
    return (
        clean.groupBy("station_id")
        .agg(
            F.avg("pm25").alias("pm25_mean"),
            F.min("pm25").alias("pm25_min"),
            F.max("pm25").alias("pm25_max"),
            F.percentile_approx("pm25", percentile, PERCENTILE_ACCURACY).alias("pm25_p95"),
            F.avg("co2").alias("co2_mean"),
            F.avg("noise_db").alias("noise_mean"),
        )
        .orderBy(F.desc("pm25_mean"), F.asc("station_id"))
    )


def line_stats(clean: DataFrame) -> DataFrame:
    """PM2.5 mean and max and mean passenger traffic per line; NULL lines form one group."""
    return (
        clean.groupBy("line_id")
        .agg(
            F.avg("pm25").alias("pm25_mean"),
            F.max("pm25").alias("pm25_max"),
            F.avg("passenger_traffic").alias("traffic_mean"),
        )
        .orderBy(F.desc("pm25_mean"), F.asc_nulls_last("line_id"))
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 per station and hour of day, over all dates (needs the ``hour`` feature)."""
    return (
        readings.groupBy("station_id", "hour")
        .agg(F.avg("pm25").alias("pm25_mean_hour"))
        .orderBy(F.desc("pm25_mean_hour"), F.asc("station_id"), F.asc("hour"))
    )


def line_hour_profile(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 per transit line and hour of day; readings without a line form a line of their own."""
    return (
        readings.groupBy("line_id", "hour")
        .agg(F.avg("pm25").alias("pm25_mean_hour"))
        .orderBy(F.desc("pm25_mean_hour"), F.asc_nulls_last("line_id"), F.asc("hour"))
    )


def commuter_exposure(readings: DataFrame) -> DataFrame:
    """PM2.5 that passengers of each line meet in each rush hour: a mean weighted by passengers.

    Needs the ``hour`` and ``is_peak_hour`` features. Readings without passengers or with the sentinel value
    carry no weight; readings without a line form a line of their own.
    """
    travelled = readings.where((F.col("is_peak_hour") == 1) & (F.col("passenger_traffic") > 0) & (F.col("pm25") != PM25_SENTINEL))
    totals = travelled.groupBy("line_id", "hour").agg(
        F.sum("passenger_traffic").alias("passengers"), F.sum(F.col("pm25") * F.col("passenger_traffic")).alias("_met")
    )
    return totals.select("line_id", "hour", "passengers", (F.col("_met") / F.col("passengers")).alias("pm25_exposure")).orderBy(
        F.desc("pm25_exposure"), F.asc_nulls_last("line_id"), F.asc("hour")
    )


def monitor_drift(clean: DataFrame, valid: DataFrame) -> DataFrame:
    """How far each station's monthly mean PM2.5 lies above that of its neighbours in the network.

    Readings are reduced to one mean per station and month before they meet the links. Each neighbour counts
    the same, however often it reports or is linked; sentinel values are left out.
    """
    measured = clean.where(F.col("pm25") != PM25_SENTINEL).withColumn("month", F.trunc(utc_date("ts"), "month"))
    means = measured.groupBy("station_id", "month").agg(F.avg("pm25").alias("pm25_mean"))
    links = both_ways(valid).where("station_id <> _to").distinct()
    others = means.withColumnsRenamed({"station_id": "_to", "pm25_mean": "_mean"})
    around = links.join(others, "_to").groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("neighbour_count"), F.avg("_mean").alias("neighbour_mean")
    )
    return means.join(around, ["station_id", "month"]).withColumn("drift", F.col("pm25_mean") - F.col("neighbour_mean"))


def reading_gaps(clean: DataFrame) -> DataFrame:
    """Outages: each unbroken run of UTC hours without a reading between two hours of a station with one.

    Readings are reduced to distinct hours first, so the ordered window of a station is bounded by the
    hours of its history, however often it reports.
    """
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).alias("_hour")
    covered = clean.select("station_id", hour).distinct()
    following = F.lead("_hour").over(Window.partitionBy("station_id").orderBy("_hour"))
    runs = covered.withColumn("_next", following).where(F.col("_next") > F.col("_hour") + 1)
    return runs.select(
        "station_id",
        F.timestamp_seconds((F.col("_hour") + 1) * 3600).alias("gap_start"),
        F.timestamp_seconds(F.col("_next") * 3600).alias("gap_end"),
        (F.col("_next") - F.col("_hour") - 1).alias("missing_hours"),
    )


def zone_air_quality(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """PM2.5 per zone of the registry, ignoring the zone's case.

    A station counts once in each zone that its registrations name; stations without a zone form a group
    of their own. Readings are summed up per station before the registry is joined.
    """
    per_station = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("pm25").alias("_sum"), F.max("pm25").alias("_max")
    )
    zones = stations.where(F.col("zone").isNotNull()).select("station_id", F.lower("zone").alias("zone")).distinct()
    return per_station.join(zones, "station_id", "left").groupBy("zone").agg(
        F.count(F.lit(1)).alias("station_count"),
        F.sum("_n").alias("reading_count"),
        (F.sum("_sum") / F.sum("_n")).alias("pm25_mean"),
        F.max("_max").alias("pm25_max"),
    )


def top_peaks(profile: DataFrame, k: int = 200, decimals: int = 6) -> DataFrame:
    """The ``k`` station-hours with the highest mean PM2.5 network-wide.

    Ranking uses the mean rounded to ``decimals`` places, then station and hour, so near-equal
    means cut the same way every run. Sort plus limit plans as a distributed top-k.
    """
    return profile.orderBy(
        F.desc(F.round("pm25_mean_hour", decimals)), F.asc("station_id"), F.asc("hour")
    ).limit(k)


def anomaly_report(enriched: DataFrame) -> DataFrame:
    """Flagged readings with their scores, by signed z_pm25 descending."""
    return (
        enriched.where(F.col("is_anomaly") == 1)
        .select("ts", "station_id", "pm25", "pollution_index", "z_pm25", "z_pi")
        .orderBy(F.desc("z_pm25"), F.asc("station_id"), F.asc("ts"))
    )


def anomaly_counts(enriched: DataFrame) -> DataFrame:
    """Number of flagged readings per station; stations without any are absent."""
    return (
        enriched.where(F.col("is_anomaly") == 1)
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).cast("int").alias("anomaly_count"))
    )


def latest_snapshot(enriched: DataFrame) -> DataFrame:
    """Station and pollution index of every reading at the network's latest reading time.

    The latest time is a one-row aggregate joined on ``ts``, so the snapshot stays a single plan;
    the one-row side is broadcast.
    """
    latest = enriched.agg(F.max("ts").alias("ts"))
    return enriched.join(F.broadcast(latest), "ts", "left_semi").select("station_id", "pollution_index")


def window_scores(
    readings: DataFrame,
    window: str = "1 hour",
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Rescore readings with the live feed's metrics over tumbling event-time windows per station.

    pollution_index is the mean of CO2 and PM2.5 min-max scaled within the station's window (range
    divisor 1.0 when 0); z_pm25 is the population z-score within the window (divisor 1.0 when 0);
    is_anomaly is abs(z_pm25) > threshold. A window holds one station's readings of one window, a
    group bounded by the station's reporting rate, so the window functions here need no skew
    handling.
    """
    win = readings.withColumn("_win", F.window("ts", window))
    w = Window.partitionBy("station_id", "_win")
    co2_lo, co2_hi = F.min("co2").over(w), F.max("co2").over(w)
    pm_lo, pm_hi = F.min("pm25").over(w), F.max("pm25").over(w)
    pm_mean, pm_sd = F.avg("pm25").over(w), F.stddev_pop("pm25").over(w)
    scored = win.withColumns({
        "win_start": F.col("_win.start"),
        "pollution_index": (
            (F.col("co2") - co2_lo) / safe_divisor(co2_hi - co2_lo)
            + (F.col("pm25") - pm_lo) / safe_divisor(pm_hi - pm_lo)
        ) / F.lit(2.0),
        "z_pm25": (F.col("pm25") - pm_mean) / safe_divisor(pm_sd),
    })
    scored = scored.withColumn(
        "is_anomaly", F.when(F.abs(F.col("z_pm25")) > F.lit(threshold), 1).otherwise(0)
    )
    return scored.select("station_id", "ts", "win_start", "pollution_index", "z_pm25", "is_anomaly")


def station_overview(
    stats: DataFrame,
    counts: DataFrame,
    degree: DataFrame,
    pagerank: DataFrame,
) -> DataFrame:
    """One row per station of ``stats``: PM2.5 level, anomaly count and network position."""
    return (
        stats.select("station_id", "pm25_mean", "pm25_max")
        .join(counts, "station_id", "left")
        .join(degree, "station_id", "left")
        .join(pagerank, "station_id", "left")
        .select(
            "station_id",
            "pm25_mean",
            "pm25_max",
            F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("int").alias("anomaly_count"),
            "degree",
            "pagerank",
        )
    )
