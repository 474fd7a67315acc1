"""Batch jobs over stored measurements: cleaning steps, enrichment steps and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.operators import cleaning, features, reports, scoring
from stationlens.operators.joins import estimate_distinct, fits_broadcast
from stationlens.sources.tables import read_measurements, read_stations


def station_broadcast_ok(raw: DataFrame) -> bool:
    """Whether per-station statistics of these readings are small enough to broadcast.

    Checked with a distinct-count sketch over the raw station ids, an upper bound for the clean
    stations.
    """
    return fits_broadcast(estimate_distinct(raw, ["station_id"]))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the stored measurements; more of them take more tasks, not larger ones."""
    raw = read_measurements(spark, data_dir)
    return cleaning.clean_readings(raw, parts=cleaning.parts_for(raw))


def load_clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    return load_readings(spark, data_dir), station_broadcast_ok(read_measurements(spark, data_dir))


def load_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, small = load_clean(spark, data_dir)
    return scoring.enrich_readings(clean, broadcast_stats=small)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement record with its reading-time text parsed to a UTC ``ts`` (NULL when unreadable)."""
    raw = read_measurements(spark, data_dir)
    return cleaning.with_event_time(raw, keep_text=True).select("ingest_seq", "timestamp", "ts")


def read_measurements_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored measurements with the declared schema, reading time parsed to ``ts`` (text dropped)."""
    return cleaning.with_event_time(read_measurements(spark, data_dir))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.to_reading_layout(cleaning.with_event_time(read_measurements(spark, data_dir)))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (station_id, ts), the earliest delivered; NULL keys collapse as values."""
    return cleaning.dedupe_readings(_parsed(spark, data_dir), parts=cleaning.parts_for(read_measurements(spark, data_dir)))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a readable time, a station and a PM2.5 value (no deduplication)."""
    return cleaning.drop_incomplete(_parsed(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records with missing optional values replaced by the fixed defaults."""
    return cleaning.fill_defaults(cleaning.drop_incomplete(_parsed(spark, data_dir)))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, deduplicated, complete and filled readings."""
    return load_readings(spark, data_dir)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row accounting for duplicates, incomplete records, kept rows and filled values."""
    return cleaning.cleaning_summary(read_measurements(spark, data_dir))


def station_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw station id: duplicates, incomplete records, kept rows, filled values and PM2.5 sentinels."""
    return cleaning.cleaning_summary(read_measurements(spark, data_dir), by=("station_id",), sentinels=True)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with UTC hour, ISO day of week and month."""
    clean = load_readings(spark, data_dir)
    return features.time_features(clean).select("station_id", "ts", "hour", "day_of_week", "month")


def peak_hour_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with their UTC hour and the rush-hour flag."""
    clean = load_readings(spark, data_dir)
    return features.add_time_features(clean).select("station_id", "ts", "hour", "is_peak_hour")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with CO2, PM2.5, noise and humidity scaled to 0..1 per station."""
    clean, small = load_clean(spark, data_dir)
    return scoring.minmax_scale(clean, broadcast_stats=small).select(
        "station_id", "ts", "co2_n", "pm25_n", "noise_n", "humidity_n"
    )


def pollution_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings scored with the weighted composite pollution index."""
    clean, small = load_clean(spark, data_dir)
    scaled = scoring.minmax_scale(clean, broadcast_stats=small)
    return scoring.pollution_index(scaled).select("station_id", "ts", "pollution_index")


def zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station population z-scores of PM2.5 and of the pollution index."""
    enriched = load_enriched(spark, data_dir)
    return enriched.select("station_id", "ts", "pm25", "pollution_index", "z_pm25", "z_pi")


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings flagged when a z-score exceeds 3 in absolute value."""
    return load_enriched(spark, data_dir).select("station_id", "ts", "z_pm25", "z_pi", "is_anomaly")


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched reading set that all batch reports read."""
    return load_enriched(spark, data_dir)


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5, CO2 and noise statistics per station, worst mean PM2.5 first."""
    return reports.station_stats(load_readings(spark, data_dir))


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 and passenger traffic per transit line."""
    return reports.line_stats(load_readings(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 per station and UTC hour of day."""
    clean = load_readings(spark, data_dir)
    return reports.hourly_profile(features.time_features(clean))


def line_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 per transit line and UTC hour of day."""
    clean = load_readings(spark, data_dir)
    return reports.line_hour_profile(features.time_features(clean))


def commuter_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-weighted PM2.5 per transit line and rush hour, the worst first."""
    clean = load_readings(spark, data_dir)
    return reports.commuter_exposure(features.add_time_features(clean))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages of every monitor: runs of whole hours without a usable reading."""
    return reports.reading_gaps(load_readings(spark, data_dir))


def zone_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 compared between the zones of the station registry."""
    clean = load_readings(spark, data_dir)
    return reports.zone_air_quality(clean, read_stations(spark, data_dir))


def top_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 station-hours with the highest mean PM2.5."""
    clean = load_readings(spark, data_dir)
    return reports.top_peaks(reports.hourly_profile(features.time_features(clean)))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flagged reading with its scores, most extreme PM2.5 first."""
    return reports.anomaly_report(load_enriched(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged readings per station."""
    return reports.anomaly_counts(load_enriched(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's pollution index at the network's latest reading time."""
    return scoring.latest_index(load_readings(spark, data_dir))


def batch_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history rescored with the live feed's hourly-window index and PM2.5 z-score."""
    clean = load_readings(spark, data_dir)
    return reports.window_scores(clean)


def station_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measured station: PM2.5 level, anomaly count, degree and PageRank."""
    from stationlens.plans import graph as graph_plans

    raw = read_measurements(spark, data_dir)
    small = station_broadcast_ok(raw)
    clean = load_readings(spark, data_dir)
    enriched = scoring.enrich_readings(clean, broadcast_stats=small)
    vertices, valid = graph_plans.load_graph(spark, data_dir)
    from stationlens.operators import graph

    return reports.station_overview(
        reports.station_stats(clean),
        reports.anomaly_counts(enriched),
        graph.degree(valid),
        graph.pagerank(vertices, valid),
    ).orderBy(F.desc("pm25_mean"), F.asc("station_id"))
