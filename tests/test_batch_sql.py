"""Batch jobs against their independent SQL statements, on the smallest stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from stationlens.plans import batch, batch_sql

EXACT = [
    ("read_measurements_parsed", batch_sql.READ_MEASUREMENTS_SQL),
    ("parse_event_time", batch_sql.PARSE_EVENT_TIME_SQL),
    ("dedupe_readings", batch_sql.DEDUPE_READINGS_SQL),
    ("drop_incomplete", batch_sql.DROP_INCOMPLETE_SQL),
    ("fill_defaults", batch_sql.FILL_DEFAULTS_SQL),
    ("clean_readings", batch_sql.CLEAN_READINGS_SQL),
    ("cleaning_summary", batch_sql.CLEANING_SUMMARY_SQL),
    ("station_data_quality", batch_sql.STATION_DATA_QUALITY_SQL),
    ("time_features", batch_sql.TIME_FEATURES_SQL),
    ("peak_hour_flag", batch_sql.PEAK_HOUR_FLAG_SQL),
    ("minmax_scale", batch_sql.MINMAX_SCALE_SQL),
    ("pollution_index", batch_sql.POLLUTION_INDEX_SQL),
    ("zscores", batch_sql.ZSCORES_SQL),
    ("anomaly_flags", batch_sql.ANOMALY_FLAGS_SQL),
    ("enriched_readings", batch_sql.ENRICHED_READINGS_SQL),
    ("reading_gaps", batch_sql.READING_GAPS_SQL),
    ("zone_air_quality", batch_sql.ZONE_AIR_QUALITY_SQL),
    ("anomaly_counts", batch_sql.ANOMALY_COUNTS_SQL),
    ("latest_snapshot", batch_sql.LATEST_SNAPSHOT_SQL),
    ("batch_window_scores", batch_sql.BATCH_WINDOW_SCORES_SQL),
]

# Sorted reports: name, SQL, and the column whose descending order the report follows.
ORDERED = [
    ("line_stats", batch_sql.LINE_STATS_SQL, "pm25_mean"),
    ("hourly_profile", batch_sql.HOURLY_PROFILE_SQL, "pm25_mean_hour"),
    ("commuter_exposure", batch_sql.COMMUTER_EXPOSURE_SQL, "pm25_exposure"),
    ("top_peaks", batch_sql.TOP_PEAKS_SQL, "pm25_mean_hour"),
    ("anomaly_report", batch_sql.ANOMALY_REPORT_SQL, "z_pm25"),
]


def assert_descending(rows, col):
    values = [r[col] for r in rows]
    for a, b in zip(values, values[1:]):
        assert a >= b - 1e-9, f"{col} not descending: {a} then {b}"


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_matches_sql(spark, sf_small, compare_with_sql, name, sql):
    compare_with_sql(getattr(batch, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql,col", ORDERED, ids=[n for n, _, _ in ORDERED])
def test_sorted_reports_match_sql(spark, sf_small, compare_with_sql, name, sql, col):
    """Same rows as the SQL; order checked on the sort column (sums may differ in the last bit)."""
    df = getattr(batch, name)(spark, sf_small)
    compare_with_sql(df, sf_small, sql)
    assert_descending(df.collect(), col)


def test_station_stats_percentile_bound(spark, sf_small, compare_with_sql):
    """Everything but the approximate percentile is exact; the percentile is within its rank bound."""
    df = batch.station_stats(spark, sf_small)
    compare_with_sql(df, sf_small, batch_sql.STATION_STATS_SQL, skip=(4,))
    assert_descending(df.collect(), "pm25_mean")
    clean = batch.clean_readings(spark, sf_small)
    values = {}
    for r in clean.select("station_id", "pm25").collect():
        values.setdefault(r[0], []).append(r[1])
    import math

    for r in df.collect():
        xs = sorted(values[r["station_id"]])
        n = len(xs)
        target = math.ceil(0.95 * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["pm25_p95"]]
        assert ranks, "percentile must be one of the station's values"
        assert min(abs(k - target) for k in ranks) <= n / 10000 + 1


ODD = [
    ("clean_readings", batch_sql.CLEAN_READINGS_SQL),
    ("cleaning_summary", batch_sql.CLEANING_SUMMARY_SQL),
    ("station_data_quality", batch_sql.STATION_DATA_QUALITY_SQL),
    ("enriched_readings", batch_sql.ENRICHED_READINGS_SQL),
    ("latest_snapshot", batch_sql.LATEST_SNAPSHOT_SQL),
    ("batch_window_scores", batch_sql.BATCH_WINDOW_SCORES_SQL),
    ("reading_gaps", batch_sql.READING_GAPS_SQL),
    ("zone_air_quality", batch_sql.ZONE_AIR_QUALITY_SQL),
    ("commuter_exposure", batch_sql.COMMUTER_EXPOSURE_SQL),
]


@pytest.mark.parametrize("name,sql", ODD, ids=[n for n, _ in ODD])
def test_odd_tables_match_sql(spark, sf_odd, compare_with_sql, name, sql):
    compare_with_sql(getattr(batch, name)(spark, sf_odd), sf_odd, sql)


def test_salted_statistics_join_matches_broadcast(spark, sf_small):
    """Without a broadcast the per-station statistics join is salted; the scores are the same."""
    from stationlens.operators import cleaning, scoring
    from stationlens.sources.tables import read_measurements

    clean = cleaning.clean_readings(read_measurements(spark, sf_small))
    cols = ["station_id", "ts", "pollution_index", "z_pm25", "z_pi", "is_anomaly"]
    salted = scoring.enrich_readings(clean, broadcast_stats=False).select(*cols)
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
    broadcast = scoring.enrich_readings(clean, broadcast_stats=True).select(*cols)
    from conftest import assert_same_rows

    assert_same_rows(salted.collect(), broadcast.collect())


def test_statistics_take_one_aggregation(spark, sf_small):
    """Scoring groups the readings once, and a station whose readings never change scores 0."""
    from stationlens.operators import scoring

    plan = batch.enriched_readings(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1
    rows = [(i, s, dt.datetime(2024, 1, 1, i), "L", 400.0 + i * k, 10.0, 40.0, 50.0 - i * k, 9.0, 1, 0, 0) for i in range(3) for s, k in (("still", 0), ("moving", 1))]
    clean = spark.createDataFrame(rows, "ingest_seq long, station_id string, ts timestamp, line_id string, co2 double, pm25 double, noise_db double, humidity double, temp_c double, passenger_traffic int, is_holiday int, event_level int")
    found = scoring.enrich_readings(clean).orderBy("station_id", "ts").collect()
    index = [0.05, 0.2, 0.35]  # 0.35 for the rising CO2 and 0.05 for the falling humidity
    deviation = (2 * 0.15**2 / 3) ** 0.5
    assert [r["pollution_index"] for r in found] == pytest.approx(index + [0.0] * 3)
    assert [r["z_pi"] for r in found] == pytest.approx([(x - 0.2) / deviation for x in index] + [0.0] * 3)
    assert {(r["station_id"], r["pollution_index"]) for r in scoring.latest_index(clean).collect()} == {("moving", found[2]["pollution_index"]), ("still", 0.0)}
