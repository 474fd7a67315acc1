"""Forecasting data and models: SQL cross-checks, goldens and a planted-signal check."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stationlens.operators import forecast
from stationlens.plans import forecast as forecast_plans
from stationlens.plans import forecast_sql

EXACT = [
    ("supervised_frame", forecast_sql.SUPERVISED_FRAME_SQL),
    ("ml_features", forecast_sql.ML_FEATURES_SQL),
    ("ml_station_index", forecast_sql.ML_STATION_INDEX_SQL),
    ("ml_one_hot", forecast_sql.ML_ONE_HOT_SQL),
    ("ml_assemble", forecast_sql.ML_ASSEMBLE_SQL),
    ("ml_metrics", forecast_sql.ML_METRICS_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_matches_sql(spark, sf_small, compare_with_sql, name, sql):
    compare_with_sql(getattr(forecast_plans, name)(spark, sf_small), sf_small, sql)


def test_neighbours_across_buckets(spark):
    """Tiny buckets force neighbours across bucket edges; the result equals a plain ordered scan."""
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for s, n in [("big", 200), ("mid", 17), ("one", 1), ("two", 2)]:
        times = sorted(rng.sample(range(100000), n))
        rows += [(s, base + dt.timedelta(minutes=t), float(i), float(-i)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "station_id string, ts timestamp, pm25 double, pollution_index double")
    got = forecast.neighbour_values(
        df, {"pm25": ("p_prev", "p_next"), "pollution_index": ("i_prev", "i_next")}, rows_per_bucket=3
    ).collect()
    by_station = {}
    for r in rows:
        by_station.setdefault(r[0], []).append(r)
    want = {}
    for s, rs in by_station.items():
        for i, r in enumerate(rs):
            prev = rs[i - 1] if i > 0 else None
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            want[(s, r[1])] = (prev and prev[2], nxt and nxt[2], prev and prev[3], nxt and nxt[3])
    assert len(got) == len(rows)
    for r in got:
        assert (r["p_prev"], r["p_next"], r["i_prev"], r["i_next"]) == want[(r["station_id"], r["ts"])]


def test_supervised_golden(spark):
    df = spark.createDataFrame(
        [("s", dt.datetime(2024, 1, 1, h), float(v), 0.1 * v) for h, v in [(0, 1), (1, 2), (5, 3), (6, 4)]],
        "station_id string, ts timestamp, pm25 double, pollution_index double",
    )
    for c in ["hour", "day_of_week", "month", "passenger_traffic", "is_peak_hour", "event_level", "is_holiday"]:
        df = df.withColumn(c, F.lit(0))
    df = df.withColumn("temp_c", F.lit(1.0)).withColumn("humidity", F.lit(1.0))
    got = sorted((r["pm25_lag1"], r["pm25"], r["pm25_next"]) for r in forecast.supervised_frame(df).collect())
    assert got == [(1.0, 2.0, 3.0), (2.0, 3.0, 4.0)]


def test_metrics_golden(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    r = forecast.regression_metrics(df).first()
    assert r["n"] == 3
    assert r["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert r["mae"] == pytest.approx(0.666667, abs=1e-6)
    assert r["r2"] == pytest.approx(-1.0)


def test_index_and_one_hot_golden(spark):
    """Train on b, c, c, a; apply to a, b, c and an unseen id."""
    train = spark.createDataFrame([("b",), ("c",), ("c",), ("a",)], "station_id string")
    index = forecast.station_index(train)
    assert {r["station_id"]: r["station_idx"] for r in index.collect()} == {"c": 0.0, "a": 1.0, "b": 2.0}
    verts = spark.createDataFrame([("a",), ("b",), ("c",), ("new",)], "station_id string")
    got = {r["station_id"]: (r["station_idx"], r["ohe_width"], r["ohe_position"])
           for r in forecast.one_hot_positions(verts, index).collect()}
    assert got == {"a": (1.0, 3, 1), "b": (2.0, 3, 2), "c": (0.0, 3, 0), "new": (3.0, 3, None)}


def test_pipeline_encoding_matches_index(spark):
    """The MLlib encoding stages order stations exactly as the station index does."""
    fit_rows = spark.createDataFrame(
        [("b", 1.0), ("c", 1.0), ("c", 1.0), ("a", 1.0), ("d", 1.0), ("d", 1.0)],
        "station_id string, label double",
    )
    for c in forecast.FORECAST_FEATURES:
        fit_rows = fit_rows.withColumn(c, F.lit(0.5))
    fit_rows = fit_rows.withColumn("ts", F.current_timestamp())
    apply_rows = fit_rows.unionByName(fit_rows.limit(1).withColumn("station_id", F.lit("zz")))
    out = forecast.assemble_features(fit_rows, apply_rows).collect()
    pos = {r["station_id"]: r["features"][11:] for r in out}
    # Frequencies: c 2, d 2, a 1, b 1 -> c, d, a, b.
    assert pos["c"] == [1.0, 0.0, 0.0, 0.0]
    assert pos["d"] == [0.0, 1.0, 0.0, 0.0]
    assert pos["a"] == [0.0, 0.0, 1.0, 0.0]
    assert pos["b"] == [0.0, 0.0, 0.0, 1.0]
    assert pos["zz"] == [0.0, 0.0, 0.0, 0.0]


def test_split_is_stable_and_near_20_percent(spark, sf_mid):
    split = forecast_plans.ml_split(spark, sf_mid)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    share = counts["test"] / (counts["test"] + counts["train"])
    assert 0.19 <= share <= 0.21
    again = forecast_plans.ml_split(spark, sf_mid).repartition(3, "ts")
    diff = split.exceptAll(again).count() + again.exceptAll(split).count()
    assert diff == 0


def test_models_learn_a_planted_signal(spark):
    """Next PM2.5 tracks the previous one plus a rush-hour bump; both models beat the mean predictor."""
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        lag = rng.uniform(5, 30)
        hour = float(rng.randrange(24))
        peak = 1.0 if 7 <= hour <= 9 else 0.0
        label = lag + 10.0 * peak + rng.gauss(0, 1)
        rows.append((f"s{i % 5}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), label, hour, lag, peak))
    df = spark.createDataFrame(rows, "station_id string, ts timestamp, label double, hour double, pm25_lag1 double, is_peak_hour double")
    for c in forecast.FORECAST_FEATURES:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(0.0))
    df = forecast.ml_split(df)
    train, test = df.where("split = 'train'"), df.where("split = 'test'")
    mean_label = train.agg(F.avg("label")).first()[0]
    base = forecast.regression_metrics(test.withColumn("prediction", F.lit(mean_label))).first()["mae"]
    for kind in ("rf", "gbt"):
        pred = forecast.predict(forecast.fit_forecaster(train, kind), test)
        assert pred.count() == test.count()
        assert forecast.regression_metrics(pred).first()["mae"] < 0.5 * base


def test_next_reading_forecasts_cover_every_station_with_two_readings(spark, sf_small):
    from stationlens.plans import batch

    enriched = batch.enriched_readings(spark, sf_small)
    first = enriched.orderBy("station_id", "ts").limit(3).collect()
    # made-up stations with one, two and three readings
    few = [tuple((r.asDict() | {"station_id": f"few-{n}"}).values()) for n in (1, 2, 3) for r in first[:n]]
    rows = enriched.unionByName(spark.createDataFrame(few, enriched.schema))
    found = {r["station_id"]: r for r in forecast.forecast_next(rows).collect()}
    latest = rows.groupBy("station_id").agg(F.count("*").alias("n"), F.max("ts").alias("ts"), F.max_by("pm25", "ts").alias("pm25")).where("n > 1").collect()
    assert {k: (r["ts"], r["pm25"]) for k, r in found.items()} == {r["station_id"]: (r["ts"], r["pm25"]) for r in latest}
    assert "few-1" not in found and found["few-2"]["last_predicted"] is None
    assert found["few-3"]["last_predicted"] is not None
    assert all(r["next_predicted"] is not None for r in found.values())


def test_hashed_stations_keep_vectors_narrow(spark):
    """With a fixed width, 500 stations share 16 positions, and each station always has the same one."""
    rows = spark.range(1000).selectExpr(
        "concat('s', id % 500) as station_id", "timestamp_seconds(id) as ts", "double(id % 7) as label",
        *(f"double(id % {i + 2}) as {c}" for i, c in enumerate(forecast.FORECAST_FEATURES)),
    )
    model = forecast.fit_forecaster(rows, "rf", station_width=16)
    found = model.transform(rows).select("station_id", "features", "prediction").collect()
    n = len(forecast.FORECAST_FEATURES)
    places = {(r["station_id"], tuple(r["features"].toArray()[n:])) for r in found}
    assert {r["features"].size for r in found} == {n + 16} and len(places) == 500
    assert all(sum(p) == 1 for _, p in places) and len(found) == 1000


def test_station_index_without_broadcast(spark, monkeypatch):
    """The salted join numbers the same stations, and gives others the number after the last."""
    rows = spark.createDataFrame([("a", i) for i in range(40)] + [("b", 1), ("b", 2), ("c", 1)], "station_id string, x int")
    index = forecast.station_index(rows.where("station_id <> 'c'"))
    monkeypatch.setattr(forecast, "fits_broadcast", lambda n: False)
    found = forecast.with_station_index(rows, index).groupBy("station_id", "station_idx").count().collect()
    assert sorted(map(tuple, found)) == [("a", 0.0, 40), ("b", 1.0, 2), ("c", 2.0, 1)]


def test_time_of_share(spark):
    seconds = [0, 10, 10, 86_400, 86_405, 86_405, 86_405, 200_000, 200_001, 300_000]
    rows = spark.createDataFrame([(s,) for s in seconds], "s long").selectExpr("timestamp_seconds(s) as ts")
    for share in (0.05, 0.3, 0.31, 0.5, 0.8, 1.0):
        want = next(t for t in seconds if sum(s <= t for s in seconds) >= share * len(seconds))
        assert rows.limit(1).select(F.unix_seconds(forecast.time_of_share(rows, share))).first()[0] == want


def test_backtest(spark, sf_small):
    """Both models are tested on the same later fifth, and the months add up to it."""
    every = forecast_plans.ml_features(spark, sf_small)
    times = sorted(r[0] for r in every.select("ts").collect())
    cut = next(t for i, t in enumerate(times) if sum(x <= t for x in times[i:]) + i >= 0.8 * len(times))
    later = every.where(F.col("ts") > F.lit(cut)).selectExpr("trunc(ts, 'month') as month", "abs(label - pm25_lag1) as e")
    want = {r[0]: (r[1], r[2]) for r in later.groupBy("month").agg(F.count("*"), F.avg("e")).collect()}
    found = forecast_plans.forecast_backtest(spark, sf_small).collect()
    for name in ("RandomForest", "GBT"):
        rows = {r["month"]: (r["n"], pytest.approx(r["persistence_mae"])) for r in found if r["model"] == name}
        assert rows == want
    assert all(r["rmse"] >= r["mae"] >= 0 for r in found)
