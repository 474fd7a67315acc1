"""Trees over station numbers equal trees over one-hot columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationlens.operators import cleaning, forecast
from stationlens.operators.cleaning import dedupe_readings
from stationlens.schemas import CLEAN_COLUMNS
from stationlens.session import fresh_work_dir, materialize_in_buckets


def _grown(x: np.ndarray, y: np.ndarray, depth: int, least: int) -> np.ndarray:
    """Predictions of a tree that tries every split of every column."""
    best, parts = 1e-9, None
    for column in x.T if depth else []:
        for limit in np.unique(column)[:-1]:
            left = column <= limit
            if min(left.sum(), (~left).sum()) >= least:
                gain = y.var() * len(y) - sum(y[p].var() * p.sum() for p in (left, ~left))
                if gain > best:
                    best, parts = gain, (left, ~left)
    found = np.full(len(y), y.mean())
    for part in parts or ():
        found[part] = _grown(x[part], y[part], depth - 1, least)
    return found


def test_forecasters_make_no_vector_as_wide_as_the_network(spark):
    rows = spark.range(3000).selectExpr(
        "concat('s', id % 1500) as station_id", "timestamp_seconds(id) as ts", "double(id % 7) as label",
        *(f"double(id % {i + 2}) as {c}" for i, c in enumerate(forecast.FORECAST_FEATURES)),
    )
    found = forecast.fit_forecaster(rows, "rf").transform(rows)
    assert "features" not in found.columns and found.where("prediction between 0 and 6").count() == 3000


def _examples(spark, rows: int):
    return spark.range(rows).selectExpr(
        "concat('s', id % 40) as station_id", "timestamp_seconds(id) as ts", "double(id % 7) as label",
        *(f"double(id % {i + 2}) as {c}" for i, c in enumerate(forecast.FORECAST_FEATURES)),
    )


def test_copies_are_ranked_after_the_shuffle_only(spark):
    rows = spark.range(10).selectExpr("id as ingest_seq", "'a' as station_id", "timestamp_seconds(id % 3) as ts")
    kept = dedupe_readings(rows)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.split("Exchange")[-1]
    assert sorted(r["ingest_seq"] for r in kept.collect()) == [0, 1, 2]


def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("id as ingest_seq", "concat('s', id % 2) as station_id", "timestamp_seconds(id % 300) as ts")
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 50)
    kept = dedupe_readings(rows, parts=cleaning.parts_for(rows))
    assert kept.rdd.getNumPartitions() == 20
    assert sorted(r["ingest_seq"] for r in kept.collect()) == list(range(300))


def test_neighbours_are_found_where_copies_were_removed(spark):
    # every reading twice, the second copy with another value
    raw = spark.range(1200).selectExpr(
        "id as ingest_seq", "concat('s', id % 600 % 3) as station_id", "timestamp_seconds(id % 600) as ts", "double(id) as pm25",
        *(f"1 as {c}" for c in CLEAN_COLUMNS if c not in ("ingest_seq", "station_id", "ts", "pm25")),
    )
    sliced = forecast.with_time_slices(raw, rows_per_bucket=50)
    clean = cleaning.clean_readings(sliced, parse_time=False, slice_by=[forecast.TIME_SLICE], parts=3)
    clean = materialize_in_buckets(clean, f"{fresh_work_dir(spark, 'test')}/rows", ["station_id", forecast.TIME_SLICE], 3)
    in_slice = Window.partitionBy("station_id", forecast.TIME_SLICE).orderBy("ts")
    plan = clean.withColumn("before", F.lag("pm25").over(in_slice))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
    found = forecast.neighbour_values(clean, {"pm25": ("before", "after")}).select("pm25", "before", "after").collect()
    assert sorted(map(tuple, found)) == [(i, i - 3 if i > 2 else None, i + 3 if i < 597 else None) for i in range(600)]


class _Enough(Exception):
    """Ends a job once the test has seen what it needs."""


def test_latest_readings_are_left_out_without_moving_the_examples(spark, monkeypatch):
    rows = spark.range(60).selectExpr(
        "concat('s', id % 3) as station_id", "timestamp_seconds(id) as ts",
        *(f"double(id) as {c}" for c in forecast.SUPERVISED_COLUMNS[2:13]),
    )
    plans, materialize = [], forecast.materialize

    def stored(frame, path):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return materialize(frame, path)

    def fit(train, kind):
        assert train.count() == 60 - 3 * 3  # neither a station's first two and last readings nor the one left out
        raise _Enough

    monkeypatch.setattr(forecast, "materialize", stored)
    monkeypatch.setattr(forecast, "fit_forecaster", fit)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        with pytest.raises(_Enough):
            forecast.forecast_next(rows, broadcast_stats=True)
    finally:
        spark.conf.set(threshold, old)
    assert "BroadcastHashJoin" in plans[1] and "SortMergeJoin" not in plans[1]
