"""End-to-end jobs: the batch job's reports, the train-and-evaluate job's laws, and the overview."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import duck_rows
from stationlens.plans import batch, forecast, graph, graph_sql


def _csv_rows(spark, path):
    return spark.read.option("header", "true").csv(path).count()


def test_train_and_evaluate_laws(spark, sf_mid, scratch):
    split = forecast.load_split(spark, sf_mid).cache()
    metrics = {r["model"]: r for r in forecast.train_and_evaluate(split, scratch).collect()}
    assert sorted(metrics) == ["GBT", "RandomForest"]
    train = split.where(F.col("split") == "train")
    mean_label = train.agg(F.avg("label")).first()[0]
    test_rows = split.where(F.col("split") == "test")
    base_mae = test_rows.agg(F.avg(F.abs(F.col("label") - F.lit(mean_label)))).first()[0]
    keys = None
    for kind, name in forecast.MODEL_NAMES.items():
        pred = spark.read.option("header", "true").schema(forecast.PREDICTION_FILE_SCHEMA).csv(
            f"{scratch}/{kind}_predictions"
        )
        err = F.col("label") - F.col("prediction")
        again = pred.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae")).first()
        assert metrics[name]["rmse"] == pytest.approx(again["rmse"], rel=1e-12)
        assert metrics[name]["mae"] == pytest.approx(again["mae"], rel=1e-12)
        assert metrics[name]["mae"] < base_mae
        assert pred.count() == test_rows.count()
        these = sorted((r["station_id"], r["label"], r["hour"], r["pm25_lag1"]) for r in pred.collect())
        keys = keys or these
        assert these == keys


def test_station_overview(spark, sf_small):
    over = {r["station_id"]: r for r in batch.station_overview(spark, sf_small).collect()}
    stats = {r["station_id"]: r for r in batch.station_stats(spark, sf_small).collect()}
    counts = {r["station_id"]: r["anomaly_count"] for r in batch.anomaly_counts(spark, sf_small).collect()}
    degrees = dict(duck_rows(sf_small, graph_sql.GRAPH_DEGREE_SQL)[1])
    ranks = dict(duck_rows(sf_small, graph_sql.GRAPH_PAGERANK_FIXED_POINT_SQL)[1])
    assert set(over) == set(stats)
    for sid, r in over.items():
        assert r["pm25_mean"] == pytest.approx(stats[sid]["pm25_mean"])
        assert r["anomaly_count"] == counts.get(sid, 0)
        assert r["degree"] == degrees.get(sid)
        if sid in ranks:
            assert r["pagerank"] == pytest.approx(ranks[sid], rel=5e-3)
        else:
            assert r["pagerank"] is None


def test_metrics_all_stations(spark, sf_small):
    every = graph.graph_metrics_all_stations(spark, sf_small).collect()
    linked = graph.graph_metrics(spark, sf_small).collect()
    assert len(every) == graph.graph_vertices(spark, sf_small).count()
    assert {r["station_id"] for r in linked} == {r["station_id"] for r in every if r["degree"] > 0}
    ranks = [r["pagerank"] for r in every]
    assert ranks == sorted(ranks, reverse=True)
    assert sum(ranks) == pytest.approx(len(every))
