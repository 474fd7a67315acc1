"""Forecasting jobs: examples, features, split, station encoding, the two forecasters, persistence
metrics and the train-and-evaluate job that writes metrics and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.operators import cleaning, forecast, graph, scoring
from stationlens.plans.batch import station_broadcast_ok
from stationlens.session import fresh_work_dir, materialize, materialize_in_buckets
from stationlens.sources.reports import read_report, write_report
from stationlens.sources.tables import read_measurements, read_stations

METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])

PREDICTION_FILE_COLUMNS = ["label", "prediction", "station_id", "hour", "pm25_lag1", "passenger_traffic"]
PREDICTION_FILE_SCHEMA = T.StructType(
    [T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
     T.StructField("station_id", T.StringType()), T.StructField("hour", T.DoubleType()),
     T.StructField("pm25_lag1", T.DoubleType()), T.StructField("passenger_traffic", T.DoubleType())]
)
PREDICTION_FILES = 8
# A time slice is small beside what one task takes, so that a very busy station is spread evenly.
ROWS_PER_SLICE = 100_000
MODEL_NAMES = {"rf": "RandomForest", "gbt": "GBT"}


def load_stored_clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """Stored clean readings in time slices, and whether per-station statistics are small enough to broadcast.

    The examples read the readings several times (statistics, rows, edges of slices). So the clean ones are written
    once to the checkpoint folder, with the columns that examples are made of. They are dealt out by station and
    time slice, which brings copies of a reading together as well as its neighbours: the readings are shuffled
    once only, for both.
    """
    raw = read_measurements(spark, data_dir)
    small, parts = station_broadcast_ok(raw), cleaning.parts_for(raw)
    timed = cleaning.with_event_time(raw).where(F.col("ts").isNotNull() & F.col("station_id").isNotNull())
    sliced = forecast.with_time_slices(timed, rows_per_bucket=ROWS_PER_SLICE, broadcast_stats=small)
    clean = cleaning.clean_readings(sliced, parse_time=False, slice_by=[forecast.TIME_SLICE], parts=parts)
    folder = f"{fresh_work_dir(spark, 'clean')}/readings"
    return materialize_in_buckets(clean.drop("ingest_seq", "line_id"), folder, ["station_id", forecast.TIME_SLICE], parts), small


def load_stored_enriched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, bool]:
    """Enriched readings over ``load_stored_clean``; scoring them anew for each use costs little."""
    clean, small = load_stored_clean(spark, data_dir)
    return scoring.enrich_readings(clean, broadcast_stats=small, keep=[forecast.TIME_SLICE]), small


def load_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasting examples over the enriched readings."""
    enriched, small = load_stored_enriched(spark, data_dir)
    return forecast.supervised_frame(enriched, broadcast_stats=small)


def load_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The examples with their split, written once, since model fitting reads them many times."""
    split = forecast.ml_split(forecast.ml_features(load_supervised(spark, data_dir)))
    return materialize(split, f"{fresh_work_dir(spark, 'split')}/examples")


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings paired with their station's previous and next reading."""
    return load_supervised(spark, data_dir)


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the eleven numeric features, as doubles."""
    return forecast.ml_features(load_supervised(spark, data_dir))


def ml_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecasting example's seeded-hash assignment to 'train' or 'test'."""
    return forecast.ml_split(forecast.ml_features(load_supervised(spark, data_dir))).select("station_id", "ts", "split")


def ml_station_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations numbered by how often they occur among forecasting examples."""
    return forecast.station_index(load_supervised(spark, data_dir))


def ml_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot position of every registered station under the forecasting station index."""
    verts = graph.vertices(read_stations(spark, data_dir))
    return forecast.one_hot_positions(verts, forecast.station_index(load_supervised(spark, data_dir)))


def ml_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature arrays of all forecasting examples, encoding fitted on all of them."""
    feats = forecast.ml_features(load_supervised(spark, data_dir))
    return forecast.assemble_features(feats, feats)


def _predictions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    split = load_split(spark, data_dir)
    model = forecast.fit_forecaster(split.where(F.col("split") == "train"), kind)
    return forecast.predict(model, split.where(F.col("split") == "test"))


def ml_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest forecasts of the next PM2.5 for every test example."""
    return _predictions(spark, data_dir, "rf")


def ml_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree forecasts of the next PM2.5 for every test example."""
    return _predictions(spark, data_dir, "gbt")


def ml_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² of the persistence forecast (next PM2.5 equals the previous one)."""
    feats = forecast.ml_features(load_supervised(spark, data_dir))
    return forecast.regression_metrics(feats.withColumn("prediction", F.col("pm25_lag1")))


def train_and_evaluate(split: DataFrame, out_dir: str) -> DataFrame:
    """Fit both forecasters on the 'train' rows, predict the 'test' rows, write and score them.

    Predictions go to ``out_dir``/rf_predictions and ``out_dir``/gbt_predictions as 8 headed CSV
    files each; metrics are computed from the written predictions, so they match the files
    exactly, and written as one headed CSV file to ``out_dir``/metrics. Returns the metrics.
    """
    spark = split.sparkSession
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    scored, fitted = [], forecast.fit_forecasters(train, MODEL_NAMES)
    for kind, name in MODEL_NAMES.items():
        path = f"{out_dir}/{kind}_predictions"
        write_report(forecast.predict(fitted[kind], test).select(*PREDICTION_FILE_COLUMNS), path, PREDICTION_FILES)
        written = read_report(spark, path, PREDICTION_FILE_SCHEMA)
        scored.append(forecast.regression_metrics(written).select(F.lit(name).alias("model"), "rmse", "mae", "r2"))
    metrics = scored[0].unionByName(scored[1])
    write_report(metrics, f"{out_dir}/metrics")
    return read_report(spark, f"{out_dir}/metrics", METRICS_SCHEMA)


def forecast_train_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate both forecasters on one split; metrics and predictions are written."""
    return train_and_evaluate(load_split(spark, data_dir), fresh_work_dir(spark, "forecast"))


def forecast_next_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's next PM2.5 reading, and what the same model said about its latest one."""
    enriched, small = load_stored_enriched(spark, data_dir)
    return forecast.forecast_next(enriched, broadcast_stats=small)


def forecast_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE and MAE of both forecasters per station, to see where the models fail."""
    split = load_split(spark, data_dir)
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    error = F.col("prediction") - F.col("label")
    found, fitted = [], forecast.fit_forecasters(train, MODEL_NAMES)
    for kind, name in MODEL_NAMES.items():
        rows = forecast.predict(fitted[kind], test)
        found.append(rows.groupBy(F.lit(name).alias("model"), "station_id").agg(
            F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae")
        ))
    return found[0].unionByName(found[1])


def forecast_backtest(spark: SparkSession, data_dir: str, past: float = 0.8) -> DataFrame:
    """Monthly errors of both forecasters over the latest examples, learnt from the ``past`` share before them.

    The examples to learn from are built from the readings of that time alone, since the scaling of their
    features would otherwise know later ones.
    """
    clean, small = load_stored_clean(spark, data_dir)
    work = fresh_work_dir(spark, "backtest")

    def examples(readings: DataFrame, name: str) -> DataFrame:
        enriched = scoring.enrich_readings(readings, broadcast_stats=small, keep=[forecast.TIME_SLICE])
        rows = forecast.ml_features(forecast.supervised_frame(enriched, broadcast_stats=small))
        return materialize(rows, f"{work}/{name}-examples")

    every = examples(clean, "all")
    cut = forecast.time_of_share(every, past)
    return forecast.backtest(examples(clean.where(F.col("ts") <= cut), "past"), every.where(F.col("ts") > cut), MODEL_NAMES)
