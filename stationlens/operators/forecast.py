"""Next-reading PM2.5 forecasting: forecasting examples from enriched readings, feature
projection, a reproducible split, station encoding, the two tree-ensemble forecasters and their
regression metrics.

The next and previous readings of a station come from ordered window functions, but never over a
station's whole history in one task: each station's time range is cut into buckets of at most
``rows_per_bucket`` readings (more buckets for busier stations), the offsets are taken inside each
bucket, and the rows at bucket edges borrow their neighbour from the adjacent non-empty bucket.
The result equals a per-station ordered window, however large one station is.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions import utc_date
from stationlens.operators import station_trees
from stationlens.operators.joins import fits_broadcast, lookup_join
from stationlens.schemas import FORECAST_FEATURES
from stationlens.session import fresh_work_dir, materialize

DEFAULT_ROWS_PER_BUCKET = 1_000_000
TIME_SLICE = "_bucket"
SEED = 42
TEST_FRACTION = 0.2
_SPLIT_BUCKETS = 10_000

SUPERVISED_COLUMNS = [
    "station_id", "ts", "hour", "day_of_week", "month", "passenger_traffic", "temp_c", "humidity",
    "is_peak_hour", "event_level", "is_holiday", "pm25", "pollution_index",
    "pm25_next", "pi_next", "pm25_lag1", "pi_lag1",
]

PREDICTION_COLUMNS = ["station_id", "ts", "label", "prediction", "hour", "pm25_lag1", "passenger_traffic"]

MAX_BINS = 64
# Random forest: 15 trees of depth at most 6, 64 bins, 70% row samples, square-root feature
# subsets, at least 5 rows per node, 256 MB for split statistics.
RANDOM_FOREST_PARAMS = dict(
    numTrees=15, maxDepth=6, maxBins=MAX_BINS, subsamplingRate=0.7,
    featureSubsetStrategy="sqrt", minInstancesPerNode=5, maxMemoryInMB=256,
)
# Boosted trees, squared loss: 40 rounds of depth at most 5, 64 bins, step 0.1, 70% row samples.
GBT_PARAMS = dict(maxIter=40, maxDepth=5, maxBins=MAX_BINS, stepSize=0.1, subsamplingRate=0.7, maxMemoryInMB=256)


def with_time_slices(
    df: DataFrame,
    key: str = "station_id",
    order: str = "ts",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    broadcast_stats: bool = False,
) -> DataFrame:
    """Number, as ``_bucket``, equal slices of each key's time range: one for every ``rows_per_bucket`` rows."""
    micros = F.unix_micros(F.col(order))
    spans = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_lo"), F.max(micros).alias("_hi")
    )
    spans = spans.select(
        key,
        "_lo",
        ((F.col("_hi") - F.col("_lo") + F.lit(1)) / F.ceil(F.col("_n") / F.lit(rows_per_bucket))).alias("_width"),
    )
    return lookup_join(df, spans, [key], "inner", broadcast_stats, salt_by=(order,)).withColumn(
        TIME_SLICE, F.floor((micros - F.col("_lo")) / F.col("_width"))
    ).drop("_lo", "_width")


def neighbour_values(
    df: DataFrame,
    values: dict[str, tuple[str, str]],
    key: str = "station_id",
    order: str = "ts",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    broadcast_stats: bool = False,
) -> DataFrame:
    """Add, per ``key`` in ``order``, each value's previous and next row value.

    ``values`` maps a column to the names of its (previous, next) output columns; ``order`` must be
    unique within a key. Values are NULL at the series ends. Rows that have their time slices already
    (``with_time_slices``) keep them.
    """
    rows = df if TIME_SLICE in df.columns else with_time_slices(df, key, order, rows_per_bucket, broadcast_stats)

    w = Window.partitionBy(key, "_bucket").orderBy(order)
    inner = {"_first": F.lag(order).over(w).isNull(), "_last": F.lead(order).over(w).isNull()}
    for col_name, (prev_name, next_name) in values.items():
        inner[f"_p_{prev_name}"] = F.lag(col_name).over(w)
        inner[f"_n_{next_name}"] = F.lead(col_name).over(w)
    rows = rows.withColumns(inner)

    # single values, not structs: these are added up by hash, without sorting the readings
    edges = rows.groupBy(key, "_bucket").agg(
        *(F.min_by(c, order).alias(f"_head_{c}") for c in values), *(F.max_by(c, order).alias(f"_tail_{c}") for c in values)
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    edges = edges.select(
        key, "_bucket",
        F.lag(F.struct(*(F.col(f"_tail_{c}").alias(c) for c in values))).over(wb).alias("_prev_tail"),
        F.lead(F.struct(*(F.col(f"_head_{c}").alias(c) for c in values))).over(wb).alias("_next_head"),
    )
    joined = rows.join(edges, [key, "_bucket"])
    out = {}
    for col_name, (prev_name, next_name) in values.items():
        out[prev_name] = F.when(F.col("_first"), F.col(f"_prev_tail.{col_name}")).otherwise(F.col(f"_p_{prev_name}"))
        out[next_name] = F.when(F.col("_last"), F.col(f"_next_head.{col_name}")).otherwise(F.col(f"_n_{next_name}"))
    helper = ["_bucket", "_first", "_last", "_prev_tail", "_next_head"]
    helper += [f"_p_{p}" for p, _ in values.values()] + [f"_n_{n}" for _, n in values.values()]
    return joined.withColumns(out).drop(*helper)


def supervised_frame(
    enriched: DataFrame,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    broadcast_stats: bool = False,
) -> DataFrame:
    """Forecasting examples: each reading with its station's previous and next PM2.5 and index.

    Whatever the time gap, the neighbours are the adjacent rows; rows without both neighbours are
    dropped, so every station loses its first and last reading.
    """
    framed = neighbour_values(
        enriched,
        {"pm25": ("pm25_lag1", "pm25_next"), "pollution_index": ("pi_lag1", "pi_next")},
        rows_per_bucket=rows_per_bucket,
        broadcast_stats=broadcast_stats,
    )
    return framed.where(
        F.col("pm25_next").isNotNull() & F.col("pm25_lag1").isNotNull() & F.col("pi_lag1").isNotNull()
    ).select(*SUPERVISED_COLUMNS)


def ml_features(supervised: DataFrame, feature_cols: list[str] = FORECAST_FEATURES) -> DataFrame:
    """Label (the next PM2.5) and numeric features as doubles, identified by station and time."""
    return supervised.select(
        "station_id", "ts", F.col("pm25_next").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in feature_cols],
    )


def split_label(test_fraction: float = TEST_FRACTION, seed: int = SEED, keys=("station_id", "ts")) -> F.Column:
    """'test' for a seeded-hash share of rows, else 'train'; independent of partitioning and order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(round(test_fraction * _SPLIT_BUCKETS))), "test").otherwise("train")


def ml_split(features: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    return features.withColumn("split", split_label(test_fraction, seed))


def station_index(rows: DataFrame) -> DataFrame:
    """Stations numbered by descending frequency, ties by id: ``station_id, n, station_idx``.

    The stations are sorted across partitions; each partition numbers its own rows, and the sizes of
    the partitions before it are added.
    """
    order = [F.desc("n"), F.asc("station_id")]
    counts = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row")
    )
    ordered = materialize(ordered, f"{fresh_work_dir(rows.sparkSession, 'station-index')}/ordered")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_part")  # one row for each partition
    return numbered.select("station_id", "n", (F.col("_offset") + F.col("_row")).cast("double").alias("station_idx"))


def with_station_index(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with ``station_idx``; a station that ``index`` lacks gets the number after the last."""
    stations = index.count()
    others = [c for c in rows.columns if c != "station_id"]
    numbers = index.select("station_id", "station_idx")
    found = lookup_join(rows, numbers, ["station_id"], "left", broadcast_small=fits_broadcast(stations), salt_by=others)
    return found.withColumn("station_idx", F.coalesce("station_idx", F.lit(float(stations))))


def one_hot_positions(verts: DataFrame, index: DataFrame) -> DataFrame:
    """Each vertex's index, the one-hot width N, and its one-hot position (NULL when unseen)."""
    width = index.count()
    return verts.join(index.select("station_id", "station_idx"), "station_id", "left").select(
        "station_id",
        F.coalesce(F.col("station_idx"), F.lit(float(width))).alias("station_idx"),
        F.lit(width).cast("int").alias("ohe_width"),
        F.when(F.col("station_idx") < F.lit(float(width)), F.col("station_idx").cast("int")).alias("ohe_position"),
    )


def encoding_stages(feature_cols: list[str] = FORECAST_FEATURES, station_width: int | None = None) -> list:
    """One-hot encoding of ``station_idx`` (all zeros for stations not seen in fitting), and assembly.

    With ``station_width`` stations share that many positions by a hash of their id, so that the size of a
    feature vector, and what fitting holds for each row, does not grow with the network.
    """
    if station_width is None:
        encoder = OneHotEncoder(inputCol="station_idx", outputCol="station_ohe", handleInvalid="keep", dropLast=True)
    else:
        encoder = FeatureHasher(inputCols=["station_id"], outputCol="station_ohe", numFeatures=station_width)
    assembler = VectorAssembler(inputCols=list(feature_cols) + ["station_ohe"], outputCol="features")
    return [encoder, assembler]


@dataclass(frozen=True)
class FittedStages:
    """A fitted pipeline or ensemble with the station numbers it was fitted on, if it uses any."""

    index: DataFrame | None
    model: PipelineModel | station_trees.Ensemble

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(rows if self.index is None else with_station_index(rows, self.index))


def fit_stages(stages: list, rows: DataFrame, numbered: bool = True) -> FittedStages:
    """Fit ``stages`` on ``rows``, which get a ``station_idx`` first if ``numbered``."""
    if not numbered:
        return FittedStages(None, Pipeline(stages=stages).fit(rows))
    index = station_index(rows)
    return FittedStages(index, Pipeline(stages=stages).fit(with_station_index(rows, index)))


def assemble_features(fit_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Feature arrays (numeric features, then the station one-hot) with the encoding fitted on ``fit_rows``."""
    return fit_stages(encoding_stages(), fit_rows).transform(rows).select(
        "station_id", "ts", "label", vector_to_array("features").alias("features")
    )


def fit_forecasters(train: DataFrame, kinds: Iterable[str], seed: int = SEED, station_width: int | None = None) -> dict[str, FittedStages]:
    """Fit the encoding and, by ``kinds``, a random forest (``'rf'``) and boosted trees (``'gbt'``) on the same rows.

    Every station is a feature of its own, or with ``station_width`` they share that many; see ``encoding_stages``.
    The rows are numbered, put into bins and cached once for all forecasters.
    """
    kinds = list(kinds)
    for kind in kinds:
        if kind not in ("rf", "gbt"):
            raise ValueError(f"unknown forecaster {kind!r}")
    if station_width is not None:
        makers = {"rf": (RandomForestRegressor, RANDOM_FOREST_PARAMS), "gbt": (GBTRegressor, GBT_PARAMS)}
        regressors = {kind: makers[kind][0](labelCol="label", featuresCol="features", seed=seed, **makers[kind][1]) for kind in kinds}
        return {k: fit_stages([*encoding_stages(station_width=station_width), r], train, numbered=False) for k, r in regressors.items()}
    index = station_index(train)
    rf, gbt = RANDOM_FOREST_PARAMS, GBT_PARAMS
    forest = station_trees.Growth(
        rf["maxDepth"], MAX_BINS, rf["minInstancesPerNode"], lambda rng, n: rng.poisson(rf["subsamplingRate"], n),
        seed, lambda features: math.ceil(math.sqrt(features)),
    )
    boosted = station_trees.Growth(gbt["maxDepth"], MAX_BINS, 1, lambda rng, n: rng.random(n) < gbt["subsamplingRate"], seed)
    fit = {
        "rf": lambda given: station_trees.forest(given, rf["numTrees"], forest),
        "gbt": lambda given: station_trees.boosted(given, gbt["maxIter"], gbt["stepSize"], boosted),
    }
    with station_trees.examples(with_station_index(train, index), FORECAST_FEATURES, index.count(), MAX_BINS) as given:
        return {kind: FittedStages(index, fit[kind](given)) for kind in kinds}


def fit_forecaster(train: DataFrame, kind: str, seed: int = SEED, station_width: int | None = None) -> FittedStages:
    """Fit one forecaster; see ``fit_forecasters``."""
    return fit_forecasters(train, [kind], seed, station_width)[kind]


def predict(model: FittedStages, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(*PREDICTION_COLUMNS)


def forecast_next(
    enriched: DataFrame,
    kind: str = "gbt",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    broadcast_stats: bool = False,
) -> DataFrame:
    """Each station's latest reading, the forecast made for it, and the forecast of the one after it.

    One model learns from all examples but each station's last, whose label is the latest reading. That
    one is forecast instead (``last_predicted``), so a user sees how far the model was off. Stations
    need two readings; with only two there is nothing to look back on and ``last_predicted`` is NULL.
    """
    neighbours = {"pm25": ("pm25_lag1", "pm25_next"), "pollution_index": ("pi_lag1", "pi_next"), "ts": ("ts_lag1", "ts_next")}
    work = fresh_work_dir(enriched.sparkSession, "forecast-next")
    framed = neighbour_values(enriched, neighbours, rows_per_bucket=rows_per_bucket, broadcast_stats=broadcast_stats)
    framed = materialize(framed.where(F.col("ts_lag1").isNotNull()), f"{work}/rows")
    latest, examples = framed.where(F.col("ts_next").isNull()), framed.where(F.col("ts_next").isNotNull())
    left_out = latest.select("station_id", F.col("ts_lag1").alias("ts"))
    if broadcast_stats:  # one row for each station too; the examples then stay where they are
        left_out = F.broadcast(left_out)
    train = materialize(ml_features(examples.join(left_out, ["station_id", "ts"], "left_anti")), f"{work}/train")
    model = fit_forecaster(train, kind)

    def forecasts(rows: DataFrame, name: str) -> DataFrame:
        return model.transform(ml_features(rows)).select("station_id", F.col("prediction").alias(name))

    looking_back = forecasts(examples.join(left_out, ["station_id", "ts"], "left_semi"), "last_predicted")
    return latest.select("station_id", "ts", "pm25").join(looking_back, "station_id", "left").join(
        forecasts(latest, "next_predicted"), "station_id"
    )


def time_of_share(rows: DataFrame, share: float) -> Column:
    """The earliest ``ts`` with at least ``share`` of all rows at or before it, as a constant; NULL without rows.

    Rows are counted by day first, then by time within the day that holds the answer.
    """
    days = sorted(rows.groupBy(utc_date("ts").alias("day")).count().collect())
    needed, before = share * sum(n for _, n in days), 0
    for day, n in days:
        if before + n >= needed:
            break
        before += n
    else:
        return F.lit(None).cast("timestamp")
    times = rows.where(utc_date("ts") == F.lit(day)).groupBy("ts").count()
    reached = times.withColumn("_n", F.sum("count").over(Window.orderBy("ts")) + F.lit(before))
    return F.timestamp_micros(F.lit(reached.where(F.col("_n") >= F.lit(needed)).agg(F.min(F.unix_micros("ts"))).first()[0]))


def backtest(train: DataFrame, later: DataFrame, kinds: dict[str, str], station_width: int | None = None) -> DataFrame:
    """Errors per model and month over the ``later`` examples of forecasters fitted once on ``train``.

    ``kinds`` maps forecasters to the names to report. ``persistence_mae`` is the error of expecting the
    previous reading again.
    """
    error = F.col("prediction") - F.col("label")
    found, fitted = [], fit_forecasters(train, kinds, station_width=station_width)
    for kind, name in kinds.items():
        rows = fitted[kind].transform(later)
        found.append(rows.groupBy(F.lit(name).alias("model"), F.trunc(utc_date("ts"), "month").alias("month")).agg(
            F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
            F.avg(F.abs(F.col("pm25_lag1") - F.col("label"))).alias("persistence_mae"),
        ))
    return reduce(DataFrame.unionByName, found)


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n, rmse, mae, r2`` of ``prediction`` against ``label``, in one aggregation."""
    err = F.col(label) - F.col(prediction)
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        "n",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
