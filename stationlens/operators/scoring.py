"""Per-station scaling, the composite pollution index, z-scores and anomaly flags.

Every statistic uses the station's whole clean history. Instead of window functions partitioned by
station (which would put a station's entire history into one task, and one station may hold a
large share of all readings), each statistic is a grouped aggregation with map-side partial
aggregation, producing one row per station, joined back to the readings. With a size-checked
broadcast of those per-station rows the readings are never shuffled for scoring.

The index is linear in the scaled columns, so its mean and deviation follow from the columns' means,
ranges and covariances. All statistics of a station therefore come from one aggregation of its raw values,
before any index is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.functions import safe_divisor
from stationlens.operators.features import add_time_features
from stationlens.operators.joins import lookup_join
from stationlens.schemas import ENRICHED_COLUMNS, INDEX_WEIGHTS, SCALED_COLUMNS, Z_THRESHOLD
from stationlens.session import fresh_work_dir, materialize


def _salt_columns(df: DataFrame, key: str) -> tuple[str, ...]:
    # Rows of one station differ in their time, which spreads a hot station in a salted join.
    return ("ts",) if "ts" in df.columns and key != "ts" else ()


def station_scale_stats(df: DataFrame, key: str = "station_id") -> DataFrame:
    """Minimum and maximum of each scaled column per station."""
    aggs = []
    for c in SCALED_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    return df.groupBy(key).agg(*aggs)


def minmax_scale(df: DataFrame, key: str = "station_id", broadcast_stats: bool = False) -> DataFrame:
    """Add ``co2_n, pm25_n, noise_n, humidity_n`` = (x - min) / (max - min) over the station's rows.

    A scaled value is 0.0 when the station's maximum equals its minimum.
    """
    stats = station_scale_stats(df, key)
    return _scaled(lookup_join(df, stats, [key], "inner", broadcast_stats, salt_by=_salt_columns(df, key)))


def _scaled(joined: DataFrame) -> DataFrame:
    """Scaled columns of rows that have their station's ranges beside them, without the ranges."""
    scaled = {}
    for c, out in SCALED_COLUMNS.items():
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        scaled[out] = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / safe_divisor(hi - lo))
    drop = [f"_{m}_{c}" for c in SCALED_COLUMNS for m in ("min", "max")]
    return joined.withColumns(scaled).drop(*drop)


def pollution_index(df: DataFrame, weights: dict[str, float] = INDEX_WEIGHTS) -> DataFrame:
    """Add the weighted composite ``pollution_index`` over the scaled columns; it lies in [0, 1]."""
    expr = None
    for col_name, w in weights.items():
        term = F.col(col_name) * F.lit(w)
        expr = term if expr is None else expr + term
    return df.withColumn("pollution_index", expr)


def zscores(
    df: DataFrame,
    columns: dict[str, str] | None = None,
    key: str = "station_id",
    broadcast_stats: bool = False,
) -> DataFrame:
    """Add population z-scores per station; the divisor is 1.0 when the deviation is 0.

    ``columns`` maps value column to output column, by default pm25 to z_pm25 and
    pollution_index to z_pi.
    """
    columns = columns or {"pm25": "z_pm25", "pollution_index": "z_pi"}
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    stats = df.groupBy(key).agg(*aggs)
    return _standardised(lookup_join(df, stats, [key], "inner", broadcast_stats, salt_by=_salt_columns(df, key)), columns)


def _standardised(joined: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Z-scores of rows that have their station's means and deviations beside them, without these."""
    z = {
        out: (F.col(c) - F.col(f"_mean_{c}")) / safe_divisor(F.col(f"_sd_{c}"))
        for c, out in columns.items()
    }
    drop = [f"_{m}_{c}" for c in columns for m in ("mean", "sd")]
    return joined.withColumns(z).drop(*drop)


def anomaly_flags(df: DataFrame, threshold: float = Z_THRESHOLD, z_columns=("z_pm25", "z_pi")) -> DataFrame:
    """Add ``is_anomaly`` = 1 when any z-score's absolute value exceeds ``threshold``, strictly."""
    cond = None
    for z in z_columns:
        part = F.abs(F.col(z)) > F.lit(threshold)
        cond = part if cond is None else (cond | part)
    return df.withColumn("is_anomaly", F.when(cond, 1).otherwise(0))


def station_statistics(clean: DataFrame, key: str = "station_id", weights: dict[str, float] = INDEX_WEIGHTS) -> DataFrame:
    """Ranges of the scaled columns, and mean and deviation of PM2.5 and of the index, in one aggregation."""
    columns = list(SCALED_COLUMNS)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    stats = clean.groupBy(key).agg(
        *(f(c).alias(f"_{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max), ("mean", F.avg), ("var", F.var_pop))),
        *(F.covar_pop(a, b).alias(f"_cov_{a}_{b}") for a, b in pairs),
    )

    def factor(c: str) -> Column:
        """What one unit of ``c`` adds to the index; nothing if the column never changes."""
        width = F.col(f"_max_{c}") - F.col(f"_min_{c}")
        return F.when(width > 0, F.lit(weights[SCALED_COLUMNS[c]]) / safe_divisor(width)).otherwise(0.0)

    mean = sum((factor(c) * (F.col(f"_mean_{c}") - F.col(f"_min_{c}")) for c in columns), F.lit(0.0))
    single = sum((factor(c) * factor(c) * F.col(f"_var_{c}") for c in columns), F.lit(0.0))
    variance = sum((2 * factor(a) * factor(b) * F.col(f"_cov_{a}_{b}") for a, b in pairs), single)
    return stats.select(
        key,
        *(f"_{m}_{c}" for c in columns for m in ("min", "max")),
        "_mean_pm25",
        F.sqrt("_var_pm25").alias("_sd_pm25"),
        mean.alias("_mean_pollution_index"),
        # where changes of the columns cancel out and the index stays the same, rounding leaves almost nothing
        F.when(variance > single * 1e-14, F.sqrt(variance)).otherwise(0.0).alias("_sd_pollution_index"),
    )


def enrich_readings(clean: DataFrame, broadcast_stats: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Clean rows plus time features, scaled values, index, z-scores and anomaly flags.

    The statistics take one aggregation of the readings and one join back. Columns that no score needs may be absent.
    Further columns are dropped, but for those in ``keep``.
    """
    stats = station_statistics(clean)
    joined = lookup_join(add_time_features(clean), stats, ["station_id"], "inner", broadcast_stats, salt_by=("ts",))
    scored = _standardised(pollution_index(_scaled(joined)), {"pm25": "z_pm25", "pollution_index": "z_pi"})
    return anomaly_flags(scored).select(*(c for c in ENRICHED_COLUMNS if c in scored.columns or c == "is_anomaly"), *keep)


def latest_index(clean: DataFrame) -> DataFrame:
    """Station and pollution index of every reading at the network's latest reading time.

    One aggregation finds each station's ranges and latest reading; it is stored, one row for each station,
    and only the readings at the latest time of all are scored.
    """
    newest = clean.groupBy("station_id").agg(
        F.max("ts").alias("ts"),
        *(f(c).alias(f"_{name}_{c}") for c in SCALED_COLUMNS for name, f in (("min", F.min), ("max", F.max))),
        *(F.max_by(c, "ts").alias(c) for c in SCALED_COLUMNS),
    )
    newest = materialize(newest, f"{fresh_work_dir(clean.sparkSession, 'latest')}/stations")
    latest = newest.agg(F.max("ts").alias("ts"))
    return pollution_index(_scaled(newest.join(F.broadcast(latest), "ts", "left_semi"))).select("station_id", "pollution_index")
