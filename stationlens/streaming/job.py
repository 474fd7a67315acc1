"""The live scoring job: clean the feed, score closed windows, append every scored reading to a
Parquet folder and publish an alert feed, each with a checkpoint of its own.

The scored-rows query does all stateful work once; the alert query streams the committed output
of the Parquet folder and keeps the flagged rows, so flagged rows are never scored twice. Both
sinks are exactly-once file sinks: a stopped job restarted with the same checkpoints and output
folders continues after the last committed micro-batch, so no row is lost or repeated.

A stateful query keeps its number of state partitions for the life of its checkpoint; it is
fixed when the query first starts (``state_partitions``) and should follow the volume of one
micro-batch, not the size of the cluster.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationlens.schemas import Z_THRESHOLD
from stationlens.streaming.feed import read_feed
from stationlens.streaming.scoring import (
    SCORED_SCHEMA,
    WATERMARK_DELAY,
    WINDOW,
    alerts,
    clean_feed,
    parse_feed,
    score_windows,
)

_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_OWN_WATERMARKS_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"


@contextmanager
def query_settings(spark: SparkSession, partitions: int | None):
    """Settings for starting a streaming query; other queries are unaffected.

    ``partitions`` is the number of shuffle (state) partitions. One watermark holds for the whole
    query: with a watermark for each stateful operator, late records would be judged by the
    micro-batch before the last, and a restart would change the result. A streaming query copies the
    session settings when it starts, so they are changed only around ``start()``.
    """
    wanted = {_OWN_WATERMARKS_KEY: "false"}
    if partitions is not None:
        wanted[_PARTITIONS_KEY] = str(int(partitions))
    old = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


@dataclass(frozen=True)
class JobFolders:
    """Output and checkpoint folders of one scoring job."""

    root: str

    @property
    def scored(self) -> str:
        return f"{self.root}/data"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def scored_checkpoint(self) -> str:
        return f"{self.root}/_chk_parquet"

    @property
    def alerts_checkpoint(self) -> str:
        return f"{self.root}/_chk_alerts"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_file_query(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str = "1 minute",
    partitions: int | None = None,
) -> StreamingQuery:
    """Start an append-mode file-sink query with its own checkpoint."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    with query_settings(df.sparkSession, partitions):
        return _trigger(writer, available_now, interval).start()


def start_update_query(df: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute", partitions: int | None = None) -> StreamingQuery:
    """Start a query that writes the rows changed by each micro-batch below ``path``, as Parquet.

    File sinks take no updates. A micro-batch that runs again after a stop replaces its own rows.
    """

    def write(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/change={number}")

    writer = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    with query_settings(df.sparkSession, partitions):
        return _trigger(writer, available_now, interval).start()


def scored_feed(
    spark: SparkSession,
    landing_dir: str,
    window: str = WINDOW,
    watermark: str = WATERMARK_DELAY,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """The streaming scored readings of a landing folder."""
    return score_windows(clean_feed(parse_feed(read_feed(spark, landing_dir)), watermark), window, threshold)


def start_scored_rows(
    spark: SparkSession,
    landing_dir: str,
    folders: JobFolders,
    available_now: bool = True,
    interval: str = "1 minute",
    partitions: int | None = None,
    **scoring_params,
) -> StreamingQuery:
    """Start the query appending every scored reading to the Parquet folder."""
    scored = scored_feed(spark, landing_dir, **scoring_params)
    return start_file_query(
        scored, folders.scored, folders.scored_checkpoint, "parquet", available_now, interval, partitions
    )


def start_alert_feed(
    spark: SparkSession,
    folders: JobFolders,
    available_now: bool = True,
    interval: str = "1 minute",
    alert_format: str = "parquet",
) -> StreamingQuery:
    """Start the alert query over the committed scored rows."""
    scored = spark.readStream.schema(SCORED_SCHEMA).parquet(folders.scored)
    return start_file_query(alerts(scored), folders.alerts, folders.alerts_checkpoint, alert_format, available_now, interval)


def run_scoring_job(
    spark: SparkSession,
    landing_dir: str,
    folders: JobFolders,
    partitions: int | None = None,
    timeout_s: float | None = None,
    **scoring_params,
) -> None:
    """Process every file in the landing folder, then publish the alerts, and stop."""
    await_all([start_scored_rows(spark, landing_dir, folders, True, partitions=partitions, **scoring_params)], timeout_s)
    await_all([start_alert_feed(spark, folders, True)], timeout_s)


def await_all(queries, timeout_s: float | None = None) -> None:
    """Wait for queries started with an available-now trigger; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.isActive:
            q.stop()
            raise TimeoutError(f"streaming query {q.id} did not finish in {timeout_s} s")
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.id} failed: {err}")
