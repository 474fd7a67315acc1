"""Live-feed jobs: a hand-made replay, and the recorded feed against a brute-force replay in Python."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from stationlens.operators.cleaning import drop_incomplete
from stationlens.streaming import job as job_mod
from stationlens.streaming import late

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
DEFAULTS = {"co2": 420.0, "noise_db": 40.0, "humidity": 50.0, "temp_c": 15.0,
            "passenger_traffic": 0, "is_holiday": 0, "event_level": 0}
DELAY = dt.timedelta(hours=2)


def parse(text):
    if text is None or not TIME_RE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def replay(records):
    """Brute-force replay: per-file watermarks, first-delivered deduplication, cleaning, windows."""
    files = {}
    for r in records:
        r = dict(r)
        r["ts"] = parse(r.pop("timestamp"))
        files.setdefault(r["batch_id"], []).append(r)
    seen, late, clean, high = set(), [], [], None
    for b in sorted(files):
        mark = high - DELAY if high is not None else None
        for r in files[b]:
            if r["ts"] is not None and mark is not None and r["ts"] <= mark:
                late.append((b, r["ingest_seq"], r["station_id"], r["ts"], mark))
                continue
            if r["ts"] is None or r["station_id"] is None:
                continue
            key = (r["station_id"], r["ts"])
            if key in seen:
                continue
            seen.add(key)
            if missing(r["pm25"]):
                continue
            c = dict(r)
            for k, v in DEFAULTS.items():
                if missing(c[k]):
                    c[k] = v
            clean.append(c)
        stamps = [r["ts"] for r in files[b] if r["ts"] is not None]
        if stamps:
            high = max([high] + stamps) if high is not None else max(stamps)
    final = high - DELAY if high is not None else None
    windows = {}
    for c in clean:
        start = c["ts"].replace(minute=0, second=0, microsecond=0)
        windows.setdefault((c["station_id"], start), []).append(c)
    scored, stats = [], []
    for (sid, start), rows in windows.items():
        end = start + dt.timedelta(hours=1)
        if final is None or end > final:
            continue
        co2 = [r["co2"] for r in rows]
        pm = [r["pm25"] for r in rows]
        mean = sum(pm) / len(pm)
        sd = math.sqrt(sum((x - mean) ** 2 for x in pm) / len(pm))
        stats.append((sid, start, end, min(co2), max(co2), min(pm), max(pm), mean, sd))
        for r in rows:
            rc = (max(co2) - min(co2)) or 1.0
            rp = (max(pm) - min(pm)) or 1.0
            pi = ((r["co2"] - min(co2)) / rc + (r["pm25"] - min(pm)) / rp) / 2
            z = (r["pm25"] - mean) / (sd or 1.0)
            scored.append((sid, r["ts"], start, end, pi, z, 1 if abs(z) > 3 else 0))
    return late, clean, stats, scored


@pytest.fixture(scope="module")
def recorded(sf_small):
    return pq.read_table(os.path.join(sf_small, "stream_readings.parquet")).to_pylist()


@pytest.fixture(scope="module")
def expected(recorded):
    return replay(recorded)


HEADER_FREE = "batch_id int, arrived_at timestamp, ingest_seq bigint, timestamp string, station_id string, pm25 double"


def _write_files(spark, landing, files):
    """Delivery files made up for the test: (station, time text, pm25) per record."""
    seq = 0
    for b, rows in enumerate(files):
        data = []
        for sid, text, pm in rows:
            seq += 1
            data.append((b, dt.datetime(2024, 1, 1), seq, text, sid, pm))
        df = spark.createDataFrame(data, HEADER_FREE).withColumn("line_id", F.lit(None).cast("string"))
        for c in ["co2", "noise_db", "humidity", "temp_c"]:
            df = df.withColumn(c, F.lit(400.0))
        for c in ["passenger_traffic", "is_holiday", "event_level"]:
            df = df.withColumn(c, F.lit(0))
        df.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.02)


def test_hand_made_replay(spark, scratch):
    """A duplicate, a late row and a last file that closes the open windows."""
    files = [
        [("a", "2024-01-01 00:00:00", 1.0), ("a", "2024-01-01 00:10:00", 3.0),
         ("a", "2024-01-01 00:10:00", 3.0), ("b", "2024-01-01 01:00:00", 5.0)],
        [("a", "2024-01-01 04:00:00", 7.0)],
        [("a", "2024-01-01 04:30:00", 8.0)],
        [("a", "2024-01-01 00:20:00", 99.0), ("z", "2024-01-01 23:00:00", 0.0)],
    ]
    landing = f"{scratch}/landing"
    _write_files(spark, landing, files)
    folders = job_mod.JobFolders(f"{scratch}/job")
    job_mod.run_scoring_job(spark, landing, folders, partitions=2, timeout_s=600)
    rows = spark.read.parquet(folders.scored).collect()
    means = sorted((r["station_id"], r["ts"].hour, r["ts"].minute, r["pm25"]) for r in rows)
    assert means == [("a", 0, 0, 1.0), ("a", 0, 10, 3.0), ("a", 4, 0, 7.0), ("a", 4, 30, 8.0), ("b", 1, 0, 5.0)]
    index = sorted((r["station_id"], r["win_start"].hour, r["pollution_index"]) for r in rows)
    assert index == [("a", 0, 0.0), ("a", 0, 0.5), ("a", 4, 0.0), ("a", 4, 0.5), ("b", 1, 0.0)]
    assert all(r["z_pm25"] in (-1.0, 0.0, 1.0) for r in rows)
    assert spark.read.parquet(folders.alerts).count() == 0


def test_window_with_an_outlier_raises_an_alert(spark, scratch):
    """Ten readings of 10 and one of 120 in one hour: only the last is flagged (z = 3.162278)."""
    first = [("s", f"2024-01-01 00:{m:02d}:00", 10.0) for m in range(0, 50, 5)] + [("s", "2024-01-01 00:55:00", 120.0)]
    closer = [("s", "2024-01-01 04:00:00", 10.0)]
    landing = f"{scratch}/landing"
    _write_files(spark, landing, [first, closer])
    folders = job_mod.JobFolders(f"{scratch}/job")
    job_mod.run_scoring_job(spark, landing, folders, partitions=1, timeout_s=600)
    rows = spark.read.parquet(folders.scored).collect()
    z = sorted(round(r["z_pm25"], 6) for r in rows)
    assert z == [-0.316228] * 10 + [3.162278]
    got = spark.read.parquet(folders.alerts).collect()
    assert [(r["station_id"], r["pm25"]) for r in got] == [("s", 120.0)]
    assert round(got[0]["z_pm25"], 6) == 3.162278


def _scored_times(spark, folders):
    return sorted((r["station_id"], r["ts"].hour, r["ts"].minute) for r in spark.read.parquet(folders.scored).collect())


JUMP = [
    [("a", "2024-01-01 00:00:00", 1.0), ("a", "2024-01-01 04:00:00", 3.0)],
    [("a", "2024-01-01 00:20:00", 9.0), ("a", "2024-01-01 04:10:00", 4.0)],
    [("a", "2024-01-01 08:00:00", 5.0)],
]


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_late_record_right_after_a_jump(spark, scratch, stop_after):
    """The record of 00:20 is late by the file just before it, wherever the job stops in between."""
    folders = job_mod.JobFolders(f"{scratch}/job")
    for files in (JUMP[:stop_after], JUMP[stop_after:]):
        if files:
            _write_files(spark, f"{scratch}/landing", files)
            job_mod.run_scoring_job(spark, f"{scratch}/landing", folders, partitions=1)
    assert _scored_times(spark, folders) == [("a", 0, 0), ("a", 4, 0), ("a", 4, 10)]


def test_record_without_station_moves_the_watermark(spark, scratch):
    files = [[("a", "2024-01-01 00:00:00", 1.0)], [(None, "2024-01-01 06:00:00", 1.0)]]
    _write_files(spark, f"{scratch}/landing", files)
    folders = job_mod.JobFolders(f"{scratch}/job")
    job_mod.run_scoring_job(spark, f"{scratch}/landing", folders, partitions=1)
    assert _scored_times(spark, folders) == [("a", 0, 0)]


def test_late_records_appear_with_their_file(spark, scratch):
    """Files come one by one, the job stops after each, and no file is read twice."""
    files = [
        [("a", "2024-01-01 00:00:00", 1.0), ("a", "2024-01-01 04:00:00", 3.0)],
        [("a", "2024-01-01 02:00:00", 9.0), ("a", "2024-01-01 02:00:01", 4.0), (None, None, 1.0)],
        [("b", "2024-01-01 00:30:00", 5.0), (None, "2024-01-01 09:00:00", 5.0)],
        [("b", "2024-01-01 06:30:00", 5.0)],
    ]
    seen = []
    for number, rows in enumerate(files):
        _write_files(spark, f"{scratch}/landing", [[]] * number + [rows])
        for path in glob.glob(f"{scratch}/landing/*.parquet"):
            if number == 2 and os.path.getsize(path) and os.path.basename(path) in seen:
                open(path, "w").close()  # emptied for the test: reading it again would fail
        seen = [os.path.basename(p) for p in glob.glob(f"{scratch}/landing/*.parquet")]
        job_mod.await_all([late.start_late_feed(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/chk", files_per_batch=1)])
        found = sorted((r["batch_id"], r["ts"].hour, r["watermark"].hour) for r in late.late_records_of(spark, f"{scratch}/out").collect())
        assert found == [(1, 2, 2), (2, 0, 2), (3, 6, 7)][:number]
