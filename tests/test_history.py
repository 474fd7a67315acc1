"""The stored history fed by plain measurement CSV files, on readings made up here."""

from __future__ import annotations

import glob
import os

import pytest

from stationlens.operators.cleaning import with_event_time
from stationlens.streaming import history as history_mod
from stationlens.streaming.history import ReadingHistory, start_history_feed
from stationlens.streaming.job import await_all

HEADER = "timestamp,station_id,line_id,co2,pm25,noise_db,humidity,temp_c,passenger_traffic,is_holiday,event_level"


def put_file(landing, number, rows):
    """A delivery file of (time, station, pm25) rows, written a second after the one before."""
    os.makedirs(landing, exist_ok=True)
    path = f"{landing}/{number:03d}.csv"
    with open(path, "w") as out:
        out.write("\n".join([HEADER, *(f"{time},{station},L1,,{pm25},40.0,,15.0,3,0,0" for time, station, pm25 in rows)]) + "\n")
    os.utime(path, (1_700_000_000 + number,) * 2)


def shown(history):
    return sorted((r["station_id"], str(r["ts"]), r["pm25"]) for r in history.clean_readings().collect())


@pytest.fixture()
def history(spark, scratch):
    rows = [(1, "2024-01-01 00:00:00", "A", 1.0), (2, "2024-01-01 01:00:00", "A", None), (3, "2024-01-01 01:00:00", "A", 9.0), (4, "n/a", "A", 2.0)]
    stored = spark.createDataFrame(rows, "ingest_seq long, timestamp string, station_id string, pm25 double")
    for name in ("line_id string", "co2 double", "noise_db double", "humidity double", "temp_c double", "passenger_traffic int", "is_holiday int", "event_level int"):
        stored = stored.selectExpr("*", f"cast(null as {name.split()[1]}) as {name.split()[0]}")
    found = ReadingHistory(spark, f"{scratch}/history")
    found.merge(with_event_time(stored), ("ingest_seq",))
    return found


FILES = [
    [("2024-01-01 01:00:00", "A", 5.0), ("2026-01-01 00:00:00", "A", 6.0), ("x", "A", 1.0)],  # the first pair is decided already
    [("2026-01-01 00:00:00", "A", 7.0), ("2020-05-05 05:00:00", "B", 8.0), ("2026-01-01 00:15:00", " A", "")],
    [("2026-01-01 00:15:00", " A", 3.0), ("2026-01-01 00:15:00", "A", 4.0)],
]
EXPECTED = [("A", "2024-01-01 00:00:00", 1.0), ("A", "2026-01-01 00:00:00", 6.0), ("A", "2026-01-01 00:15:00", 4.0), ("B", "2020-05-05 05:00:00", 8.0)]


def run(spark, scratch, history, files_per_batch=1):
    await_all([start_history_feed(spark, f"{scratch}/landing", history.folder, f"{scratch}/chk", files_per_batch=files_per_batch)])


def test_first_record_of_a_pair_decides(spark, scratch, history):
    for number, rows in enumerate(FILES):
        put_file(f"{scratch}/landing", number, rows)
    run(spark, scratch, history, files_per_batch=10)
    assert shown(history) == EXPECTED
    assert [r["co2"] for r in history.clean_readings().collect()] == [420.0] * 4


def test_stop_between_merge_and_commit(spark, scratch, history, monkeypatch):
    monkeypatch.setattr(history_mod, "JOIN_AFTER", 2)
    for number, rows in enumerate(FILES[:2]):
        put_file(f"{scratch}/landing", number, rows)
    run(spark, scratch, history)
    before = shown(history)
    # as if the job had stopped right after the last merge
    for path in glob.glob(f"{scratch}/chk/commits/*1") + glob.glob(f"{scratch}/chk/commits/.1.crc"):
        os.remove(path)
    os.makedirs(f"{history.folder}/data/part=new-unfinished/month=2026-01-01")
    run(spark, scratch, history)
    assert shown(history) == before
    put_file(f"{scratch}/landing", 2, FILES[2])
    run(spark, scratch, history)
    assert shown(history) == EXPECTED and sum(p.startswith("new-") for p in history.parts()) < 2


def test_empty_history(spark, scratch):
    empty = ReadingHistory(spark, f"{scratch}/history")
    assert empty.clean_readings().count() == 0 and empty.parts() == []
