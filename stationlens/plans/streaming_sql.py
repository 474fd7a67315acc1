"""Independent SQL statements of the live-feed jobs, for DuckDB over the recorded feed table.

They state the streaming semantics directly: a file's watermark is the greatest reading time of
the earlier files minus two hours, records at or before it are late, the first delivered record
of a (station, time) pair survives, and a window is emitted once its end is at or before the
final watermark.
"""

from stationlens.plans.batch_sql import FILL_SELECT

TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

FEED_CTE = """
parsed as (
  select batch_id, ingest_seq, station_id,
         case when regexp_full_match(timestamp, '""" + TIME + """')
              then try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') end as ts,
         line_id, co2, pm25, noise_db, humidity, temp_c, passenger_traffic, is_holiday, event_level
  from stream_readings
),
per_file as (select batch_id, max(ts) as max_ts from parsed group by batch_id),
marks as (
  select batch_id,
         max(max_ts) over (order by batch_id rows between unbounded preceding and 1 preceding)
           - interval 2 hours as watermark
  from per_file
),
tagged as (select p.*, m.watermark from parsed p join marks m on m.batch_id = p.batch_id),
late as (
  select batch_id, ingest_seq, station_id, ts, watermark from tagged
  where ts is not null and ts <= watermark
),
on_time as (select * from tagged where not coalesce(ts <= watermark, false)),
first_delivered as (
  select * from (
    select *, row_number() over (partition by station_id, ts order by batch_id, ingest_seq) as copy_rank
    from on_time where ts is not null and station_id is not null
  ) where copy_rank = 1
),
filled as (""" + FILL_SELECT + """  from first_delivered where pm25 is not null and not isnan(pm25)
),
stream_clean as (
  select *, hour(ts) as hour, isodow(ts) as day_of_week, month(ts) as month,
         case when hour(ts) between 7 and 9 or hour(ts) between 17 and 19 then 1 else 0 end as is_peak_hour
  from filled
),
windowed as (
  select *, time_bucket(interval 1 hour, ts) as win_start,
         time_bucket(interval 1 hour, ts) + interval 1 hour as win_end
  from stream_clean
),
emitted as (
  select * from windowed
  where win_end <= (select max(ts) from parsed) - interval 2 hours
),
window_stats as (
  select station_id, win_start, win_end, min(co2) as co2_min, max(co2) as co2_max,
         min(pm25) as pm25_min, max(pm25) as pm25_max, avg(pm25) as pm25_mean,
         stddev_pop(pm25) as pm25_std
  from emitted group by station_id, win_start, win_end
),
scored as (
  select e.*,
    ((e.co2 - s.co2_min) / case when s.co2_max - s.co2_min = 0 then 1e0 else s.co2_max - s.co2_min end
     + (e.pm25 - s.pm25_min) / case when s.pm25_max - s.pm25_min = 0 then 1e0 else s.pm25_max - s.pm25_min end
    ) / 2e0 as pollution_index,
    (e.pm25 - s.pm25_mean) / case when s.pm25_std = 0 then 1e0 else s.pm25_std end as z_pm25
  from emitted e join window_stats s on s.station_id = e.station_id and s.win_start = e.win_start
),
flagged as (select *, case when abs(z_pm25) > 3 then 1 else 0 end as is_anomaly from scored)"""

STREAM_CLEAN_COLUMNS = """ingest_seq, station_id, ts, line_id, co2, pm25, noise_db, humidity, temp_c,
  passenger_traffic, is_holiday, event_level, hour, day_of_week, month, is_peak_hour"""

STREAM_SOURCE_SQL = "with " + FEED_CTE + """
select batch_id, ingest_seq, station_id, ts, line_id, co2, pm25, noise_db, humidity, temp_c,
       passenger_traffic, is_holiday, event_level from parsed"""

STREAM_LATE_DATA_SQL = "with " + FEED_CTE + " select * from late"

STREAM_LATE_BY_STATION_SQL = "with " + FEED_CTE + """
select batch_id, station_id, count(*) as late_count from late group by all"""

STREAM_CLEAN_SQL = "with " + FEED_CTE + " select " + STREAM_CLEAN_COLUMNS + " from stream_clean"

STREAM_WINDOW_STATS_SQL = "with " + FEED_CTE + " select * from window_stats"

STREAM_INDEX_SQL = "with " + FEED_CTE + """
select station_id, ts, win_start, win_end, co2, pm25, pollution_index from flagged"""

STREAM_ANOMALIES_SQL = "with " + FEED_CTE + """
select station_id, ts, pm25, pollution_index, z_pm25, is_anomaly from flagged"""

STREAM_ALERTS_SQL = "with " + FEED_CTE + """
select ts, station_id, pm25, pollution_index, z_pm25 from flagged where is_anomaly = 1"""

STREAM_JOB_SQL = "with " + FEED_CTE + " select " + STREAM_CLEAN_COLUMNS + """,
  win_start, win_end, pollution_index, z_pm25, is_anomaly from flagged"""
