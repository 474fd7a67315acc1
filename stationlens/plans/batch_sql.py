"""Independent SQL statements of the batch jobs, for DuckDB over the stored tables registered as
views under their table names. Tests run them beside the Spark jobs and compare the results.

They state each result the slow, obvious way (window functions over whole station histories),
which is exactly what the Spark jobs avoid at scale.
"""

# Reading time parsed as UTC; anything but the exact layout, or an impossible date, is NULL.
PARSED_CTE = """
parsed as (
  select ingest_seq, timestamp, station_id,
         case when regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              then try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') end as ts,
         line_id, co2, pm25, noise_db, humidity, temp_c, passenger_traffic, is_holiday, event_level
  from measurements
)"""

DEDUPED_CTE = PARSED_CTE + """,
ranked as (
  select *, row_number() over (partition by station_id, ts order by ingest_seq) as copy_rank
  from parsed
),
deduped as (
  select ingest_seq, station_id, ts, line_id, co2, pm25, noise_db, humidity, temp_c,
         passenger_traffic, is_holiday, event_level
  from ranked where copy_rank = 1
)"""

FILL_SELECT = """
  select ingest_seq, station_id, ts, line_id,
         case when co2 is null or isnan(co2) then 420e0 else co2 end as co2,
         pm25,
         case when noise_db is null or isnan(noise_db) then 40e0 else noise_db end as noise_db,
         case when humidity is null or isnan(humidity) then 50e0 else humidity end as humidity,
         case when temp_c is null or isnan(temp_c) then 15e0 else temp_c end as temp_c,
         coalesce(passenger_traffic, 0) as passenger_traffic,
         coalesce(is_holiday, 0) as is_holiday,
         coalesce(event_level, 0) as event_level
"""

COMPLETE = "ts is not null and station_id is not null and pm25 is not null and not isnan(pm25)"

CLEAN_CTE = DEDUPED_CTE + """,
clean as (""" + FILL_SELECT + """  from deduped where """ + COMPLETE + """
)"""

FEATURES_CTE = CLEAN_CTE + """,
feat as (
  select *, hour(ts) as hour, isodow(ts) as day_of_week, month(ts) as month,
         case when hour(ts) between 7 and 9 or hour(ts) between 17 and 19 then 1 else 0 end as is_peak_hour
  from clean
)"""


def _minmax(col: str, out: str) -> str:
    lo, hi = f"min({col}) over w", f"max({col}) over w"
    return f"case when {hi} = {lo} then 0e0 else ({col} - {lo}) / ({hi} - {lo}) end as {out}"


SCALED_CTE = FEATURES_CTE + """,
scaled as (
  select *, """ + ", ".join([
    _minmax("co2", "co2_n"), _minmax("pm25", "pm25_n"),
    _minmax("noise_db", "noise_n"), _minmax("humidity", "humidity_n"),
]) + """
  from feat window w as (partition by station_id)
),
indexed as (
  select *, pm25_n * 0.45e0 + co2_n * 0.35e0 + noise_n * 0.15e0 + humidity_n * 0.05e0 as pollution_index
  from scaled
)"""


def _z(col: str, out: str) -> str:
    sd = f"stddev_pop({col}) over w"
    return f"({col} - avg({col}) over w) / case when {sd} = 0 then 1e0 else {sd} end as {out}"


ENRICHED_CTE = SCALED_CTE + """,
zs as (
  select *, """ + _z("pm25", "z_pm25") + ", " + _z("pollution_index", "z_pi") + """
  from indexed window w as (partition by station_id)
),
enriched as (
  select *, case when abs(z_pm25) > 3 or abs(z_pi) > 3 then 1 else 0 end as is_anomaly from zs
)"""

ENRICHED_COLUMNS = """ingest_seq, station_id, ts, line_id, co2, pm25, noise_db, humidity, temp_c,
  passenger_traffic, is_holiday, event_level, hour, day_of_week, month, is_peak_hour,
  co2_n, pm25_n, noise_n, humidity_n, pollution_index, z_pm25, z_pi, is_anomaly"""

PARSE_EVENT_TIME_SQL = "with " + PARSED_CTE + " select ingest_seq, timestamp, ts from parsed"

DEDUPE_READINGS_SQL = "with " + DEDUPED_CTE + " select * from deduped"

DROP_INCOMPLETE_SQL = "with " + PARSED_CTE + """
select ingest_seq, station_id, ts, line_id, co2, pm25, noise_db, humidity, temp_c,
       passenger_traffic, is_holiday, event_level
from parsed where """ + COMPLETE

FILL_DEFAULTS_SQL = "with " + PARSED_CTE + FILL_SELECT + " from parsed where " + COMPLETE

CLEAN_READINGS_SQL = "with " + CLEAN_CTE + " select * from clean"

TIME_FEATURES_SQL = "with " + FEATURES_CTE + " select station_id, ts, hour, day_of_week, month from feat"

PEAK_HOUR_FLAG_SQL = "with " + FEATURES_CTE + " select station_id, ts, hour, is_peak_hour from feat"

MINMAX_SCALE_SQL = "with " + SCALED_CTE + """
select station_id, ts, co2_n, pm25_n, noise_n, humidity_n from indexed"""

POLLUTION_INDEX_SQL = "with " + SCALED_CTE + " select station_id, ts, pollution_index from indexed"

ZSCORES_SQL = "with " + ENRICHED_CTE + """
select station_id, ts, pm25, pollution_index, z_pm25, z_pi from enriched"""

ANOMALY_FLAGS_SQL = "with " + ENRICHED_CTE + """
select station_id, ts, z_pm25, z_pi, is_anomaly from enriched"""

ENRICHED_READINGS_SQL = "with " + ENRICHED_CTE + " select " + ENRICHED_COLUMNS + " from enriched"

STATION_STATS_SQL = "with " + CLEAN_CTE + """
select station_id, avg(pm25) as pm25_mean, min(pm25) as pm25_min, max(pm25) as pm25_max,
       quantile_disc(pm25, 0.95) as pm25_p95, avg(co2) as co2_mean, avg(noise_db) as noise_mean
from clean group by station_id
order by pm25_mean desc, station_id"""

LINE_STATS_SQL = "with " + CLEAN_CTE + """
select line_id, avg(pm25) as pm25_mean, max(pm25) as pm25_max, avg(passenger_traffic) as traffic_mean
from clean group by line_id
order by pm25_mean desc, line_id nulls last"""

HOURLY_PROFILE_SQL = "with " + FEATURES_CTE + """
select station_id, hour, avg(pm25) as pm25_mean_hour
from feat group by station_id, hour
order by pm25_mean_hour desc, station_id, hour"""

LINE_HOUR_PROFILE_SQL = "with " + FEATURES_CTE + """
select line_id, hour, avg(pm25) as pm25_mean_hour
from feat group by line_id, hour
order by pm25_mean_hour desc, line_id nulls last, hour"""

TOP_PEAKS_SQL = "with " + FEATURES_CTE + """,
profile as (select station_id, hour, avg(pm25) as pm25_mean_hour from feat group by station_id, hour)
select station_id, hour, pm25_mean_hour from profile
order by round(pm25_mean_hour, 6) desc, station_id, hour
limit 200"""

ANOMALY_REPORT_SQL = "with " + ENRICHED_CTE + """
select ts, station_id, pm25, pollution_index, z_pm25, z_pi from enriched
where is_anomaly = 1
order by z_pm25 desc, station_id, ts"""

ANOMALY_COUNTS_SQL = "with " + ENRICHED_CTE + """
select station_id, cast(count(*) as integer) as anomaly_count from enriched
where is_anomaly = 1 group by station_id"""

LATEST_SNAPSHOT_SQL = "with " + ENRICHED_CTE + """
select station_id, pollution_index from enriched
where ts = (select max(ts) from enriched)"""

BATCH_WINDOW_SCORES_SQL = "with " + CLEAN_CTE + """,
win as (select *, time_bucket(interval 1 hour, ts) as win_start from clean),
scored as (
  select station_id, ts, win_start,
    ((co2 - min(co2) over w) / case when max(co2) over w - min(co2) over w = 0 then 1e0
                                    else max(co2) over w - min(co2) over w end
     + (pm25 - min(pm25) over w) / case when max(pm25) over w - min(pm25) over w = 0 then 1e0
                                        else max(pm25) over w - min(pm25) over w end) / 2e0
      as pollution_index,
    (pm25 - avg(pm25) over w) / case when stddev_pop(pm25) over w = 0 then 1e0
                                     else stddev_pop(pm25) over w end as z_pm25
  from win window w as (partition by station_id, win_start)
)
select station_id, ts, win_start, pollution_index, z_pm25,
       case when abs(z_pm25) > 3 then 1 else 0 end as is_anomaly
from scored"""

CLEANING_SUMMARY_SQL = "with " + PARSED_CTE + """,
ranked as (
  select *, row_number() over (partition by station_id, ts order by ingest_seq) as copy_rank from parsed
),
survivors as (select * from ranked where copy_rank = 1),
kept as (select * from survivors where """ + COMPLETE + """)
select
  (select count(*) from parsed) as raw_rows,
  (select count(*) from parsed where timestamp is not null and ts is null) as unreadable_ts,
  (select count(*) from parsed) - (select count(*) from survivors) as duplicate_rows,
  (select count(*) from survivors) - (select count(*) from kept) as incomplete_rows,
  (select count(*) from kept) as clean_rows,
  (select count(*) from kept where co2 is null or isnan(co2)) as filled_co2,
  (select count(*) from kept where noise_db is null or isnan(noise_db)) as filled_noise_db,
  (select count(*) from kept where humidity is null or isnan(humidity)) as filled_humidity,
  (select count(*) from kept where temp_c is null or isnan(temp_c)) as filled_temp_c,
  (select count(*) from kept where passenger_traffic is null) as filled_passenger_traffic,
  (select count(*) from kept where is_holiday is null) as filled_is_holiday,
  (select count(*) from kept where event_level is null) as filled_event_level"""

STATION_DATA_QUALITY_SQL = "with " + PARSED_CTE + """,
ranked as (
  select *, row_number() over (partition by station_id, ts order by ingest_seq) as copy_rank from parsed
),
flags as (
  select *, copy_rank = 1 as survivor, copy_rank = 1 and """ + COMPLETE + """ as kept from ranked
)
select station_id,
  count(*) as raw_rows,
  count(*) filter (where timestamp is not null and ts is null) as unreadable_ts,
  count(*) - count(*) filter (where survivor) as duplicate_rows,
  count(*) filter (where survivor) - count(*) filter (where kept) as incomplete_rows,
  count(*) filter (where kept) as clean_rows,
  count(*) filter (where kept and (co2 is null or isnan(co2))) as filled_co2,
  count(*) filter (where kept and (noise_db is null or isnan(noise_db))) as filled_noise_db,
  count(*) filter (where kept and (humidity is null or isnan(humidity))) as filled_humidity,
  count(*) filter (where kept and (temp_c is null or isnan(temp_c))) as filled_temp_c,
  count(*) filter (where kept and passenger_traffic is null) as filled_passenger_traffic,
  count(*) filter (where kept and is_holiday is null) as filled_is_holiday,
  count(*) filter (where kept and event_level is null) as filled_event_level,
  count(*) filter (where kept and pm25 = -999) as sentinel_pm25
from flags group by station_id"""

READ_MEASUREMENTS_SQL = "with " + PARSED_CTE + """
select ingest_seq, station_id, line_id, co2, pm25, noise_db, humidity, temp_c,
       passenger_traffic, is_holiday, event_level, ts from parsed"""

READING_GAPS_SQL = "with " + CLEAN_CTE + """,
hours as (select distinct station_id, date_trunc('hour', ts) as h from clean),
pairs as (select station_id, h, lead(h) over (partition by station_id order by h) as n from hours)
select station_id, h + interval 1 hour as gap_start, n as gap_end, date_diff('hour', h, n) - 1 as missing_hours
from pairs where n > h + interval 1 hour"""

ZONE_AIR_QUALITY_SQL = "with " + CLEAN_CTE + """,
zones as (select distinct station_id, lower(zone) as zone from stations where zone is not null)
select z.zone, count(distinct c.station_id) as station_count, count(*) as reading_count,
       avg(c.pm25) as pm25_mean, max(c.pm25) as pm25_max
from clean c left join zones z on c.station_id = z.station_id group by z.zone"""

COMMUTER_EXPOSURE_SQL = "with " + FEATURES_CTE + """
select line_id, hour, cast(sum(passenger_traffic) as bigint) as passengers,
       sum(pm25 * passenger_traffic) / sum(passenger_traffic) as pm25_exposure
from feat where is_peak_hour = 1 and passenger_traffic > 0 and pm25 <> -999
group by line_id, hour order by pm25_exposure desc, line_id nulls last, hour"""
