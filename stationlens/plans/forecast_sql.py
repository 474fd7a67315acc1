"""Independent SQL statements of the forecasting-data jobs, for DuckDB over the stored tables."""

from stationlens.plans.batch_sql import ENRICHED_CTE
from stationlens.plans.graph_sql import GRAPH_CTE

SUPERVISED_CTE = ENRICHED_CTE + """,
framed as (
  select *,
    lead(pm25) over w as pm25_next, lead(pollution_index) over w as pi_next,
    lag(pm25) over w as pm25_lag1, lag(pollution_index) over w as pi_lag1
  from enriched window w as (partition by station_id order by ts)
),
supervised as (
  select station_id, ts, hour, day_of_week, month, passenger_traffic, temp_c, humidity,
         is_peak_hour, event_level, is_holiday, pm25, pollution_index,
         pm25_next, pi_next, pm25_lag1, pi_lag1
  from framed where pm25_next is not null and pm25_lag1 is not null and pi_lag1 is not null
),
features as (
  select station_id, ts, cast(pm25_next as double) as label,
    cast(hour as double) as hour, cast(day_of_week as double) as day_of_week,
    cast(month as double) as month, cast(passenger_traffic as double) as passenger_traffic,
    cast(temp_c as double) as temp_c, cast(humidity as double) as humidity,
    cast(is_peak_hour as double) as is_peak_hour, cast(event_level as double) as event_level,
    cast(is_holiday as double) as is_holiday, cast(pm25_lag1 as double) as pm25_lag1,
    cast(pi_lag1 as double) as pi_lag1
  from supervised
),
station_index as (
  select station_id, n,
         cast(row_number() over (order by n desc, station_id) - 1 as double) as station_idx
  from (select station_id, count(*) as n from supervised group by station_id)
)"""

SUPERVISED_FRAME_SQL = "with " + SUPERVISED_CTE + " select * from supervised"

ML_FEATURES_SQL = "with " + SUPERVISED_CTE + " select * from features"

ML_STATION_INDEX_SQL = "with " + SUPERVISED_CTE + " select station_id, n, station_idx from station_index"

ML_ONE_HOT_SQL = "with " + SUPERVISED_CTE + ", " + GRAPH_CTE + """,
width as (select count(*) as n from station_index)
select v.station_id, coalesce(i.station_idx, cast((select n from width) as double)) as station_idx,
       cast((select n from width) as integer) as ohe_width,
       cast(i.station_idx as integer) as ohe_position
from v left join station_index i on i.station_id = v.station_id"""

ML_ASSEMBLE_SQL = "with " + SUPERVISED_CTE + """,
width as (select count(*) as n from station_index)
select f.station_id, f.ts, f.label,
  list_concat(
    [f.hour, f.day_of_week, f.month, f.passenger_traffic, f.temp_c, f.humidity,
     f.is_peak_hour, f.event_level, f.is_holiday, f.pm25_lag1, f.pi_lag1],
    list_transform(range((select n from width)),
                   lambda k: case when k = cast(i.station_idx as bigint) then 1e0 else 0e0 end)
  ) as features
from features f join station_index i on i.station_id = f.station_id"""

ML_METRICS_SQL = "with " + SUPERVISED_CTE + """
select count(*) as n,
       sqrt(avg((label - pm25_lag1) * (label - pm25_lag1))) as rmse,
       avg(abs(label - pm25_lag1)) as mae,
       1 - sum((label - pm25_lag1) * (label - pm25_lag1))
           / sum((label - (select avg(label) from features)) * (label - (select avg(label) from features)))
         as r2
from features"""
