"""Independent SQL statements of the CSV export jobs, for DuckDB over the stored tables."""

from stationlens.plans.batch_sql import COMPLETE

DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHOLE = r"[+-]?[0-9]+"
TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

NAMES = ["timestamp", "station_id", "line_id", "co2", "pm25", "noise_db", "humidity", "temp_c",
         "passenger_traffic", "is_holiday", "event_level"]
DOUBLES = ["co2", "pm25", "noise_db", "humidity", "temp_c"]
INTS = ["passenger_traffic", "is_holiday", "event_level"]


def _field(i: int) -> str:
    return f"nullif(replace(f[{i + 1}], '\"', ''), '')"


FIELDS_CTE = """
data_lines as (select * from csv_lines where line_no <> 1 and line <> ''),
split as (
  select file_id, line_no, line,
         regexp_extract_all(',' || line, ',("[^"]*"|[^,"]*)', 1) as f
  from data_lines
),
texts as (
  select file_id, line_no, line, len(f) as n_fields, """ + ", ".join(
    f"{_field(i)} as t_{n}" for i, n in enumerate(NAMES)) + """
  from split
)"""


def _double(n: str) -> str:
    return f"case when regexp_full_match(t_{n}, '{DECIMAL}') or t_{n} = 'NaN' then cast(t_{n} as double) end"


def _int(n: str) -> str:
    return f"case when regexp_full_match(t_{n}, '{WHOLE}') then try_cast(t_{n} as integer) end"


PARSED_LINES_CTE = FIELDS_CTE + """,
readings as (
  select file_id, line_no, t_station_id as station_id,
         case when regexp_full_match(t_timestamp, '""" + TIME + """')
              then try_strptime(t_timestamp, '%Y-%m-%d %H:%M:%S') end as ts,
         t_line_id as line_id, """ + ", ".join(
    [f"{_double(n)} as {n}" for n in DOUBLES] + [f"{_int(n)} as {n}" for n in INTS]) + """
  from texts
)"""

READ_MEASUREMENTS_CSV_SQL = "with " + PARSED_LINES_CTE + " select * from readings"

_BAD_NUMBER = " or ".join(
    [f"(t_{n} is not null and not (regexp_full_match(t_{n}, '{DECIMAL}') or t_{n} = 'NaN'))" for n in DOUBLES]
    + [f"(t_{n} is not null and not regexp_full_match(t_{n}, '{WHOLE}'))" for n in INTS]
)

CSV_QUARANTINE_SQL = "with " + FIELDS_CTE + """,
judged as (
  select file_id, line_no, line,
    case when n_fields <> 11 then 'field_count'
         when """ + _BAD_NUMBER + """ then 'bad_number'
         when t_timestamp is not null and not (regexp_full_match(t_timestamp, '""" + TIME + """')
              and try_strptime(t_timestamp, '%Y-%m-%d %H:%M:%S') is not null) then 'bad_time'
    end as reason
  from texts
)
select * from judged where reason is not null"""

CSV_CLEAN_READINGS_SQL = "with " + PARSED_LINES_CTE + """,
ranked as (
  select *, row_number() over (partition by station_id, ts order by file_id, line_no) as copy_rank
  from readings
)
select file_id, line_no, station_id, ts, line_id,
       case when co2 is null or isnan(co2) then 420e0 else co2 end as co2,
       pm25,
       case when noise_db is null or isnan(noise_db) then 40e0 else noise_db end as noise_db,
       case when humidity is null or isnan(humidity) then 50e0 else humidity end as humidity,
       case when temp_c is null or isnan(temp_c) then 15e0 else temp_c end as temp_c,
       coalesce(passenger_traffic, 0) as passenger_traffic,
       coalesce(is_holiday, 0) as is_holiday,
       coalesce(event_level, 0) as event_level
from ranked where copy_rank = 1 and """ + COMPLETE
