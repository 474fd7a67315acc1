"""Declared schemas, column groups and fixed constants of the station analytics.

Every reader applies these schemas; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Reading columns as delivered, in file order (CSV exports use this order too).
MEASUREMENT_FIELDS = [
    ("timestamp", T.StringType()),
    ("station_id", T.StringType()),
    ("line_id", T.StringType()),
    ("co2", T.DoubleType()),
    ("pm25", T.DoubleType()),
    ("noise_db", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("temp_c", T.DoubleType()),
    ("passenger_traffic", T.IntegerType()),
    ("is_holiday", T.IntegerType()),
    ("event_level", T.IntegerType()),
]

READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MEASUREMENT_FIELDS])

# Stored measurement table: arrival order first, then the reading.
MEASUREMENTS_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType(), True)] + list(READING_SCHEMA.fields)
)

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("zone", T.StringType(), True),
    T.StructField("transport_type", T.StringType(), True),
])

EDGES_SCHEMA = T.StructType([
    T.StructField("src_station_id", T.StringType(), True),
    T.StructField("dst_station_id", T.StringType(), True),
    T.StructField("distance_m", T.DoubleType(), True),
    T.StructField("line_id", T.StringType(), True),
])

# Live feed records: delivery file, gateway arrival time and record number, then the reading.
STREAM_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("ingest_seq", T.LongType(), True),
    ]
    + list(READING_SCHEMA.fields)
)

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "measurements": MEASUREMENTS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "edges": EDGES_SCHEMA,
    "stream_readings": STREAM_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}

# Text format of reading times.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

DOUBLE_READINGS = ["co2", "pm25", "noise_db", "humidity", "temp_c"]
INT_READINGS = ["passenger_traffic", "is_holiday", "event_level"]
VALUE_COLUMNS = ["line_id"] + DOUBLE_READINGS + INT_READINGS

# Defaults for missing optional readings (line_id has none and stays NULL).
FILL_DEFAULTS = {
    "co2": 420.0,
    "noise_db": 40.0,
    "humidity": 50.0,
    "temp_c": 15.0,
    "passenger_traffic": 0,
    "is_holiday": 0,
    "event_level": 0,
}

# Rush hours, inclusive: 07:00-09:59 and 17:00-19:59.
PEAK_HOUR_RANGES = [(7, 9), (17, 19)]

# Weights of the composite pollution index over per-station min-max scaled values.
INDEX_WEIGHTS = {"pm25_n": 0.45, "co2_n": 0.35, "noise_n": 0.15, "humidity_n": 0.05}

# Columns scaled per station, and the name of each scaled column.
SCALED_COLUMNS = {"co2": "co2_n", "pm25": "pm25_n", "noise_db": "noise_n", "humidity": "humidity_n"}

Z_THRESHOLD = 3.0

# Clean reading columns, in output order.
CLEAN_COLUMNS = ["ingest_seq", "station_id", "ts"] + VALUE_COLUMNS

TIME_FEATURES = ["hour", "day_of_week", "month", "is_peak_hour"]

ENRICHED_COLUMNS = (
    CLEAN_COLUMNS
    + TIME_FEATURES
    + ["co2_n", "pm25_n", "noise_n", "humidity_n", "pollution_index", "z_pm25", "z_pi", "is_anomaly"]
)

# Numeric forecasting features, in vector order; the station one-hot follows them.
FORECAST_FEATURES = [
    "hour", "day_of_week", "month",
    "passenger_traffic", "temp_c", "humidity",
    "is_peak_hour", "event_level", "is_holiday",
    "pm25_lag1", "pi_lag1",
]
