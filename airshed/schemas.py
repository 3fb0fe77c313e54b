"""Declared schemas of the landed records and of the warehouse tables.

Landed records are read with these nested schemas instead of inferring them,
so a payload field that is missing or null in every file still has a type.
The warehouse tables follow the snowflake schema: a country table and a
pollutant configuration table, locality and station dimensions, one fact table
of readings, and one watermark per station and pollutant.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed records

COUNTRY_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

LOCATION_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("provider", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
])

SENSOR_ENTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parameter", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("units", T.StringType()),
    ])),
])

PERIOD = T.StructType([
    T.StructField("datetimeFrom", T.StructType([
        T.StructField("utc", T.StringType()),
        T.StructField("local", T.StringType()),
    ])),
    T.StructField("datetimeTo", T.StructType([T.StructField("utc", T.StringType())])),
])

# A reading's value stays text: the service sends numbers and numeric strings.
MEASUREMENT_RECORD = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("period", PERIOD),
])

_LANDING = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
]

LANDED = {
    "country_catalog": T.StructType(list(COUNTRY_RECORD.fields) + _LANDING),
    "monitor_config": T.StructType([
        T.StructField("parameter_id", T.LongType()),
        T.StructField("parameter_name", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]),
    "location_records": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("country_id", T.LongType()),
        *_LANDING,
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        LOCATION_RECORD["provider"],
        LOCATION_RECORD["coordinates"],
    ]),
    "location_details": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("sensors", T.ArrayType(SENSOR_ENTRY)),
    ]),
    "measurement_records": T.StructType([
        T.StructField("sensor_id", T.LongType()),
        *_LANDING,
        T.StructField("value", T.StringType()),
        T.StructField("period", PERIOD),
    ]),
    "report_scopes": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("locality", T.StringType()),
    ]),
}

# A landing position identifies one record; rows repeated at one position are copies.
LANDED_KEYS = {
    "country_catalog": ["fetched_at", "page", "pos"],
    "monitor_config": ["parameter_id"],
    "location_records": ["country_id", "fetched_at", "page", "pos"],
    "location_details": ["station_id", "fetched_at"],
    "measurement_records": ["sensor_id", "fetched_at", "page", "pos"],
    "report_scopes": ["request_id"],
}

# ---------------------------------------------------------------- warehouse


def _f(name, dtype, nullable=False):
    return T.StructField(name, dtype, nullable)


VALUE_TYPE = T.DecimalType(10, 4)

WAREHOUSE = {
    "config_country": T.StructType([
        _f("country_sk", T.IntegerType()),
        _f("country_id", T.LongType()),
        _f("country_code", T.StringType()),
        _f("country_name", T.StringType()),
    ]),
    "config_parameter_to_monitor": T.StructType([
        _f("parameter_sk", T.IntegerType()),
        _f("parameter_id", T.LongType()),
        _f("parameter_name", T.StringType()),
        _f("unit", T.StringType()),
    ]),
    "dim_locality": T.StructType([
        _f("locality_sk", T.IntegerType()),
        _f("locality_name", T.StringType()),
        _f("country_code", T.StringType()),
        _f("country_name", T.StringType()),
    ]),
    "dim_station": T.StructType([
        _f("station_sk", T.IntegerType()),
        _f("station_id", T.LongType()),
        _f("station_name", T.StringType()),
        _f("provider_name", T.StringType(), True),
        _f("latitude", T.DoubleType(), True),
        _f("longitude", T.DoubleType(), True),
        _f("locality_sk", T.IntegerType()),
    ]),
    "fact_air_quality_measurement": T.StructType([
        _f("station_sk", T.IntegerType()),
        _f("measurement_timestamp", T.TimestampType()),
        _f("parameter", T.StringType()),
        _f("value", VALUE_TYPE),
        _f("unit", T.StringType()),
    ]),
    "ctrl_parameter_high_watermark": T.StructType([
        _f("station_sk", T.IntegerType()),
        _f("parameter_sk", T.IntegerType()),
        _f("last_updated_at", T.TimestampType(), True),
    ]),
}

PRIMARY_KEYS = {
    "config_country": ["country_sk"],
    "config_parameter_to_monitor": ["parameter_sk"],
    "dim_locality": ["locality_sk"],
    "dim_station": ["station_sk"],
    "fact_air_quality_measurement": ["station_sk", "parameter", "measurement_timestamp"],
    "ctrl_parameter_high_watermark": ["station_sk", "parameter_sk"],
}

UNIQUE_KEYS = {
    "config_country": [["country_id"], ["country_code"], ["country_code", "country_name"]],
    "config_parameter_to_monitor": [["parameter_id"], ["parameter_name"]],
    "dim_locality": [["locality_name"], ["locality_name", "country_code"]],
    "dim_station": [["station_id"]],
}

# Longest text each column may hold, in characters.
MAX_LENGTH = {
    ("config_country", "country_code"): 20,
    ("config_country", "country_name"): 150,
    ("config_parameter_to_monitor", "parameter_name"): 50,
    ("config_parameter_to_monitor", "unit"): 50,
    ("dim_locality", "locality_name"): 300,
    ("dim_locality", "country_code"): 20,
    ("dim_locality", "country_name"): 150,
    ("dim_station", "station_name"): 300,
    ("dim_station", "provider_name"): 200,
    ("fact_air_quality_measurement", "parameter"): 50,
    ("fact_air_quality_measurement", "unit"): 50,
}

# The physical fact table carries, besides the declared columns, its partition
# column and the landing order of the reading that won the key, so that merges
# are idempotent and independent of the order batches arrive in.
FACT_PARTITIONS = ["parameter", "measurement_date"]
FACT_STORED = T.StructType(
    list(WAREHOUSE["fact_air_quality_measurement"].fields) + [
        _f("landed_at", T.TimestampType()),
        _f("landed_sensor_pos", T.IntegerType()),
        _f("landed_page", T.IntegerType()),
        _f("landed_pos", T.IntegerType()),
        _f("measurement_date", T.DateType()),
    ]
)


def type_name(dtype: T.DataType) -> str:
    """Short SQL type name, e.g. ``int``, ``bigint``, ``decimal(10,4)``."""
    return dtype.simpleString()
