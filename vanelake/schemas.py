"""Spark DDL schemas shared by the collectors, the topic and the tables."""

from functools import cache

from pyspark.sql.types import StructType

# Field that a collector adds to each payload, from its own clock, in epoch milliseconds.
INGESTION_TIMESTAMP_COLUMN = "ingestion_timestamp_ms"

# The weather service's JSON response plus the ingestion timestamp. Any field may be missing or null.
PAYLOAD_SCHEMA = """
    coord STRUCT<lon: DOUBLE, lat: DOUBLE>,
    weather ARRAY<STRUCT<id: INT, main: STRING, description: STRING, icon: STRING>>,
    base STRING,
    main STRUCT<temp: DOUBLE, feels_like: DOUBLE, temp_min: DOUBLE, temp_max: DOUBLE,
                pressure: INT, humidity: INT>,
    visibility INT,
    wind STRUCT<speed: DOUBLE, deg: INT>,
    clouds STRUCT<all: INT>,
    dt BIGINT,
    sys STRUCT<type: INT, id: BIGINT, country: STRING, sunrise: BIGINT, sunset: BIGINT>,
    timezone INT,
    id BIGINT,
    name STRING,
    cod INT,
    ingestion_timestamp_ms BIGINT
"""

# Response schema of the second weather service, which some collectors poll.
SECOND_PAYLOAD_SCHEMA = """
    place STRUCT<name: STRING, country: STRING, lat: DOUBLE, lon: DOUBLE>,
    now STRUCT<epoch: BIGINT, temp_c: DOUBLE, humidity: INT, wind_kph: DOUBLE, is_day: BOOLEAN,
               sky: STRUCT<text: STRING, code: INT>>,
    ingestion_timestamp_ms BIGINT
"""

MESSAGE_SCHEMA = """
    msg_partition BIGINT, msg_offset BIGINT, topic STRING, msg_key BINARY, msg_value BINARY,
    msg_timestamp TIMESTAMP, timestamp_type INT
"""

CURATED_SCHEMA = """
    city_name STRING, temperature_celsius DOUBLE, humidity_percent INT, wind_speed_mps DOUBLE,
    weather_description STRING, event_timestamp_ms BIGINT, processing_timestamp TIMESTAMP
"""

# Columns that uniquely identify a message within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")

READING_COLUMNS = (
    "city_name",
    "temperature_celsius",
    "humidity_percent",
    "wind_speed_mps",
    "weather_description",
    "event_timestamp_ms",
)
CURATED_COLUMNS = (*READING_COLUMNS, "processing_timestamp")

# Natural key of a reading, shared by any published or stored duplicates.
READING_KEY_COLUMNS = ("city_name", "event_timestamp_ms")


@cache
def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``. Requires an active Spark session."""
    return StructType.fromDDL(ddl)
