"""Lookups by city and time on the curated and raw tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.functions.times import hour_bucket
from vanelake.operators.parsing import parse_valid_payloads
from vanelake.reports.lookups import (
    filter_as_of,
    get_latest_per_city,
    get_latest_readings,
    filter_raw_by_city_and_time,
    scan_table,
)
from vanelake.schemas import (
    CURATED_SCHEMA,
    POSITION_COLUMNS,
    INGESTION_TIMESTAMP_COLUMN,
)
from vanelake.sources import datasets
from vanelake.sources.files import read_with_schema_evolution

_DEFAULT_AS_OF = datetime(2025, 3, 8, 12, tzinfo=timezone.utc)
_RANGE_START = datetime(2025, 3, 14, 22, 30, tzinfo=timezone.utc)
_RANGE_END = datetime(2025, 3, 15, 0, 15, tzinfo=timezone.utc)


def latest_city_readings(
    spark: SparkSession,
    data_dir: str,
    city: str = "London",
    count: int = 5,
    table_name: str | None = None,
) -> DataFrame:
    """Return a city's latest readings, newest first, from ``data_dir`` or a named curated table."""
    table_name = table_name or datasets.create_readings_view(spark, data_dir)
    return get_latest_readings(spark, table_name, city, count)


def latest_readings_every_city(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the latest stored readings for each city."""
    return get_latest_per_city(datasets.readings(spark, data_dir), count)


def readings_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = _DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the curated table."""
    return filter_as_of(datasets.readings(spark, data_dir), as_of)


def read_evolved_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current files and legacy files that predate the wind column and wider humidity type."""
    paths = [
        datasets.path(data_dir, name)
        for name in ("legacy_readings", "weather_readings")
    ]
    return read_with_schema_evolution(spark, paths, CURATED_SCHEMA)


def raw_city_time_range(
    spark: SparkSession,
    data_dir: str,
    city: str = "London",
    start: datetime = _RANGE_START,
    end: datetime = _RANGE_END,
    table_name: str | None = None,
) -> DataFrame:
    """Return the raw payloads for one message key and time range.

    With ``table_name``, the raw table scan is pruned to the matching key and hour partitions.
    Otherwise, the same rows are read from the topic, parsing only the messages with that key.
    """
    if table_name:
        raw = scan_table(spark, table_name)
    else:
        city_messages = datasets.topic(data_dir).read(
            spark, F.col("msg_key") == city.encode()
        )
        payloads = parse_valid_payloads(city_messages).select(
            *POSITION_COLUMNS, "payload.*"
        )
        raw = payloads.withColumns(
            {
                "city": F.lit(city),
                "ingestion_hour": hour_bucket(INGESTION_TIMESTAMP_COLUMN),
            }
        )
    return filter_raw_by_city_and_time(raw, city, start, end).select(
        *POSITION_COLUMNS,
        INGESTION_TIMESTAMP_COLUMN,
        "ingestion_hour",
        "dt",
        "main.temp",
        "main.pressure",
        "visibility"
    )
