"""Filters and aggregations over curated readings, shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.functions.ranges import VALID_RANGES, is_in_valid_range
from vanelake.functions.text import mentions
from vanelake.functions.times import day_bucket, hour_bucket


def filter_with_city_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null city and event timestamp."""
    return readings.filter(
        F.col("city_name").isNotNull() & F.col("event_timestamp_ms").isNotNull()
    )


def filter_valid_temperature(readings: DataFrame) -> DataFrame:
    """Keep readings with a city, an event timestamp and a temperature in the valid range."""
    return filter_with_city_and_time(readings).filter(
        is_in_valid_range("temperature_celsius")
    )


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep readings whose temperature, humidity and wind are all non-null and in range."""
    for measure in VALID_RANGES:
        readings = readings.filter(is_in_valid_range(measure))
    return readings


def filter_rainy_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a city, an event timestamp and a description that mentions rain."""
    return filter_with_city_and_time(readings).filter(
        mentions("weather_description", "rain")
    )


def event_hour() -> Column:
    """Return the event time in hours since the epoch, aliased as ``event_hour``."""
    return hour_bucket("event_timestamp_ms").alias("event_hour")


def event_day() -> Column:
    """Return the event time in UTC days since the epoch, aliased as ``event_day``."""
    return day_bucket("event_timestamp_ms").alias("event_day")


def temperature_aggregates() -> list[Column]:
    """Return the aggregate expressions ``n``, ``min_temp``, ``max_temp`` and ``mean_temp``."""
    return [
        F.count("*").alias("n"),
        F.min("temperature_celsius").alias("min_temp"),
        F.max("temperature_celsius").alias("max_temp"),
        F.avg("temperature_celsius").alias("mean_temp"),
    ]


def compute_mean_temperatures(readings: DataFrame, period: Column) -> DataFrame:
    """Compute ``mean_temp`` per city and ``period``, using only valid temperatures."""
    by_period = filter_valid_temperature(readings).groupBy("city_name", period)
    return by_period.agg(F.avg("temperature_celsius").alias("mean_temp"))
