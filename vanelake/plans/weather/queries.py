"""Temperature, weather condition, wind and pressure analytics by city, time and region."""

from pyspark.sql import DataFrame, SparkSession

from vanelake.reports import climate, conditions, spatial, timeline
from vanelake.sources import datasets


def local_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's weather by local calendar day."""
    directory = datasets.directory(spark, data_dir)
    return climate.local_daily_summary(datasets.readings(spark, data_dir), directory)


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily temperatures by city, by country and overall."""
    directory = datasets.directory(spark, data_dir)
    return climate.country_rollup(datasets.readings(spark, data_dir), directory)


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten warmest and ten coldest cities for each day."""
    return climate.daily_extremes(datasets.readings(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly temperature with its baseline for that hour of the day."""
    return climate.temperature_anomalies(datasets.readings(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per city and overall."""
    return climate.temperature_quantiles(datasets.readings(spark, data_dir))


def resample_to_poll_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature to five-minute intervals."""
    return timeline.resample(datasets.readings(spark, data_dir))


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour temperature range and mean at each reading."""
    return timeline.rolling_temperature(datasets.readings(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted heating and cooling degree days per city and day."""
    return timeline.degree_days(datasets.readings(spark, data_dir))


def condition_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each city reports each condition, including secondary conditions."""
    return conditions.condition_frequencies(datasets.read_messages(spark, data_dir))


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of the same weather condition per city and the condition that followed each."""
    return conditions.condition_spells(datasets.readings(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's wind by compass direction."""
    return conditions.wind_rose(datasets.read_messages(spark, data_dir))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-hour change in air pressure at each observation."""
    return conditions.pressure_tendency(datasets.read_messages(spark, data_dir))


def gridded_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperatures on a one-degree grid."""
    directory = datasets.directory(spark, data_dir)
    return spatial.temperature_grid(datasets.readings(spark, data_dir), directory)


def fill_unobserved_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute daily temperatures for cities without readings by propagating from observed cities."""
    directory = datasets.directory(spark, data_dir)
    return spatial.fill_unobserved(datasets.readings(spark, data_dir), directory)


def track_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain systems across cities and hours."""
    directory = datasets.directory(spark, data_dir)
    return spatial.rain_systems(datasets.readings(spark, data_dir), directory)
