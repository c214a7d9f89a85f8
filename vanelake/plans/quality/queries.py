"""Data quality checks for missing values, reporting gaps, stuck feeds, outliers and aliases."""

from pyspark.sql import DataFrame, SparkSession

from vanelake.reports import aliases, quality, spatial
from vanelake.sources import datasets


def city_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and out-of-range values per city and flag stale feeds."""
    return quality.city_profile(datasets.readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 90 minutes in each city's readings."""
    return quality.reporting_gaps(datasets.readings(spark, data_dir))


def stuck_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least three hours in which a city reported a constant temperature."""
    return quality.stuck_feeds(datasets.readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range temperatures that are outliers among the city's readings around that time."""
    return quality.temperature_spikes(datasets.readings(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly temperature with the median of the cities within 150 km."""
    directory = datasets.directory(spark, data_dir)
    return spatial.neighbour_check(datasets.readings(spark, data_dir), directory)


def neighbour_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperatures between cities within 150 km to identify fallback feeds."""
    directory = datasets.directory(spark, data_dir)
    return spatial.neighbour_correlation(datasets.readings(spark, data_dir), directory)


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the keys and names that refer to one city so its partitions can be read together."""
    return aliases.find_alias_groups(datasets.read_messages(spark, data_dir))
