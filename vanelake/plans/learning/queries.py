"""Forecasting, classification, imputation and clustering on the stored readings."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vanelake.models import climates, forecast, humidity, wetness
from vanelake.sources import datasets

_TRAIN_BEFORE = datetime(2025, 3, 11, tzinfo=timezone.utc)


def forecast_temperature(
    spark: SparkSession, data_dir: str, train_before: datetime = _TRAIN_BEFORE
) -> DataFrame:
    """Return six-hour temperature forecasts and actuals for the days after the training period."""
    return forecast.forecast_hourly(datasets.readings(spark, data_dir), train_before)


def classify_wet_readings(
    spark: SparkSession, data_dir: str, train_before: datetime = _TRAIN_BEFORE
) -> DataFrame:
    """Predict rain or snow probability for readings after the cutoff or without a description."""
    return wetness.classify_wet(datasets.readings(spark, data_dir), train_before)


def impute_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or out-of-range humidity values, and predict held-out hours for validation."""
    return humidity.impute_humidity(datasets.readings(spark, data_dir))


def cluster_city_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by temperature, temperature variation, humidity and wind."""
    return climates.cluster_climates(datasets.readings(spark, data_dir))


def fit_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a diurnal temperature curve for each city."""
    return climates.fit_daily_cycles(datasets.readings(spark, data_dir))
