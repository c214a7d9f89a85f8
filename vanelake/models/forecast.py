"""Short-range temperature forecasts."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.times import HOUR_MS, epoch_ms
from vanelake.models.linear import fit_linear
from vanelake.operators.readings import event_hour, compute_mean_temperatures
from vanelake.storage import materialize

# Shrink each city's daily seasonality towards zero by adding this many hours of zero change.
_PRIOR_HOURS = 4


def forecast_hourly(
    readings: DataFrame, train_before: datetime, lead_hours: int = 6
) -> DataFrame:
    """Forecast hourly mean temperatures from ``train_before`` onwards, ``lead_hours`` ahead.

    The change since the forecast origin is regressed on the city's typical change at that time of
    day and on the origin's deviation from its trailing daily and weekly means. To avoid leakage,
    training uses only hours before ``train_before`` and no feature uses data after the origin.
    """
    samples = materialize(_build_forecast_features(readings, lead_hours))
    is_training = F.col("event_hour") < epoch_ms(train_before) // HOUR_MS
    change = F.col("actual_temp") - F.col("origin_temp")

    angle = F.pmod("event_hour", F.lit(24)) * (2 * math.pi / 24)
    harmonics = {"cos_swing": F.cos(angle), "sin_swing": F.sin(angle)}
    hours = F.count("*") + _PRIOR_HOURS
    seasonal_coefs = (
        samples.filter(is_training)
        .groupBy("city_name")
        .agg(
            *(
                (2 * F.sum(change * term) / hours).alias(name)
                for name, term in harmonics.items()
            )
        )
    )
    samples = samples.join(seasonal_coefs, "city_name", "left")
    features = [
        sum(F.zeroifnull(name) * term for name, term in harmonics.items()),
        F.col("origin_temp") - F.col("day_mean"),
        F.col("origin_temp") - F.col("week_mean"),
    ]
    predicted_change = fit_linear(samples.filter(is_training), features, change)
    return samples.filter(~is_training).select(
        "city_name",
        "event_hour",
        "origin_temp",
        "actual_temp",
        (F.col("origin_temp") + predicted_change).alias("forecast_temp"),
    )


def _build_forecast_features(readings: DataFrame, lead_hours: int) -> DataFrame:
    """Return hourly means (at most 24 per city per day) with features as of the forecast origin."""
    window = Window.partitionBy("city_name").orderBy("event_hour")

    def trailing_mean_at_origin(hours: int) -> Column:
        return F.avg("mean_temp").over(
            window.rangeBetween(1 - hours - lead_hours, -lead_hours)
        )

    samples = compute_mean_temperatures(readings, event_hour()).select(
        "city_name",
        "event_hour",
        F.col("mean_temp").alias("actual_temp"),
        trailing_mean_at_origin(1).alias("origin_temp"),
        trailing_mean_at_origin(24).alias("day_mean"),
        trailing_mean_at_origin(7 * 24).alias("week_mean"),
    )
    return samples.filter(F.col("origin_temp").isNotNull())
