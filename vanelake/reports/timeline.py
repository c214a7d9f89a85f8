"""Per-city temperature time series built from irregularly sampled readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.times import (
    DAY_MS,
    MAX_GAP_MS,
    POLL_INTERVAL_MS,
    day_bucket,
    elapsed,
)
from vanelake.operators.readings import filter_valid_temperature
from vanelake.operators.series import time_slice, compute_rolling_stats, with_next_row

# Base temperature in Celsius: buildings need heating below it and cooling above it.
DEGREE_DAY_BASE = 18.0


def resample(
    readings: DataFrame, step_ms: int = POLL_INTERVAL_MS, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Resample temperatures at multiples of ``step_ms`` using linear interpolation.

    Gaps longer than ``max_gap_ms`` are not filled, and no values are extrapolated.
    """
    length_ms = F.col("length_ms")
    value = F.col("value")
    # Express each segment's grid points as offsets from its starting reading.
    first_offset = F.pmod(-(F.col("ms") % step_ms), F.lit(step_ms))
    last_offset = F.when(length_ms <= max_gap_ms, length_ms - 1).otherwise(0)
    grid = (
        _build_segments(readings)
        .filter(first_offset <= last_offset)
        .withColumn(
            "distance", F.explode(F.sequence(first_offset, last_offset, F.lit(step_ms)))
        )
    )
    offset = F.col("distance")
    delta = F.when(
        offset > 0, (F.col("next_value") - value) * offset / length_ms
    ).otherwise(0)
    return grid.select(
        "city_name",
        (F.col("ms") + offset).alias("grid_ms"),
        (value + delta).alias("temperature_celsius"),
        (offset > 0).alias("interpolated"),
    )


def rolling_temperature(readings: DataFrame, window_ms: int = DAY_MS) -> DataFrame:
    """Compute per-city temperature count, min, max and mean over the window ending at each reading."""
    rolling_stats = compute_rolling_stats(
        filter_valid_temperature(readings),
        ["city_name"],
        "event_timestamp_ms",
        "temperature_celsius",
        window_ms,
    )
    return rolling_stats.withColumnsRenamed(
        {"low": "min_temp", "high": "max_temp", "mean": "mean_temp"}
    )


def degree_days(readings: DataFrame, base: float = DEGREE_DAY_BASE) -> DataFrame:
    """Compute heating and cooling degree days per city and UTC day, with the duration covered.

    Each temperature is carried forward until the next reading, for at most ``MAX_GAP_MS``.
    """
    duration_ms = F.least("length_ms", F.lit(MAX_GAP_MS))
    ms_until_midnight = DAY_MS - F.pmod("ms", F.lit(DAY_MS))
    durations_by_day = F.array(
        F.least(duration_ms, ms_until_midnight), duration_ms - ms_until_midnight
    )
    periods = (
        _build_segments(readings)
        .filter(F.col("length_ms").isNotNull())
        .select("*", F.posexplode(durations_by_day).alias("days_on", "held_ms"))
        .filter(F.col("held_ms") > 0)
    )
    day_fraction = F.col("held_ms") / DAY_MS
    degrees_above_base = F.col("value") - base
    day = (day_bucket("ms") + F.col("days_on")).alias("event_day")
    return periods.groupBy("city_name", day).agg(
        F.sum("held_ms").alias("covered_ms"),
        F.sum(day_fraction * F.greatest(F.lit(0.0), -degrees_above_base)).alias(
            "heating_degree_days"
        ),
        F.sum(day_fraction * F.greatest(F.lit(0.0), degrees_above_base)).alias(
            "cooling_degree_days"
        ),
    )


def _build_segments(readings: DataFrame) -> DataFrame:
    """Return the mean temperature per city and timestamp, with the next value and the time to it."""
    points = (
        filter_valid_temperature(readings)
        .groupBy("city_name", F.col("event_timestamp_ms").alias("ms"))
        .agg(F.avg("temperature_celsius").alias("value"))
    )
    return with_next_row(points, ["city_name"], "ms", time_slice("ms")).select(
        *points.columns,
        F.col("next.value").alias("next_value"),
        elapsed("ms", "next.ms").alias("length_ms"),
    )
