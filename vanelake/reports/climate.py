"""Temperature statistics by city, day and country, computed from valid readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.ranges import out_of_range_to_null
from vanelake.functions.times import DAY_MS, SECOND_MS, floor_div
from vanelake.operators.joins import broadcast_if_small
from vanelake.operators.ranking import top_per_key
from vanelake.operators.readings import (
    event_day,
    event_hour,
    compute_mean_temperatures,
    temperature_aggregates,
    filter_valid_temperature,
)

# Temperature variation below this threshold is treated as floating-point noise.
TEMPERATURE_EPSILON = 1e-6

# Approximate quantiles have a relative rank error of 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def local_daily_summary(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Summarize each city's weather by local calendar day. A missing UTC offset defaults to 0."""
    utc_offsets = broadcast_if_small(
        directory.select("city_name", "utc_offset_seconds")
    )
    local_seconds = floor_div("event_timestamp_ms", SECOND_MS) + F.coalesce(
        "utc_offset_seconds", F.lit(0)
    )
    hottest_first = F.struct(-F.col("temperature_celsius"), "event_timestamp_ms")
    return (
        filter_valid_temperature(readings)
        .join(utc_offsets, "city_name", "left")
        .groupBy(
            "city_name",
            floor_div(local_seconds, DAY_MS // SECOND_MS).alias("local_day"),
        )
        .agg(
            *temperature_aggregates(),
            F.min(hottest_first)["event_timestamp_ms"].alias("max_temp_ms"),
            F.avg(out_of_range_to_null("humidity_percent")).alias("mean_humidity"),
            F.max(out_of_range_to_null("wind_speed_mps")).alias("max_wind"),
        )
    )


def country_rollup(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Roll up daily statistics by city, by country and overall, as indicated by ``level``.

    Readings are pre-aggregated by city and day to reduce the input to the join and the rollup.
    """
    by_city_day = filter_valid_temperature(readings).groupBy("city_name", event_day())
    daily_stats = by_city_day.agg(*temperature_aggregates())
    keys = ["event_day", "country", "city_name"]
    level = (
        F.when(F.grouping("city_name") == 0, "city")
        .when(F.grouping("country") == 0, "country")
        .otherwise("all")
    )
    aggregates = {
        "n": F.sum("n"),
        "n_cities": F.count("*"),
        "min_temp": F.min("min_temp"),
        "max_temp": F.max("max_temp"),
        "mean_temp": F.sum(F.col("mean_temp") * F.col("n")) / F.sum("n"),
    }
    return (
        daily_stats.join(directory.select("city_name", "country"), "city_name", "left")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("event_day", "level", "country", "city_name", *aggregates)
    )


def daily_extremes(readings: DataFrame, count: int = 10) -> DataFrame:
    """Rank each day's warmest and coldest cities by their maximum and minimum temperature."""
    extremes = (
        filter_valid_temperature(readings)
        .groupBy("city_name", event_day())
        .agg(
            F.max("temperature_celsius").alias("warmest"),
            F.min("temperature_celsius").alias("coldest"),
        )
        .unpivot(["city_name", "event_day"], None, "extreme", "temperature_celsius")
    )
    sign = F.when(F.col("extreme") == "warmest", -1).otherwise(1)
    order = [sign * F.col("temperature_celsius"), F.col("city_name")]
    ranked = top_per_key(extremes, ["event_day", "extreme"], order, count, "city_rank")
    return ranked.select(
        "event_day", "extreme", "city_rank", "city_name", "temperature_celsius"
    )


def temperature_anomalies(readings: DataFrame) -> DataFrame:
    """Compute the ``z_score`` of each hourly mean against the city's hour-of-day baseline.

    A baseline has one value per day. The score is null with fewer than three, or if all are equal.
    """
    baseline_window = Window.partitionBy("city_name", F.pmod("event_hour", F.lit(24)))
    with_baseline = compute_mean_temperatures(readings, event_hour()).withColumns(
        {
            "n_days": F.count("*").over(baseline_window),
            "normal_temp": F.avg("mean_temp").over(baseline_window),
            "spread": F.stddev_samp("mean_temp").over(baseline_window),
        }
    )
    has_valid_baseline = (F.col("n_days") >= 3) & (
        F.col("spread") >= TEMPERATURE_EPSILON
    )
    z_score = F.when(
        has_valid_baseline,
        (F.col("mean_temp") - F.col("normal_temp")) / F.col("spread"),
    )
    return with_baseline.withColumn("z_score", z_score).drop("spread")


def temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per city. A null city marks the overall row."""
    quantiles = F.percentile_approx(
        "temperature_celsius", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_temperature(readings)
        .rollup("city_name")
        .agg(
            F.count("*").alias("n"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p05", "p50", "p95"))
            ),
        )
    )
