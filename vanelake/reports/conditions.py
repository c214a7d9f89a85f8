"""Condition, wind and pressure reports, mostly from payload fields that the curated table omits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.ranges import is_in_valid_range
from vanelake.functions.times import floor_div
from vanelake.operators.parsing import parse_valid_payloads
from vanelake.operators.readings import filter_with_city_and_time
from vanelake.operators.series import (
    repartition_by_slice,
    aggregate_runs,
    estimate_task_count,
    time_slice,
)

# The compass points, clockwise from north.
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

_LOOKBACKS_PER_SLICE = 8


def condition_frequencies(messages: DataFrame) -> DataFrame:
    """Count the messages per city that list each condition and those that list it first."""
    conditions = F.col("payload.weather.main")
    # Append a null sentinel per message so the same aggregation also counts each city's messages.
    with_sentinel = F.array_append(F.array_distinct(F.array_compact(conditions)), None)
    counts = (
        _parse_with_city_name(messages, "weather.main")
        .select(
            "city_name",
            F.get(conditions, 0).alias("first"),
            F.explode_outer(with_sentinel).alias("condition_group"),
        )
        .groupBy("city_name", "condition_group")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(F.col("first") == F.col("condition_group")).alias("n_first"),
        )
    )
    share = F.col("n_listed") / F.max("n_listed").over(Window.partitionBy("city_name"))
    return counts.withColumn("share", share).filter(
        F.col("condition_group").isNotNull()
    )


def condition_spells(readings: DataFrame) -> DataFrame:
    """Find runs of the same description (case-insensitive) per city, with the next description."""
    timestamp_col = "event_timestamp_ms"
    keys = ["city_name"]
    n_tasks = estimate_task_count(readings)
    valid_readings = filter_with_city_and_time(readings).filter(
        F.trim("weather_description") != ""
    )
    descriptions = (
        repartition_by_slice(valid_readings, keys, time_slice(timestamp_col), n_tasks)
        .groupBy(*keys, "slice", timestamp_col)
        .agg(F.min(F.lower(F.trim("weather_description"))).alias("description"))
    )
    return aggregate_runs(
        descriptions,
        keys,
        timestamp_col,
        F.col("slice"),
        "description",
        n_tasks=n_tasks,
    ).select(
        "city_name",
        F.col("start").alias("start_ms"),
        F.col("end").alias("end_ms"),
        "description",
        F.col("n").alias("n_times"),
        F.col("next.description").alias("next_description"),
    )


def wind_rose(messages: DataFrame) -> DataFrame:
    """Aggregate wind frequency and speed by city and compass point, or ``calm`` at zero speed."""
    speed = F.col("wind_speed_mps")
    degrees = F.col("payload.wind.deg")
    sector = F.floor(degrees * len(COMPASS_POINTS) / 360 + 0.5) % len(COMPASS_POINTS)
    direction = F.when(speed == 0, "calm").otherwise(
        F.lit(list(COMPASS_POINTS))[sector.cast("int")]
    )
    direction_stats = (
        _parse_with_city_name(messages)
        .withColumn("wind_speed_mps", F.col("payload.wind.speed"))
        .filter(is_in_valid_range("wind_speed_mps") & degrees.between(0, 360))
        .groupBy("city_name", direction.alias("direction"))
        .agg(
            F.count("*").alias("n"),
            F.avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
    )
    share = (F.col("n") / F.sum("n").over(Window.partitionBy("city_name"))).alias(
        "share"
    )
    return direction_stats.select(
        "city_name", "direction", "n", share, "mean_speed", "max_speed"
    )


def pressure_tendency(
    messages: DataFrame, lag_seconds: int = 10_800, tolerance_seconds: int = 1_800
) -> DataFrame:
    """Compute pressure change since the station's last observation at least ``lag_seconds`` older.

    Observations more than ``lag_seconds + tolerance_seconds`` older are ignored. Each station is
    partitioned into time slices, and each slice's tail is replicated to the next for the lookback.
    """
    station_keys = ["city_id", "station_id"]
    observations = (
        parse_valid_payloads(messages)
        .select(
            F.col("payload.id").alias("city_id"),
            F.col("payload.sys.id").alias("station_id"),
            "payload.dt",
            "payload.main.pressure",
        )
        .dropna()
        .groupBy(*station_keys, "dt")
        .agg(F.max("pressure").alias("pressure"))
    )
    max_lookback = lag_seconds + tolerance_seconds
    slice_width = _LOOKBACKS_PER_SLICE * max_lookback
    sliced = (
        observations.withColumn("shift", F.explode(F.lit([0, 1])))
        .withColumn("slice", floor_div("dt", slice_width) + F.col("shift"))
        .withColumn(
            "at", F.pmod("dt", F.lit(slice_width)) - F.col("shift") * slice_width
        )
        .filter(F.col("at") >= -max_lookback)
    )
    lag_window = (
        Window.partitionBy(*station_keys, "slice")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -lag_seconds)
    )
    paired = sliced.withColumn(
        "earlier", F.last(F.struct("dt", "pressure")).over(lag_window)
    )
    earlier = F.when(
        F.col("dt") - F.col("earlier.dt") <= max_lookback, F.col("earlier")
    )
    return paired.filter(F.col("shift") == 0).select(
        *observations.columns,
        earlier["dt"].alias("earlier_dt"),
        (F.col("pressure").cast("long") - earlier["pressure"]).alias("pressure_change"),
    )


def _parse_with_city_name(messages: DataFrame, *field_paths: str) -> DataFrame:
    parsed = parse_valid_payloads(messages, ["name", *field_paths])
    return parsed.withColumn("city_name", F.col("payload.name")).filter(
        F.col("city_name") != ""
    )
