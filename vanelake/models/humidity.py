"""Imputation of missing or out-of-range humidity values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.functions.ranges import VALID_RANGES, out_of_range_to_null
from vanelake.functions.times import HOUR_MS, floor_div, hour_bucket
from vanelake.operators.joins import prepare_lookup
from vanelake.operators.readings import filter_valid_temperature
from vanelake.storage import materialize

# The estimate is the global mean plus one effect per grouping, fitted sequentially.
_GROUPINGS = (("sky",), ("city_name", "part_of_day"))

# Shrink each effect towards zero by adding this many zero-residual readings to its group.
_PRIOR_READINGS = 2

_DRIEST, _WETTEST = VALID_RANGES["humidity_percent"]


def impute_humidity(readings: DataFrame, hold_out_every: int = 10) -> DataFrame:
    """Return ``estimated_humidity`` for readings with no valid humidity and for holdout readings.

    Every ``hold_out_every``-th hour is excluded from training, so its estimates can be evaluated
    against ``known_humidity``. The weather description explains most of the variation, and the
    city and time of day much of the rest. Groups not seen in training get an effect of zero.
    """
    timestamp_col = "event_timestamp_ms"
    samples = filter_valid_temperature(readings).select(
        "city_name",
        timestamp_col,
        "temperature_celsius",
        out_of_range_to_null("humidity_percent").alias("known_humidity"),
        F.xxhash64(F.lower(F.trim("weather_description"))).alias("sky"),
        F.pmod(floor_div(timestamp_col, 3 * HOUR_MS), F.lit(8)).alias("part_of_day"),
    )
    is_training = (hour_bucket(timestamp_col) % hold_out_every != 0) & F.isnotnull(
        "known_humidity"
    )
    group_stats = materialize(
        samples.filter(is_training)
        .groupBy(*(name for keys in _GROUPINGS for name in keys))
        .agg(F.count("*").alias("n"), F.sum("known_humidity").alias("total"))
    )
    global_mean = group_stats.agg(F.sum("total") / F.sum("n")).first()[0]
    estimate = F.lit((_DRIEST + _WETTEST) / 2 if global_mean is None else global_mean)

    to_impute = samples.filter(~is_training)
    for index, keys in enumerate(map(list, _GROUPINGS)):
        effect = f"effect_{index}"
        effects = prepare_lookup(
            group_stats.groupBy(*keys).agg(_mean_error(estimate).alias(effect))
        )
        group_stats, to_impute = (
            df.join(effects, keys, "left") for df in (group_stats, to_impute)
        )
        estimate += F.zeroifnull(effect)

    clamped = F.greatest(F.lit(_DRIEST), F.least(F.lit(_WETTEST), estimate))
    return to_impute.select(
        "city_name",
        timestamp_col,
        "temperature_celsius",
        "known_humidity",
        clamped.alias("estimated_humidity"),
    )


def _mean_error(estimate: Column) -> Column:
    return F.sum(F.col("total") - F.col("n") * estimate) / (
        F.sum("n") + _PRIOR_READINGS
    )
