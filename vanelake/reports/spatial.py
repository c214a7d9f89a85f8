"""Spatial reports across neighbouring cities, limited to cities with valid coordinates.

Readings are aggregated to one row per city and hour or day before the neighbour join. Distances are
computed once from the city directory, so the join fan-out does not grow with the number of readings.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanelake.operators.components import connected_components, with_component
from vanelake.operators.joins import prepare_lookup
from vanelake.operators.neighbours import (
    NEIGHBOUR_RADIUS_KM,
    filter_valid_coordinates,
    find_nearby_grid_nodes,
    find_nearby_pairs,
)
from vanelake.operators.readings import (
    event_day,
    event_hour,
    compute_mean_temperatures,
    filter_rainy_readings,
)
from vanelake.reports.climate import TEMPERATURE_EPSILON
from vanelake.session import get_shuffle_partitions
from vanelake.storage import materialize


def neighbour_check(
    readings: DataFrame, directory: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compare each city's hourly mean temperature with the median of its neighbours' means."""
    hourly_means = materialize(compute_mean_temperatures(readings, event_hour()))
    is_self_pair = F.col("city_name") == F.col("neighbour")
    neighbour_temp = F.when(~is_self_pair, F.col("mean_temp"))
    # Cities are only compared within an hour, so repartitioning first avoids a shuffle after the fan-out.
    return (
        hourly_means.repartition(
            get_shuffle_partitions(readings.sparkSession), "event_hour"
        )
        .withColumnRenamed("city_name", "neighbour")
        .join(_find_nearby_city_pairs(hourly_means, directory, radius_km), "neighbour")
        .groupBy("city_name", "event_hour")
        .agg(
            F.max(F.when(is_self_pair, F.col("mean_temp"))).alias("mean_temp"),
            F.count(neighbour_temp).alias("n_neighbours"),
            F.median(neighbour_temp).alias("neighbour_median"),
        )
        .filter(F.col("mean_temp").isNotNull())
    )


def neighbour_correlation(
    readings: DataFrame,
    directory: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_hours: int = 48,
) -> DataFrame:
    """Compute the Pearson correlation of nearby cities' hourly means over their shared hours.

    Cities with a correlation near 1 can substitute for each other. It is null if either is constant.
    """
    hourly_means = materialize(compute_mean_temperatures(readings, event_hour()))
    pairs = _find_nearby_city_pairs(hourly_means, directory, radius_km).toDF(
        "city_a", "city_b"
    )
    means_a, means_b = (
        hourly_means.toDF(f"city_{side}", "event_hour", side) for side in "ab"
    )
    both_vary = (
        F.least(*(F.max(side) - F.min(side) for side in "ab")) >= TEMPERATURE_EPSILON
    )
    pearson = F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))
    correlation = F.when(
        both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson))
    )
    return (
        means_a.join(pairs.filter(F.col("city_a") < F.col("city_b")), "city_a")
        .join(means_b, ["city_b", "event_hour"])
        .groupBy("city_a", "city_b")
        .agg(F.count("*").alias("n_hours"), correlation.alias("correlation"))
        .filter(F.col("n_hours") >= min_hours)
    )


def temperature_grid(
    readings: DataFrame, directory: DataFrame, radius_km: float = 200.0
) -> DataFrame:
    """Interpolate daily city means onto a one-degree grid, weighted by inverse squared distance."""
    weight = 1 / F.greatest("distance_km", F.lit(1.0)) ** 2
    return (
        compute_mean_temperatures(readings, event_day())
        .join(find_nearby_grid_nodes(directory, radius_km), "city_name")
        .groupBy("event_day", "grid_lat", "grid_lon")
        .agg(
            F.count("*").alias("n_cities"),
            (F.sum(weight * F.col("mean_temp")) / F.sum(weight)).alias(
                "temperature_celsius"
            ),
        )
    )


def fill_unobserved(
    readings: DataFrame, directory: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Impute daily temperatures for cities reachable from an observed city in the neighbour graph.

    Values propagate breadth-first, with the level recorded in ``fill_round``. Each city takes the
    mean of its visited neighbours, which must all be in the latest frontier or the city would have
    been reached earlier. Each iteration therefore reads only the last two frontiers.
    """
    key_cols = ["event_day", "city_name"]
    pairs = prepare_lookup(find_nearby_pairs(directory, radius_km))
    observed = compute_mean_temperatures(readings, event_day()).join(
        filter_valid_coordinates(directory), "city_name", "left_semi"
    )
    frontiers = [
        materialize(
            observed.select(*key_cols, F.col("mean_temp").alias("temperature_celsius"))
        )
    ]
    while not frontiers[-1].isEmpty():
        candidates = (
            frontiers[-1]
            .withColumnRenamed("city_name", "neighbour")
            .join(pairs, "neighbour")
        )
        visited = reduce(DataFrame.unionByName, frontiers[-2:]).withColumn(
            "valued", F.lit(True)
        )
        reached = (
            candidates.unionByName(visited, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                F.avg("temperature_celsius").alias("temperature_celsius"),
                F.count("valued").alias("valued"),
            )
        )
        frontiers.append(
            materialize(reached.filter(F.col("valued") == 0).drop("valued"))
        )
    numbered_frontiers = (
        df.withColumn("fill_round", F.lit(level)) for level, df in enumerate(frontiers)
    )
    return reduce(DataFrame.unionByName, numbered_frontiers)


def rain_systems(
    readings: DataFrame, directory: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Label each rainy city-hour with the origin and size of its rain system (connected component).

    Rainy hours are adjacent if they are at most an hour apart, in the same or neighbouring cities.
    Each city's consecutive rainy hours are first merged into showers to greatly shrink the graph.
    """
    hour = F.col("event_hour")
    rainy_hours = (
        filter_rainy_readings(readings)
        .select("city_name", event_hour())
        .distinct()
        .join(filter_valid_coordinates(directory), "city_name", "left_semi")
    )
    streak_id = hour - F.row_number().over(
        Window.partitionBy("city_name").orderBy(hour)
    )
    showers = materialize(
        rainy_hours.withColumn("streak", streak_id)
        .groupBy("city_name", "streak")
        .agg(F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour"))
        .withColumn("shower", F.concat_ws(" ", "first_hour", "city_name"))
    )
    edges = (
        _explode_event_hours(showers, margin=1)
        .join(_find_nearby_city_pairs(showers, directory, radius_km), "city_name")
        .filter(F.col("city_name") < F.col("neighbour"))
        .select(F.col("neighbour").alias("city_name"), hour, F.col("shower").alias("a"))
        .join(_explode_event_hours(showers), ["city_name", "event_hour"])
        .select("a", F.col("shower").alias("b"))
    )
    labelled_showers = materialize(
        with_component(showers, "shower", connected_components(edges))
    )
    systems = labelled_showers.groupBy("component").agg(
        F.min(F.struct("first_hour", "city_name")).alias("origin"),
        F.sum(F.col("last_hour") - F.col("first_hour") + 1).alias("system_cells"),
        F.count_distinct("city_name").alias("system_cities"),
    )
    return _explode_event_hours(labelled_showers.join(systems, "component")).select(
        "city_name",
        hour,
        F.col("origin.first_hour").alias("origin_hour"),
        F.col("origin.city_name").alias("origin_city"),
        "system_cells",
        "system_cities",
    )


def _find_nearby_city_pairs(
    cities: DataFrame, directory: DataFrame, radius_km: float
) -> DataFrame:
    """Find nearby pairs among ``cities`` only, since most directory entries are never polled."""
    polled_cities = directory.join(
        cities.select("city_name").distinct(), "city_name", "left_semi"
    )
    return prepare_lookup(find_nearby_pairs(polled_cities, radius_km))


def _explode_event_hours(showers: DataFrame, margin: int = 0) -> DataFrame:
    hours = F.sequence(F.col("first_hour") - margin, F.col("last_hour") + margin)
    return showers.withColumn("event_hour", F.explode(hours))
