"""Per-city climate models: daily temperature cycle regression and k-means clustering."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.times import DAY_MS, hour_bucket
from vanelake.operators.readings import (
    filter_complete_readings,
    filter_valid_temperature,
)
from vanelake.storage import cached, materialize

# Standard deviations below this are floating-point noise, so the feature is treated as constant.
_CONSTANT_TOLERANCE = 1e-9


def fit_daily_cycles(readings: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Fit ``base_temp + cos_coef * cos(a) + sin_coef * sin(a)`` for each city by least squares.

    The angle ``a`` has a period of one UTC day. With two regressors there is a closed-form solution
    in terms of means and covariances, so a single aggregation fits all cities.
    """
    timestamp_col = "event_timestamp_ms"
    label_col = "temperature_celsius"
    angle = F.pmod(timestamp_col, F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)
    hour_of_day = F.pmod(hour_bucket(timestamp_col), F.lit(24)).cast("int")
    moments = (
        filter_valid_temperature(readings)
        .withColumns({"c": F.cos(angle), "s": F.sin(angle), "y": F.col(label_col)})
        .groupBy("city_name")
        .agg(
            F.count("*").alias("n"),
            F.bit_or(F.call_function("shiftleft", F.lit(1), hour_of_day)).alias(
                "hours_seen"
            ),
            *(F.avg(term).alias(term) for term in "csy"),
            *(
                F.covar_pop(a, b).alias(a + b)
                for a, b in ("cc", "cs", "ss", "cy", "sy", "yy")
            ),
        )
        .filter(F.bit_count("hours_seen") >= min_hours_of_day)
    )
    cc, cs, ss, cy, sy, yy = map(F.col, ("cc", "cs", "ss", "cy", "sy", "yy"))
    determinant = cc * ss - cs * cs
    cos_coef = F.try_divide(ss * cy - cs * sy, determinant)
    sin_coef = F.try_divide(cc * sy - cs * cy, determinant)
    residual_variance = F.greatest(yy - cos_coef * cy - sin_coef * sy, F.lit(0.0))
    return moments.select(
        "city_name",
        "n",
        (F.col("y") - cos_coef * F.col("c") - sin_coef * F.col("s")).alias("base_temp"),
        cos_coef.alias("cos_coef"),
        sin_coef.alias("sin_coef"),
        F.hypot(cos_coef, sin_coef).alias("amplitude"),
        F.sqrt(residual_variance).alias("rmse"),
    )


def cluster_climates(
    readings: DataFrame,
    num_clusters: int = 4,
    min_readings: int = 48,
    num_runs: int = 3,
) -> DataFrame:
    """Cluster cities with k-means on four standardised features.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    features = {
        "mean_temp": F.avg("temperature_celsius"),
        "sd_temp": F.stddev_pop("temperature_celsius"),
        "mean_humidity": F.avg("humidity_percent"),
        "mean_wind": F.avg("wind_speed_mps"),
    }
    cities = materialize(
        filter_complete_readings(readings.filter(F.col("city_name").isNotNull()))
        .groupBy("city_name")
        .agg(
            F.count("*").alias("n"),
            *(expr.alias(name) for name, expr in features.items()),
        )
        .filter(F.col("n") >= min_readings)
        .drop("n")
    )
    city_count, *feature_stats = cities.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    if city_count == 0:
        return cities.withColumn("cluster_id", F.lit(0))

    standardised = [
        (F.col(name) - mean) / stddev if stddev > _CONSTANT_TOLERANCE else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    ]
    with cached(
        cities.withColumn("features", array_to_vector(F.array(*standardised)))
    ) as points:
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters, maxIter=100, predictionCol="cluster_id", solver="row"
        )
        models = (kmeans.setSeed(seed).fit(points) for seed in range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
