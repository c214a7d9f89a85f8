"""Evaluate the models on held-out readings."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import DAY, HOUR, MARCH_8, timestamp_from_ms
from tests.building import reading, readings
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_rows,
)
from vanelake.functions.times import epoch_ms, hour_bucket
from vanelake.models.climates import cluster_climates, fit_daily_cycles
from vanelake.models.forecast import forecast_hourly
from vanelake.models.humidity import impute_humidity
from vanelake.models.wetness import classify_wet
from vanelake.plans.learning import queries
from vanelake.sources import datasets

TRAINING_CUTOFF_MS = epoch_ms(datetime(2025, 3, 11, tzinfo=timezone.utc))
FEATURES = ["mean_temp", "sd_temp", "mean_humidity", "mean_wind"]

VALID_READINGS_SQL = """
    WITH named AS (
        SELECT *, event_timestamp_ms AS ms, ms // 3600000 - (ms % 3600000 < 0)::INT AS event_hour,
            humidity_percent BETWEEN 0 AND 100 AS humid,
            humid AND wind_speed_mps BETWEEN 0 AND 120 AS measured
        FROM weather_readings
        WHERE city_name IS NOT NULL AND temperature_celsius BETWEEN -90 AND 60
    ), timed AS (
        SELECT * FROM named WHERE ms IS NOT NULL
    ), hours AS (
        SELECT city_name, event_hour, avg(temperature_celsius) AS temp FROM timed GROUP BY ALL
    )
"""

# Maps each prediction column to its plan and the reference SQL for the remaining columns.
DETERMINISTIC_CASES = {
    "forecast_temp": (
        queries.forecast_temperature,
        f"""SELECT a.city_name, a.event_hour, b.temp AS origin_temp, a.temp AS actual_temp
        FROM hours a JOIN hours b ON a.city_name = b.city_name AND a.event_hour = b.event_hour + 6
        WHERE a.event_hour >= {TRAINING_CUTOFF_MS // HOUR}""",
    ),
    "wet_probability": (
        queries.classify_wet_readings,
        f"""SELECT city_name, event_timestamp_ms, temperature_celsius, humidity_percent,
            wind_speed_mps, regexp_matches(weather_description, '(?i)rain|snow') AS is_wet
        FROM timed WHERE measured AND (is_wet IS NULL OR ms >= {TRAINING_CUTOFF_MS})""",
    ),
    "estimated_humidity": (
        queries.impute_humidity,
        """SELECT city_name, event_timestamp_ms, temperature_celsius,
            CASE WHEN humid THEN humidity_percent END AS known_humidity
        FROM timed WHERE event_hour % 10 = 0 OR known_humidity IS NULL""",
    ),
    "cluster_id": (
        queries.cluster_city_climates,
        """SELECT city_name, avg(temperature_celsius) AS mean_temp,
            stddev_pop(temperature_celsius) AS sd_temp, avg(humidity_percent) AS mean_humidity,
            avg(wind_speed_mps) AS mean_wind
        FROM named WHERE measured GROUP BY ALL HAVING count(*) >= 48""",
    ),
}


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("column", DETERMINISTIC_CASES)
def test_model_output_rows_match_reference_sql(spark, request, column, folder):
    (plan, sql), data_dir = DETERMINISTIC_CASES[column], request.getfixturevalue(folder)
    assert assert_matches_sql(
        plan(spark, data_dir), data_dir, VALID_READINGS_SQL + sql
    ) == [column]


def test_forecast_beats_persistence_baseline(spark, sample_data):
    forecasts = queries.forecast_temperature(spark, sample_data).toPandas()
    mae = (forecasts.forecast_temp - forecasts.actual_temp).abs().mean(skipna=False)
    assert mae <= 0.8 * (forecasts.origin_temp - forecasts.actual_temp).abs().mean()


def test_forecast_does_not_leak_future_data(spark):
    def run_forecast(warming_start_hour):
        series = [
            reading(
                temp=8 * math.sin(hour * math.pi / 12)
                + hour % 5
                + 20 * (hour >= warming_start_hour),
                ms=MARCH_8 + hour * HOUR,
            )
            for hour in range(96)
        ]
        result_df = forecast_hourly(
            readings(spark, series), timestamp_from_ms(MARCH_8 + 3 * DAY)
        )
        return result_df.select("event_hour", "forecast_temp")

    assert_same_rows(
        run_forecast(warming_start_hour=90), run_forecast(warming_start_hour=96)
    )


def test_wet_classifier_meets_auc_threshold(spark, sample_data):
    labelled = (
        queries.classify_wet_readings(spark, sample_data)
        .dropna(subset="is_wet")
        .toPandas()
    )
    n_wet = labelled.is_wet.sum()
    n_dry = (~labelled.is_wet).sum()
    u_statistic = (
        labelled.wet_probability.rank()[labelled.is_wet].sum() - n_wet * (n_wet + 1) / 2
    )
    assert u_statistic / (n_wet * n_dry) >= 0.8


def test_wet_classifier_handles_single_class_training_data(spark):
    dry_df = readings(
        spark, [reading(ms=0), reading(ms=1, temp=9.0), reading(sky=None)]
    )
    [(probability,)] = collect_sorted_rows(
        classify_wet(dry_df, timestamp_from_ms(MARCH_8)).select("wet_probability")
    )
    assert 0 <= probability < 0.5


def test_humidity_imputation_beats_mean_baseline(spark, sample_data):
    training_mean_sql = """
        SELECT avg(humidity_percent) FROM weather_readings
        WHERE city_name IS NOT NULL AND temperature_celsius BETWEEN -90 AND 60
            AND humidity_percent BETWEEN 0 AND 100 AND event_timestamp_ms // 3600000 % 10 <> 0
    """
    [(mean,)] = collect_sorted_rows(run_duckdb_query(sample_data, training_mean_sql))
    labelled = (
        queries.impute_humidity(spark, sample_data)
        .dropna(subset="known_humidity")
        .toPandas()
    )
    mae = (
        (labelled.estimated_humidity - labelled.known_humidity).abs().mean(skipna=False)
    )
    assert mae <= 0.8 * (mean - labelled.known_humidity).abs().mean()


def test_humidity_imputation_does_not_leak_holdout_labels(spark, awkward_data):
    readings_df = datasets.readings(spark, awkward_data)
    is_holdout = hour_bucket("event_timestamp_ms") % 10 == 0
    perturbed_humidity = F.when(is_holdout, 1).otherwise(F.col("humidity_percent"))
    estimates = (
        impute_humidity(df).drop("known_humidity")
        for df in (
            readings_df,
            readings_df.withColumn("humidity_percent", perturbed_humidity),
        )
    )
    assert_same_rows(*estimates)


@pytest.mark.parametrize(
    ("plan", "column", "low", "high"),
    [
        (queries.forecast_temperature, "forecast_temp", -200, 200),
        (queries.classify_wet_readings, "wet_probability", 0, 1),
        (queries.impute_humidity, "estimated_humidity", 0, 100),
        (queries.cluster_city_climates, "cluster_id", 0, 3),
    ],
)
def test_edge_case_predictions_are_in_range(
    spark, awkward_data, plan, column, low, high
):
    predictions = plan(spark, awkward_data).select(column).toPandas()[column]
    assert len(predictions) and predictions.between(low, high).all()


def test_climate_clusters_are_compact_and_converged(spark, sample_data):
    cities = queries.cluster_city_climates(spark, sample_data).toPandas()
    points = (
        (cities[FEATURES] - cities[FEATURES].mean()) / cities[FEATURES].std(ddof=0)
    ).values
    labels = cities.cluster_id.values
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.65 * (points**2).sum()
    )


def test_cities_with_identical_readings_share_a_cluster(spark):
    readings_df = readings(spark, [reading(city) for city in "ab" * 48 + "c" * 47])
    [(_, cluster_a), (_, cluster_b)] = collect_sorted_rows(
        cluster_climates(readings_df).select("city_name", "cluster_id")
    )
    assert cluster_a == cluster_b


def test_daily_cycle_fit_recovers_coefficients_from_noiseless_data(spark):
    angles = {hour * HOUR: hour * math.pi / 12 for hour in range(14)}
    series = [
        reading(temp=10 + 3 * math.cos(angle) - 4 * math.sin(angle), ms=ms)
        for ms, angle in angles.items()
    ]
    fitted_df = fit_daily_cycles(readings(spark, [*series, reading("Seldom")])).drop(
        "rmse"
    )
    assert_same_rows(fitted_df, [("London", 14, 10.0, 3.0, -4.0, 5.0)])
