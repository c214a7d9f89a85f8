"""Precipitation (rain or snow) detection from numeric measurements alone."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.ranges import VALID_RANGES
from vanelake.functions.text import mentions
from vanelake.functions.times import epoch_ms
from vanelake.models.linear import fit_logistic
from vanelake.operators.readings import (
    filter_complete_readings,
    filter_with_city_and_time,
)
from vanelake.storage import materialize


def classify_wet(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Predict ``wet_probability`` for each complete reading outside the training set.

    This scores readings from ``train_before`` onwards and all readings without a description.
    Training data is first binned by whole degree, percent and metre per second, so the solver
    iterates over a fixed-size grid of counts instead of the full table.
    """
    description_col = "weather_description"
    labelled = filter_complete_readings(filter_with_city_and_time(readings)).select(
        "city_name",
        "event_timestamp_ms",
        *VALID_RANGES,
        (mentions(description_col, "rain") | mentions(description_col, "snow")).alias(
            "is_wet"
        ),
    )
    is_training = (F.col("event_timestamp_ms") < epoch_ms(train_before)) & F.isnotnull(
        "is_wet"
    )
    bin_cols = [F.rint(measure).alias(measure) for measure in VALID_RANGES]
    bin_counts = materialize(
        labelled.filter(is_training).groupBy(*bin_cols, "is_wet").count()
    )

    # Log wind speed helps the model distinguish fog (high humidity, low wind) from rain.
    features = [*map(F.col, VALID_RANGES), F.log1p("wind_speed_mps")]
    probability = fit_logistic(bin_counts, features, F.col("is_wet"), F.col("count"))
    return labelled.filter(~is_training).withColumn("wet_probability", probability)
