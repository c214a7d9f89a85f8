"""Retention jobs that deduplicate the curated table and roll up old readings.

Both jobs write a new table and leave the input unchanged. Migrating readers and dropping the old
table are left to the operator.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.functions.ranges import out_of_range_to_null
from vanelake.functions.times import epoch_ms
from vanelake.operators.joins import except_all_by_columns
from vanelake.operators.readings import event_hour
from vanelake.sinks.tables import Table

_HOUR_KEY = ["city_name", "event_hour"]


def deduplicate(readings: DataFrame, target: Table) -> None:
    """Write each distinct reading with its earliest processing timestamp and a ``copies`` count.

    Rows with a null event time cannot be identified as retries, so all of them are kept.
    """
    target.require_empty(readings.sparkSession)
    dedup_columns = [
        name for name in readings.columns if name != "processing_timestamp"
    ]
    has_event_time = F.col("event_timestamp_ms").isNotNull()
    deduplicated = (
        readings.filter(has_event_time)
        .groupBy(*dedup_columns)
        .agg(
            F.min("processing_timestamp").alias("processing_timestamp"),
            F.count("*").alias("copies"),
        )
    )
    target.append(
        deduplicated.unionByName(
            readings.filter(~has_event_time).withColumn("copies", F.lit(1))
        )
    )


def expire(
    readings: DataFrame, cutoff: datetime, archive: Table, retained: Table
) -> None:
    """Archive hourly aggregates of the readings before ``cutoff``; copy the rest to ``retained``.

    The cutoff is part of the archive key, so repeating or resuming a run creates no duplicates,
    while a later run on the retained table can still add late-arriving readings to an hour.
    """
    spark = readings.sparkSession
    cutoff_ms = epoch_ms(cutoff)
    event_time_ms = F.col("event_timestamp_ms")
    temperature = out_of_range_to_null("temperature_celsius")
    humidity = out_of_range_to_null("humidity_percent")
    hourly_aggregates = (
        readings.filter(event_time_ms < cutoff_ms)
        .groupBy("city_name", event_hour())
        .agg(
            F.count("*").alias("n_rows"),
            F.count(temperature).alias("n_temp"),
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
            F.sum(temperature).alias("sum_temp"),
            F.count(humidity).alias("n_humidity"),
            F.sum(humidity).alias("sum_humidity"),
            F.max(out_of_range_to_null("wind_speed_mps")).alias("max_wind"),
        )
        .withColumn("cutoff_ms", F.lit(cutoff_ms).cast("long"))
    )
    archive.recover(spark)
    archive.append(archive.missing(hourly_aggregates, [*_HOUR_KEY, "cutoff_ms"]))

    unexpired = readings.filter(event_time_ms.isNull() | (event_time_ms >= cutoff_ms))
    if retained.exists(spark):
        retained.recover(spark)
        unexpired = except_all_by_columns(
            retained.as_stored(unexpired), retained.read(spark), unexpired.columns
        )
    retained.append(unexpired)


def read_archive(spark: SparkSession, archive: Table) -> DataFrame:
    """Return the archived aggregates per city and hour, which exclude out-of-range values."""
    return (
        archive.read(spark)
        .groupBy(*_HOUR_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_temp").alias("n_temp"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            F.try_divide(F.sum("sum_temp"), F.sum("n_temp")).alias("mean_temp"),
            F.try_divide(F.sum("sum_humidity"), F.sum("n_humidity")).alias(
                "mean_humidity"
            ),
            F.max("max_wind").alias("max_wind"),
        )
    )
