"""Row lookups on the curated and raw tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.functions.times import HOUR_MS, epoch_ms, event_time
from vanelake.operators.ranking import top_per_key
from vanelake.schemas import INGESTION_TIMESTAMP_COLUMN
from vanelake.sinks.folders import decode_partition_values

_DISPLAY_COLUMNS = ("temperature_celsius", "weather_description")


def scan_table(
    spark: SparkSession, table_name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read the given columns of a table or view, refreshing it first to include recent appends."""
    spark.catalog.refreshTable(table_name)
    return decode_partition_values(spark.table(table_name)).select(*columns)


def run_sql(spark: SparkSession, table_name: str, statement: str) -> DataFrame:
    """Run SQL with the ``scan_table`` result registered under the unqualified table name."""
    view = table_name.rpartition(".")[2]
    scan_table(spark, table_name).createTempView(view)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.dropTempView(view)


def filter_by_city(readings: DataFrame, city: str) -> DataFrame:
    """Filter readings by exact city name. Prunes partitions if the table is partitioned by city."""
    return readings.filter(F.col("city_name") == city)


def get_latest_readings(
    spark: SparkSession, table_name: str, city: str, count: int = 5
) -> DataFrame:
    """Return a city's latest readings, newest first. Each task keeps only its top ``count``."""
    latest = (
        filter_by_city(scan_table(spark, table_name), city)
        .orderBy(*_latest_first_order())
        .limit(count)
    )
    return with_event_time(
        latest.select("city_name", *_DISPLAY_COLUMNS, "event_timestamp_ms")
    )


def get_latest_per_city(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest readings for each non-null city, ranked by ``recency`` starting at 1."""
    with_city = readings.filter(F.col("city_name").isNotNull())
    latest = top_per_key(
        with_city, ["city_name"], _latest_first_order(), count, "recency"
    )
    return latest.select(
        "city_name", "recency", *_DISPLAY_COLUMNS, "event_timestamp_ms"
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Replace ``event_timestamp_ms`` with the timestamp column ``event_time``."""
    timestamp_col = "event_timestamp_ms"
    return readings.withColumn("event_time", event_time(timestamp_col)).drop(
        timestamp_col
    )


def filter_as_of(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the batches processed up to ``as_of``, a snapshot because the table is append-only."""
    return readings.filter(F.col("processing_timestamp") <= F.lit(as_of))


def filter_raw_by_city_and_time(
    raw: DataFrame, city: str, start: datetime, end: datetime
) -> DataFrame:
    """Restrict the result of ``filter_raw_by_time`` to one city key."""
    return filter_raw_by_time(raw, start, end).filter(F.col("city") == city)


def filter_raw_by_time(raw: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the raw rows with an ingestion timestamp in ``[start, end)``."""
    first_ms = epoch_ms(start)
    last_ms = epoch_ms(end) - 1
    # The hour predicate is implied by the timestamp predicate, but it enables partition pruning.
    return raw.filter(
        F.col("ingestion_hour").between(first_ms // HOUR_MS, last_ms // HOUR_MS)
        & F.col(INGESTION_TIMESTAMP_COLUMN).between(first_ms, last_ms)
    )


def _latest_first_order() -> list[Column]:
    return [
        F.desc_nulls_last("event_timestamp_ms"),
        *map(F.asc_nulls_last, _DISPLAY_COLUMNS),
    ]
