"""Maintenance of the curated table and the tables derived from it.

Lossless copies are not partitioned by city, because empty partition values are read back as null.
"""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.jobs.city_history import write_city_history
from vanelake.jobs.corrections import correct_readings, rebuild_period
from vanelake.jobs.daily_summary import DailySummary
from vanelake.jobs.recovery import backfill
from vanelake.jobs.retention import deduplicate, expire, read_archive
from vanelake.plans.lookups.queries import read_evolved_table
from vanelake.plans.workspace import Workspace
from vanelake.schemas import CURATED_COLUMNS, READING_COLUMNS
from vanelake.sinks.tables import TARGET_FILE_BYTES, Table
from vanelake.sources import datasets
from vanelake.streaming.loading import start_load

_FIRST_REFRESH = datetime(2025, 3, 8, 12, tzinfo=timezone.utc)
_RETAIN_FROM = datetime(2025, 3, 8, tzinfo=timezone.utc)
_REBUILD_FROM = datetime(2025, 3, 14, 21, tzinfo=timezone.utc)
_REBUILD_UNTIL = datetime(2025, 3, 15, 3, tzinfo=timezone.utc)

# Settings for transactional table formats. Plain Parquet uses only the compression option.
_TABLE_PROPERTIES = {
    "format-version": "2",
    "write.format.default": "parquet",
    "write.target-file-size-bytes": str(TARGET_FILE_BYTES),
}
_WRITER_OPTIONS = {"fanout-enabled": "true", "compression": "gzip"}


def backfill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the curated table from retained messages and return the inserted rows."""
    curated = Workspace(spark).table("curated")
    curated.append(datasets.readings(spark, data_dir))
    merged_at = backfill(datasets.read_messages(spark, data_dir), curated)
    return curated.read(spark).filter(F.col("processing_timestamp") == F.lit(merged_at))


def correct_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct and flag rows with wrong units or out-of-range values in a curated table copy."""
    curated = Workspace(spark).curated_table()
    curated.append(datasets.readings(spark, data_dir))
    correct_readings(spark, curated)
    is_corrected = F.col("original").isNotNull().alias("corrected")
    return curated.read_whole(spark).select(*CURATED_COLUMNS, is_corrected)


def rebuild_period_from_raw(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _REBUILD_FROM,
    end: datetime = _REBUILD_UNTIL,
) -> DataFrame:
    """Ingest the topic into a raw table, then rebuild a time range of a curated copy from it."""
    workspace = Workspace(spark)
    sink = workspace.raw_sink()
    curated = workspace.curated_table()
    sink.start(
        datasets.topic(data_dir).stream(spark), workspace.run()
    ).awaitTermination()
    curated.append(datasets.readings(spark, data_dir))
    rebuild_period(spark, sink.table, curated, start, end)
    is_rebuilt = F.col("rebuilt").isNotNull().alias("rebuilt")
    return curated.read_whole(spark).select(*READING_COLUMNS, is_rebuilt)


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, first_refresh: datetime = _FIRST_REFRESH
) -> DataFrame:
    """Build the daily summary up to ``first_refresh``, refresh it again and return the changes."""
    summary = DailySummary(Workspace(spark).table("daily_summary"))
    readings = datasets.readings(spark, data_dir)
    summary.refresh(readings, until=first_refresh)
    summary.refresh(readings)
    return summary.read(spark, changes_since=first_refresh)


def deduplicate_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the curated table without the duplicates caused by retries."""
    deduplicated = Workspace(spark).table("deduplicated")
    deduplicate(datasets.readings(spark, data_dir), deduplicated)
    return deduplicated.read(spark).select(*CURATED_COLUMNS, "copies")


def expire_and_downsample(
    spark: SparkSession, data_dir: str, retain_from: datetime = _RETAIN_FROM
) -> DataFrame:
    """Split legacy and current data into retained rows and an hourly archive; return the latter."""
    workspace = Workspace(spark)
    archive = workspace.table("hourly_archive")
    retained = workspace.table("retained")
    expire(read_evolved_table(spark, data_dir), retain_from, archive, retained)
    return read_archive(spark, archive)


def city_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned table of each city's country, coordinates and UTC offset."""
    city_versions = Workspace(spark).table("city_versions")
    write_city_history(datasets.read_messages(spark, data_dir), city_versions)
    return city_versions.read(spark)
