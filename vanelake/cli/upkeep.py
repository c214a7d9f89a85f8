"""Maintenance commands that repair, rewrite or summarise the curated table. None deletes stored files."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.cli.options import (
    CURATED_OPTIONS,
    DEAD_LETTERS_OPTION,
    FILE_BYTES_OPTION,
    OUTPUT_OPTIONS,
    SHAPE_OPTION,
    TOPIC_OPTION,
    Job,
    command,
    curated_table_from_args,
    instant,
    option,
    table_from_args,
    table_option,
)
from vanelake.jobs import compaction, corrections, recovery, retention
from vanelake.jobs.daily_summary import DailySummary
from vanelake.sinks.tables import CITY_PARTITIONING, CITY_HOUR_PARTITIONING
from vanelake.sources.topic import topic_at

_INTO_OPTION = table_option("--into", "the new curated table")


@command(TOPIC_OPTION, *CURATED_OPTIONS, *OUTPUT_OPTIONS)
def backfill(args: Namespace) -> Job:
    """Insert readings from the topic that are missing from the curated table."""
    topic = topic_at(args.topic)
    table = curated_table_from_args(args)

    def job(spark: SparkSession) -> DataFrame:
        merged_at = recovery.backfill(topic.read(spark), table)
        return table.read(spark).filter(
            F.col("processing_timestamp") == F.lit(merged_at)
        )

    return job


@command(DEAD_LETTERS_OPTION, *CURATED_OPTIONS)
def replay(args: Namespace) -> Job:
    """Replay dead letters rejected only for quoted numbers into the curated table."""
    table = curated_table_from_args(args)
    dead_letters = table_from_args(args, "dead_letters")
    return lambda spark: recovery.replay_dead_letters(
        dead_letters.read(spark), table, dead_letters.sibling("final")
    )


@command(*CURATED_OPTIONS)
def correct(args: Namespace) -> Job:
    """Convert kelvin and epoch-second values and null out-of-range ones, keeping the originals."""
    table = curated_table_from_args(args)
    return lambda spark: corrections.correct_readings(spark, table)


@command(
    *CURATED_OPTIONS,
    table_option("--raw-table", "the table of whole payloads"),
    option("--start", type=instant, required=True, help="the period's first instant"),
    option("--end", type=instant, required=True, help="the first instant after it"),
    SHAPE_OPTION,
)
def rebuild(args: Namespace) -> Job:
    """Replace a time range of the curated table with readings reprocessed from the raw table."""
    tables = table_from_args(
        args, "raw_table", CITY_HOUR_PARTITIONING
    ), curated_table_from_args(args)
    period = args.start, args.end
    return lambda spark: corrections.rebuild_period(spark, *tables, *period, args.shape)


@command(
    *CURATED_OPTIONS,
    FILE_BYTES_OPTION,
    option("--raw", action="store_true", help="it is a raw table"),
)
def merge(args: Namespace) -> Job:
    """Compact small files within the curated or raw table, in the partitions that need it."""
    table = (
        table_from_args(args, "table", CITY_HOUR_PARTITIONING)
        if args.raw
        else curated_table_from_args(args)
    )
    return lambda spark: compaction.merge_files(spark, table, args.file_bytes)


@command(
    *CURATED_OPTIONS,
    _INTO_OPTION,
    FILE_BYTES_OPTION,
    option("--raw", action="store_true", help="both are raw tables"),
)
def compact(args: Namespace) -> Job:
    """Copy the curated or raw table into a new one with files near a target size."""
    table = (
        table_from_args(args, "table", CITY_HOUR_PARTITIONING)
        if args.raw
        else curated_table_from_args(args)
    )
    target = table_from_args(
        args, "into", CITY_HOUR_PARTITIONING if args.raw else CITY_PARTITIONING
    )
    return lambda spark: compaction.compact(table.read(spark), target, args.file_bytes)


@command(*CURATED_OPTIONS, _INTO_OPTION)
def deduplicate(args: Namespace) -> Job:
    """Copy the curated table into a new one, dropping duplicates caused by retries."""
    table = curated_table_from_args(args)
    target = table_from_args(args, "into", CITY_PARTITIONING)
    return lambda spark: retention.deduplicate(table.read(spark), target)


@command(
    *CURATED_OPTIONS,
    option("--before", type=instant, required=True, help="older readings expire"),
    table_option("--archive", "the hourly summaries of expired readings"),
    _INTO_OPTION,
)
def expire(args: Namespace) -> Job:
    """Archive old readings as hourly summaries and copy the rest into a new table."""
    table = curated_table_from_args(args)
    archive = table_from_args(args, "archive")
    retained = table_from_args(args, "into", CITY_PARTITIONING)
    return lambda spark: retention.expire(
        table.read(spark), args.before, archive, retained
    )


@command(*CURATED_OPTIONS, table_option("--summary", "the daily summary"))
def refresh(args: Namespace) -> Job:
    """Merge newly stored readings into the daily summary."""
    table = curated_table_from_args(args)
    summary = DailySummary(table_from_args(args, "summary"))
    return lambda spark: summary.refresh(table.read(spark))


COMMANDS = (
    backfill,
    replay,
    correct,
    rebuild,
    merge,
    compact,
    deduplicate,
    expire,
    refresh,
)
