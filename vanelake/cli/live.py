"""Commands that maintain live tables of streaming query results."""

from argparse import Namespace

from pyspark.sql import SparkSession

from vanelake.cli.options import (
    STORAGE_OPTIONS,
    OUTPUT_OPTIONS,
    STREAM_OPTIONS,
    TOPIC_OPTION,
    Job,
    command,
    option,
    stream_run_from_args,
    table_from_args,
    table_option,
)
from vanelake.operators.curation import curate
from vanelake.sinks.keyed import KeyedTable
from vanelake.sources.datasets import SCHEMAS
from vanelake.sources.files import stream_parquet
from vanelake.sources.topic import topic_at
from vanelake.streaming import confirmations, frost, rain, summaries

_KEY_COLUMNS = {
    "hourly": summaries.HOURLY_KEY,
    "current": summaries.CURRENT_KEY,
    "rejections": summaries.REJECTION_KEY,
    "wind": summaries.WIND_KEY,
    "rain": rain.EPISODE_KEY,
    "frost": frost.ALERT_KEY,
    "unconfirmed": confirmations.SEND_KEY,
}
_SUMMARIES = {
    "hourly": summaries.hourly_temperatures,
    "current": summaries.current_conditions,
    "rejections": summaries.rejection_rate,
}
_SIDE_TABLES = {
    "rain": rain.side_tables,
    "frost": frost.side_tables,
    "unconfirmed": confirmations.side_tables,
}
_LIVE_TABLE_OPTIONS = (
    option("subject", choices=_KEY_COLUMNS, help="what the table is about"),
    table_option("--table", "the live table"),
    STORAGE_OPTIONS,
)


@command(
    *_LIVE_TABLE_OPTIONS,
    TOPIC_OPTION,
    *STREAM_OPTIONS,
    option("--directory", help="for wind: the city directory, as Parquet"),
    option(
        "--sends",
        help="for unconfirmed: the folder in which collectors log their sends",
    ),
)
def watch(args: Namespace) -> Job:
    """Keep a live table of metrics, episodes or alerts up to date from the topic."""
    topic = topic_at(args.topic)
    table = _live_table_from_args(args)
    stream_config = stream_run_from_args(args)
    for subject, required_option in (("wind", "directory"), ("unconfirmed", "sends")):
        if args.subject == subject and not getattr(args, required_option):
            raise ValueError(f"watching {subject} needs --{required_option}")

    def job(spark: SparkSession) -> None:
        messages = topic.stream(spark)
        match args.subject:
            case "rain":
                query = rain.start_rain_episodes(curate(messages), table, stream_config)
            case "frost":
                query = frost.FrostAlertTracker(table).start(
                    curate(messages), stream_config
                )
            case "unconfirmed":
                sends = stream_parquet(spark, args.sends, SCHEMAS["producer_sends"])
                query = confirmations.UnconfirmedSendTracker(table).start(
                    sends, messages, stream_config
                )
            case "wind":
                wind_summary = summaries.aggregate_sliding_wind(
                    messages, spark.read.parquet(args.directory)
                )
                query = summaries.start_summary(wind_summary, table, stream_config)
            case _:
                query = summaries.start_summary(
                    _SUMMARIES[args.subject](messages), table, stream_config
                )
        query.awaitTermination()

    return job


@command(*_LIVE_TABLE_OPTIONS, *OUTPUT_OPTIONS)
def state(args: Namespace) -> Job:
    """Show the current rows of a live table."""
    return _live_table_from_args(args).read


@command(*_LIVE_TABLE_OPTIONS, table_option("--into", "the new live table"))
def squash(args: Namespace) -> Job:
    """Copy a stopped live table without its superseded rows. Streaming can resume on the copy."""
    table = _live_table_from_args(args)
    target = table_from_args(args, "into")
    get_side_tables = _SIDE_TABLES.get(args.subject, lambda _: ())

    def job(spark: SparkSession) -> None:
        compacted = table.compact_into(spark, target)
        for side_source, side_target in zip(
            get_side_tables(table), get_side_tables(compacted)
        ):
            if isinstance(side_source, KeyedTable):
                side_source.compact_into(spark, side_target.changes)
            elif side_source.exists(spark):
                side_target.append(side_source.read(spark))

    return job


def _live_table_from_args(args: Namespace) -> KeyedTable:
    return KeyedTable(table_from_args(args, "table"), _KEY_COLUMNS[args.subject])


COMMANDS = (watch, state, squash)
