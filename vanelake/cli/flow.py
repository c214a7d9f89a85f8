"""Commands that publish observations from the weather service to a topic and ingest them into tables."""

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.cli.options import (
    CURATED_OPTIONS,
    DEAD_LETTERS_OPTION,
    FILE_BYTES_OPTION,
    STORAGE_OPTIONS,
    OUTPUT_OPTIONS,
    SHAPE_OPTION,
    STREAM_OPTIONS,
    TOPIC_OPTION,
    Job,
    command,
    curated_table_from_args,
    mutually_exclusive,
    option,
    positive,
    stream_run_from_args,
    table_from_args,
    table_option,
)
from vanelake.jobs import collector
from vanelake.jobs.auto_load import load_payloads
from vanelake.jobs.validation import validate_and_write
from vanelake.operators.curation import encode_readings
from vanelake.schemas import POSITION_COLUMNS
from vanelake.sinks.tables import CITY_HOUR_PARTITIONING
from vanelake.sources.service import HttpService
from vanelake.sources.topic import topic_at
from vanelake.streaming.ingest import (
    EVENT_HOUR_PARTITIONING,
    start_deduplicated_ingest,
    start_ingest,
    start_ingest_from_commits,
    start_mixed_ingest,
)
from vanelake.streaming.raw_sink import RawSink
from vanelake.streaming.routing import start_routing

# The API key for --cities comes from the environment so it does not appear in process listings.
API_KEY_ENV_VAR = "VANELAKE_API_KEY"


@command(
    option(
        "--service-url",
        required=True,
        help="the address that answers with current weather",
    ),
    mutually_exclusive(
        option(
            "--targets",
            help="the location list: Parquet with target_id, city and api_key",
        ),
        option("--cities", nargs="+", help=f"names to ask for with ${API_KEY_ENV_VAR}"),
        required=True,
    ),
    option("--max-in-flight", type=positive, default=HttpService.max_in_flight),
    option(
        "--list-failed",
        action="store_true",
        help="name the skipped locations, with the cause",
    ),
    TOPIC_OPTION,
    *OUTPUT_OPTIONS,
)
def poll(args: Namespace) -> Job:
    """Call the service once for each location and publish the responses."""
    service = HttpService(args.service_url, args.max_in_flight)
    topic = topic_at(args.topic)
    api_key = os.environ.get(API_KEY_ENV_VAR)
    if args.cities and not api_key:
        raise ValueError(f"--cities needs the environment variable {API_KEY_ENV_VAR}")

    def job(spark: SparkSession) -> DataFrame:
        if args.cities:
            rows = [
                (target_id, city, api_key) for target_id, city in enumerate(args.cities)
            ]
            targets = spark.createDataFrame(
                rows, "target_id BIGINT, city STRING, api_key STRING"
            )
        else:
            targets = spark.read.parquet(args.targets)
        outcomes = collector.poll(targets, service, topic)
        if args.list_failed:
            return outcomes.select("target_id", "city", "cause").dropna(subset="cause")
        return outcomes.groupBy(
            F.coalesce("cause", F.lit("published")).alias("outcome")
        ).count()

    return job


@command(
    option("--calls", required=True, help="the log of calls, as Parquet"),
    option("--targets", required=True, help="the location list, as Parquet"),
    TOPIC_OPTION,
)
def publish(args: Namespace) -> Job:
    """Publish the valid responses from an API call log."""
    topic = topic_at(args.topic)
    return lambda spark: collector.publish_calls(
        spark.read.parquet(args.calls), topic, spark.read.parquet(args.targets)
    )


@command(*CURATED_OPTIONS, TOPIC_OPTION)
def republish(args: Namespace) -> Job:
    """Republish stored readings for a consumer that needs historical data."""
    table = curated_table_from_args(args)
    topic = topic_at(args.topic)
    return lambda spark: topic.publish(encode_readings(table.read(spark)))


@command(
    TOPIC_OPTION,
    *CURATED_OPTIONS,
    *STREAM_OPTIONS,
    option("--positions", action="store_true", help="store partition and offset too"),
    SHAPE_OPTION,
    option(
        "--both-shapes",
        action="store_true",
        help="map the second service's payloads too",
    ),
    option(
        "--add-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PAYLOAD_PATH"),
    ),
)
def ingest(args: Namespace) -> Job:
    """Stream the topic into the curated table."""
    topic = topic_at(args.topic)
    table = curated_table_from_args(args)
    stream_config = stream_run_from_args(args)
    shape = args.shape.with_fields(**dict(args.add_column))

    def job(spark: SparkSession) -> None:
        messages = topic.stream(spark, whole_backlog=True)
        if args.both_shapes:
            query = start_mixed_ingest(messages, table, stream_config, shape)
        else:
            query = start_ingest(
                messages,
                table,
                stream_config,
                shape,
                POSITION_COLUMNS if args.positions else (),
            )
        query.awaitTermination()

    return job


@command(
    TOPIC_OPTION,
    *CURATED_OPTIONS,
    *STREAM_OPTIONS,
    option("--commits", required=True, help="the reported offsets, as Parquet"),
    option("--consumer", required=True, help="whose reports to carry on from"),
)
def resume(args: Namespace) -> Job:
    """Resume ingestion after the last committed offsets when a checkpoint is lost."""
    topic = topic_at(args.topic)
    table = curated_table_from_args(args)
    stream_config = stream_run_from_args(args)

    def job(spark: SparkSession) -> None:
        commits = spark.read.parquet(args.commits)
        start_ingest_from_commits(
            topic, commits, args.consumer, table, stream_config
        ).awaitTermination()

    return job


@command(
    TOPIC_OPTION,
    table_option("--table", "the readings without retries"),
    STORAGE_OPTIONS,
    *STREAM_OPTIONS,
)
def unique(args: Namespace) -> Job:
    """Stream the topic into a table, deduplicating retried messages."""
    topic = topic_at(args.topic)
    table = table_from_args(args, "table", EVENT_HOUR_PARTITIONING)
    stream_config = stream_run_from_args(args)

    def job(spark: SparkSession) -> None:
        start_deduplicated_ingest(
            topic.stream(spark), table, stream_config
        ).awaitTermination()

    return job


@command(
    TOPIC_OPTION,
    table_option("--table", "the raw table"),
    DEAD_LETTERS_OPTION,
    STORAGE_OPTIONS,
    *STREAM_OPTIONS,
    FILE_BYTES_OPTION,
    mutually_exclusive(
        SHAPE_OPTION,
        option("--any-object", action="store_true", help="check no schema at all"),
    ),
    option(
        "--dead-letter-topic",
        type=topic_at,
        help="publish rejected messages here as well",
    ),
)
def land(args: Namespace) -> Job:
    """Stream full payloads into the raw table and invalid records into the dead-letter table."""
    topic = topic_at(args.topic)
    stream_config = stream_run_from_args(args)
    raw_table = table_from_args(args, "table", CITY_HOUR_PARTITIONING)
    dead_letters = table_from_args(args, "dead_letters")
    log_table = dead_letters.sibling("log")
    schema = None if args.any_object else args.shape.schema
    sink = RawSink(
        raw_table,
        dead_letters,
        log_table,
        args.file_bytes,
        schema,
        args.dead_letter_topic,
    )
    return lambda spark: sink.start(
        topic.stream(spark), stream_config
    ).awaitTermination()


@command(
    TOPIC_OPTION,
    table_option("--table", "the accepted messages"),
    DEAD_LETTERS_OPTION,
    STORAGE_OPTIONS,
    *STREAM_OPTIONS,
    SHAPE_OPTION,
)
def route(args: Namespace) -> Job:
    """Stream each message to the accepted or dead-letter table, preserving its original bytes."""
    topic = topic_at(args.topic)
    stream_config = stream_run_from_args(args)
    tables = table_from_args(args, "table"), table_from_args(args, "dead_letters")

    def job(spark: SparkSession) -> None:
        start_routing(
            topic.stream(spark), *tables, stream_config, args.shape.schema
        ).awaitTermination()

    return job


@command(
    TOPIC_OPTION,
    *CURATED_OPTIONS,
    table_option("--quarantine", "the messages that break a rule"),
)
def validate(args: Namespace) -> Job:
    """Store the topic's valid readings and quarantine the rest."""
    topic = topic_at(args.topic)
    table = curated_table_from_args(args)
    quarantine = table_from_args(args, "quarantine")
    return lambda spark: validate_and_write(topic.read(spark), table, quarantine)


@command(
    TOPIC_OPTION,
    table_option("--table", "the table of payloads"),
    STORAGE_OPTIONS,
    option(
        "--number",
        type=positive,
        default=1,
        help="noted on the columns that this load adds",
    ),
)
def load(args: Namespace) -> Job:
    """Append the topic's payloads to a table with an inferred schema."""
    topic = topic_at(args.topic)
    table = table_from_args(args, "table")
    return lambda spark: load_payloads(topic.read(spark), table, args.number)


COMMANDS = (
    poll,
    publish,
    republish,
    ingest,
    resume,
    unique,
    land,
    route,
    validate,
    load,
)
