"""Readers for a data directory with one ``NAME.parquet`` file or directory per dataset."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from vanelake.schemas import CURATED_SCHEMA, MESSAGE_SCHEMA
from vanelake.sources.files import spread, stream_parquet
from vanelake.sources.topic import FolderTopic

SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "weather_readings": CURATED_SCHEMA,
    "poll_targets": "target_id BIGINT, collector_id BIGINT, city STRING, api_key STRING",
    # The error message column is deliberately omitted: it contains the URL, including the API key.
    "api_responses": """
        response_id BIGINT, target_id BIGINT, city STRING, requested_at TIMESTAMP,
        elapsed_ms INT, http_status INT, body STRING
    """,
    "producer_sends": """
        send_id BIGINT, collector_id BIGINT, topic STRING, msg_key BINARY, msg_value BINARY,
        sent_at TIMESTAMP
    """,
    "offset_commits": """
        commit_id BIGINT, consumer STRING, msg_partition BIGINT, last_offset BIGINT,
        committed_at TIMESTAMP
    """,
    "city_directory": """
        city_name STRING, country STRING, latitude DOUBLE, longitude DOUBLE, utc_offset_seconds INT
    """,
}


def path(data_dir: str, name: str) -> str:
    """Return the path of a dataset."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(path(data_dir, name))


def stream(
    spark: SparkSession, data_dir: str, name: str, whole_backlog: bool = False
) -> DataFrame:
    """Read a dataset as a file stream."""
    return stream_parquet(
        spark, path(data_dir, name), SCHEMAS[name], whole_backlog=whole_backlog
    )


def topic(data_dir: str) -> FolderTopic:
    """Return the topic backed by the ``topic_messages`` dataset."""
    return FolderTopic(path(data_dir, "topic_messages"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained topic messages, repartitioning if needed for parallel parsing."""
    return topic(data_dir).read(spark)


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API call log, repartitioning if needed to parse responses in parallel."""
    calls_df = read(spark, data_dir, "api_responses")
    return spread(calls_df, calls_df, ["response_id"])


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated weather readings."""
    return read(spark, data_dir, "weather_readings")


def create_readings_view(spark: SparkSession, data_dir: str) -> str:
    """Create a temp view of the readings and return its name, for queries that take a table."""
    view_name = f"readings_{uuid.uuid4().hex}"
    readings(spark, data_dir).createTempView(view_name)
    return view_name


def directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather service's city lookup table."""
    return read(spark, data_dir, "city_directory")
