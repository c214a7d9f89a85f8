"""Intermediate output of each pipeline step, from logged API call to stored reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.functions.documents import get_nested_field, set_json_timestamp
from vanelake.functions.times import event_time, hour_bucket
from vanelake.jobs.collector import to_messages, get_valid_responses
from vanelake.operators.curation import curate, with_processing_time
from vanelake.operators.parsing import (
    classify_messages,
    decode_messages,
    parse_payloads,
    prune_schema,
)
from vanelake.plans.workspace import Workspace
from vanelake.reports.lookups import filter_by_city, scan_table
from vanelake.schemas import (
    PAYLOAD_SCHEMA,
    POSITION_COLUMNS,
    READING_KEY_COLUMNS,
    INGESTION_TIMESTAMP_COLUMN,
)
from vanelake.sources import datasets
from vanelake.streaming.batches import start_append


def successful_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged calls whose responses are valid for publishing."""
    return get_valid_responses(datasets.calls(spark, data_dir))


def timestamped_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the ingestion timestamp in each valid response and read it back as a consumer would."""
    payloads = successful_calls(spark, data_dir).select(
        "response_id", set_json_timestamp("payload", "answered_ms").alias("payload")
    )
    return payloads.withColumn(
        INGESTION_TIMESTAMP_COLUMN,
        F.get_json_object("payload", f"$.{INGESTION_TIMESTAMP_COLUMN}").cast("long"),
    )


def encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex-encoded key and value that would be published for each successful call."""
    messages = to_messages(successful_calls(spark, data_dir))
    return messages.select(
        F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")
    )


def archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the beginning into an archive table and return the decoded messages."""
    workspace = Workspace(spark)
    archive = workspace.table("message_archive")
    messages = datasets.stream(spark, data_dir, "topic_messages")
    start_append(messages, archive, workspace.run()).awaitTermination()
    archived = decode_messages(archive.read(spark))
    return archived.select(
        *POSITION_COLUMNS, "topic", "msg_timestamp", "city", "json_value"
    )


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and value to strings."""
    messages = datasets.read(spark, data_dir, "topic_messages")
    return decode_messages(messages).select(*POSITION_COLUMNS, "city", "json_value")


def message_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's dead-letter reason, or null if the message is valid."""
    return classify_messages(datasets.read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "reason"
    )


def message_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each message's ingestion hour, even if the rest of its payload is invalid."""
    ingestion_ts = get_nested_field("payload", INGESTION_TIMESTAMP_COLUMN)
    return _load_parsed_messages(spark, data_dir, INGESTION_TIMESTAMP_COLUMN).select(
        *POSITION_COLUMNS,
        ingestion_ts.alias(INGESTION_TIMESTAMP_COLUMN),
        hour_bucket(ingestion_ts).alias("ingestion_hour"),
    )


def first_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's first weather condition, the only one that curation keeps."""
    return _load_parsed_messages(spark, data_dir, "weather").select(
        *POSITION_COLUMNS,
        get_nested_field("payload", "weather[0].main").alias("condition_group"),
        get_nested_field("payload", "weather[0].description").alias(
            "weather_description"
        ),
    )


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a curated reading."""
    return curate(datasets.read_messages(spark, data_dir), keep=POSITION_COLUMNS)


def audited_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the whole topic as a single batch and add the processing timestamp."""
    return with_processing_time(curate(datasets.read_messages(spark, data_dir)))


def stored_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated table by name and select its key and temperature columns."""
    view = datasets.create_readings_view(spark, data_dir)
    return scan_table(spark, view, [*READING_KEY_COLUMNS, "temperature_celsius"])


def city_readings(
    spark: SparkSession, data_dir: str, city: str = "London"
) -> DataFrame:
    """Return all stored readings for one city."""
    return filter_by_city(datasets.readings(spark, data_dir), city)


def reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored epoch milliseconds to timestamps. Values sent in seconds resolve to 1970."""
    reading_keys = datasets.readings(spark, data_dir).select(*READING_KEY_COLUMNS)
    return reading_keys.withColumn("event_time", event_time("event_timestamp_ms"))


def _load_parsed_messages(
    spark: SparkSession, data_dir: str, field_path: str
) -> DataFrame:
    schema = prune_schema(PAYLOAD_SCHEMA, [field_path])
    return parse_payloads(datasets.read_messages(spark, data_dir), schema)
