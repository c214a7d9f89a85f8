"""Poll the weather service for the target locations and publish the responses to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.functions.documents import get_json_string
from vanelake.jobs.collector import (
    fetch_payloads,
    fetch_with_fallback,
    publish_and_record_failures,
    publish_calls,
)
from vanelake.operators.curation import DECLARED_SHAPE, encode_readings
from vanelake.operators.parsing import (
    decode_messages,
    parse_json_objects,
    parse_payloads,
)
from vanelake.plans.workspace import Workspace
from vanelake.reports.lookups import get_latest_per_city, with_event_time
from vanelake.schemas import INGESTION_TIMESTAMP_COLUMN
from vanelake.sources import datasets
from vanelake.sources.service import RecordedWeatherService, WeatherService
from vanelake.sources.topic import Topic
from vanelake.streaming.ingest import start_ingest


def fetch_locations(
    spark: SparkSession, data_dir: str, service: WeatherService | None = None
) -> DataFrame:
    """Run one polling cycle and return each target's payload or error class.

    Responses are replayed from the call log unless an ``HttpService`` is passed.
    """
    service = service or RecordedWeatherService(
        datasets.read(spark, data_dir, "api_responses")
    )
    results = fetch_payloads(datasets.read(spark, data_dir, "poll_targets"), service)
    return results.select("target_id", "city", "payload", "error")


def poll_with_retry_and_fallback(
    spark: SparkSession,
    data_dir: str,
    retries: int = 3,
    service: WeatherService | None = None,
) -> DataFrame:
    """Poll each target with retries, falling back to the last payload published for its city."""
    service = service or RecordedWeatherService(
        datasets.read(spark, data_dir, "api_responses")
    )
    targets = datasets.read(spark, data_dir, "poll_targets")
    return fetch_with_fallback(
        targets, service, datasets.read_messages(spark, data_dir), retries
    )


def poll_and_list_failed_locations(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish the recorded responses and return each skipped location with its failure reason."""
    workspace = Workspace(spark)
    failures = workspace.table("failures")
    targets = datasets.read(spark, data_dir, "poll_targets")
    publish_and_record_failures(
        datasets.calls(spark, data_dir), topic or workspace.topic(), targets, failures
    )
    return failures.read(spark)


def collect_and_publish(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Timestamp and publish each valid response for the targets, then read the messages back."""
    topic = topic or Workspace(spark).topic()
    targets = datasets.read(spark, data_dir, "poll_targets")
    publish_calls(datasets.calls(spark, data_dir), topic, targets)
    return parse_json_objects(decode_messages(topic.read(spark))).select(
        "topic",
        "city",
        F.try_variant_get(
            "document", f"$.{INGESTION_TIMESTAMP_COLUMN}", "bigint"
        ).alias(INGESTION_TIMESTAMP_COLUMN),
        get_json_string("document", "$.name").alias("payload_name"),
        F.array_size(F.json_object_keys("json_value")).alias("member_count"),
        F.col("json_value").alias("payload"),
    )


def poll_to_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest the recorded responses, then return each city's latest five readings."""
    workspace = Workspace(spark)
    topic = workspace.topic()
    curated = workspace.curated_table()
    publish_calls(datasets.calls(spark, data_dir), topic)
    start_ingest(
        topic.stream(spark, whole_backlog=True), curated, workspace.run()
    ).awaitTermination()
    return with_event_time(get_latest_per_city(curated.read_whole(spark)))


def republish_stored_readings(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Republish the stored readings for a new consumer and parse them as that consumer would."""
    topic = topic or Workspace(spark).topic()
    topic.publish(encode_readings(datasets.readings(spark, data_dir)))
    parsed = parse_payloads(topic.read(spark), DECLARED_SHAPE.needed_schema())
    decoded = decode_messages(parsed).select("city", "json_value", "payload")
    readings = decoded.withColumns(DECLARED_SHAPE.members()).drop("payload")
    return readings.withColumnRenamed("json_value", "payload")
