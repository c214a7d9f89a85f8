"""Ingest the topic into the curated table, the raw table and their auxiliary tables."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.functions.documents import (
    get_json_boolean,
    parse_variant_object,
    get_json_number,
    get_json_string,
)
from vanelake.jobs import recovery
from vanelake.jobs.auto_load import column_report, load_payloads
from vanelake.jobs.validation import validate_and_write
from vanelake.operators.parsing import (
    classify_messages,
    split_valid,
    with_column_evaluated_once,
)
from vanelake.operators.raw import extract_raw_number
from vanelake.plans.workspace import Workspace
from vanelake.schemas import (
    CURATED_COLUMNS,
    POSITION_COLUMNS,
    READING_COLUMNS,
    INGESTION_TIMESTAMP_COLUMN,
)
from vanelake.sources import datasets
from vanelake.streaming.ingest import (
    EVENT_HOUR_PARTITIONING,
    start_deduplicated_ingest,
    start_ingest,
    start_ingest_from_commits,
    start_mixed_ingest,
)

_SECOND_LOAD_FROM = datetime(2025, 3, 15, tzinfo=timezone.utc)


def ingest_curated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a curated table partitioned by city, one row per message."""
    workspace = Workspace(spark)
    curated = workspace.curated_table()
    messages = datasets.topic(data_dir).stream(spark, whole_backlog=True)
    start_ingest(messages, curated, workspace.run()).awaitTermination()
    return curated.read_whole(spark).select(*CURATED_COLUMNS)


def ingest_both_payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both services' payloads into one curated table, recording the format in ``shape``."""
    workspace = Workspace(spark)
    curated = workspace.curated_table()
    messages = datasets.topic(data_dir).stream(spark, whole_backlog=True)
    start_mixed_ingest(messages, curated, workspace.run()).awaitTermination()
    return curated.read_whole(spark).select(
        *POSITION_COLUMNS, "shape", *READING_COLUMNS
    )


def resume_from_committed_offsets(
    spark: SparkSession, data_dir: str, consumer: str = "curated_stream"
) -> DataFrame:
    """Resume ingestion from the offsets the stream committed before its checkpoint was lost."""
    workspace = Workspace(spark)
    curated = workspace.curated_table()
    topic = datasets.topic(data_dir)
    commits = datasets.read(spark, data_dir, "offset_commits")
    start_ingest_from_commits(
        topic, commits, consumer, curated, workspace.run()
    ).awaitTermination()
    return curated.read_whole(spark).select(*POSITION_COLUMNS, *READING_COLUMNS)


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table, deduplicating retried messages."""
    workspace = Workspace(spark)
    table = workspace.table("unique", EVENT_HOUR_PARTITIONING)
    messages = datasets.topic(data_dir).stream(spark)
    start_deduplicated_ingest(messages, table, workspace.run()).awaitTermination()
    return table.read(spark).select(*READING_COLUMNS, *POSITION_COLUMNS)


def land_raw_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream full payloads into the raw table and return some declared and undeclared fields."""
    workspace = Workspace(spark)
    sink = workspace.raw_sink()
    sink.start(
        datasets.topic(data_dir).stream(spark), workspace.run()
    ).awaitTermination()
    raw_df = sink.table.read_whole(spark)
    return raw_df.select(
        *POSITION_COLUMNS,
        "city",
        "ingestion_hour",
        INGESTION_TIMESTAMP_COLUMN,
        F.col("name").alias("payload_name"),
        "main.temp",
        "dt",
        extract_raw_number(raw_df, "wind.gust").alias("wind_gust"),
    )


def land_raw_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every JSON object from any service and return fields from both payload formats."""
    workspace = Workspace(spark)
    sink = replace(workspace.raw_sink(), schema=None)
    sink.start(
        datasets.topic(data_dir).stream(spark), workspace.run()
    ).awaitTermination()
    field_values = F.map_values(F.from_json("json_value", "map<string, string>"))
    return with_column_evaluated_once(
        sink.table.read_whole(spark), "doc", parse_variant_object("json_value")
    ).select(
        *POSITION_COLUMNS,
        "city",
        "ingestion_hour",
        F.array_size(F.array_compact(field_values)).alias("n_members"),
        get_json_string("doc", "$.place.name").alias("place_name"),
        get_json_string("doc", "$.now.sky.text").alias("sky_text"),
        get_json_number("doc", "$.now.temp_c").alias("now_temp_c"),
        get_json_boolean("doc", "$.now.is_day").alias("is_day"),
        get_json_number("doc", "$.main.temp").alias("main_temp"),
        get_json_string("doc", "$.main.temp").alias("main_temp_text"),
    )


def auto_create_and_append(
    spark: SparkSession, data_dir: str, second_load_from: datetime = _SECOND_LOAD_FROM
) -> DataFrame:
    """Create a table from one day's payloads, append the next day's, and report on its columns."""
    table = Workspace(spark).table("payloads")
    topic = datasets.topic(data_dir)
    is_second_load = F.col("msg_timestamp") >= F.lit(second_load_from)
    load_payloads(topic.read(spark, ~is_second_load), table, load_number=1)
    load_payloads(topic.read(spark, is_second_load), table, load_number=2)
    return column_report(spark, table)


def validate_before_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid readings, quarantine the rest, and return each message's validation result."""
    workspace = Workspace(spark)
    curated = workspace.curated_table()
    quarantine = workspace.table("quarantine")
    validate_and_write(datasets.read_messages(spark, data_dir), curated, quarantine)
    accepted_status = {"accepted": F.lit(True), "violations": F.lit("")}
    accepted = curated.read_whole(spark).withColumns(accepted_status)
    rejected = quarantine.read(spark).withColumn("accepted", F.lit(False))
    result_columns = [*POSITION_COLUMNS, "accepted", "violations"]
    return accepted.select(*result_columns).unionByName(
        rejected.select(*result_columns)
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages rejected for type mismatches, casting quoted numbers to numeric types."""
    workspace = Workspace(spark)
    curated = workspace.curated_table()
    still_rejected = workspace.table("still_rejected")
    _, dead_letters = split_valid(
        classify_messages(datasets.read_messages(spark, data_dir))
    )
    recovery.replay_dead_letters(dead_letters, curated, still_rejected)
    recovered = curated.read_whole(spark).select(
        *POSITION_COLUMNS, F.lit("recovered").alias("status"), *READING_COLUMNS
    )
    rejected = still_rejected.read(spark).select(
        *POSITION_COLUMNS, F.lit("rejected").alias("status")
    )
    return recovered.unionByName(rejected, allowMissingColumns=True)
