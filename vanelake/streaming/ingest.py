"""Streaming ingestion from the topic into a table of curated readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vanelake.functions.text import fingerprint
from vanelake.operators.curation import (
    DECLARED_SHAPE,
    SECOND_SHAPE,
    PayloadShape,
    curate,
    curate_valid,
    curate_shapes,
    with_processing_time,
)
from vanelake.operators.offsets import get_committed_offsets
from vanelake.operators.ranking import first_per_key
from vanelake.operators.readings import event_hour
from vanelake.schemas import POSITION_COLUMNS, READING_COLUMNS
from vanelake.sinks.tables import Table
from vanelake.sources.topic import Topic
from vanelake.storage import cached
from vanelake.streaming.batches import MicroBatch, StreamConfig, start_append

# Partitioning that lets ``start_deduplicated_ingest`` read only the hours present in a batch.
EVENT_HOUR_PARTITIONING = {"event_hour": "BIGINT"}


def start_ingest(
    messages: DataFrame,
    table: Table,
    config: StreamConfig,
    shape: PayloadShape = DECLARED_SHAPE,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Append one reading per message to ``table``, including late, duplicate and malformed ones.

    ``keep`` lists additional message columns to store. To add a column, restart the job from the
    same checkpoint with a wider ``shape``; the new column is null for existing rows.
    Each batch writes a file per city, so stream the topic with ``whole_backlog``.
    """
    return start_append(
        with_processing_time(curate(messages, shape, keep)), table, config
    )


def start_mixed_ingest(
    messages: DataFrame,
    table: Table,
    config: StreamConfig,
    default_shape: PayloadShape = DECLARED_SHAPE,
    other_shapes: Sequence[PayloadShape] = (SECOND_SHAPE,),
) -> StreamingQuery:
    """Append payloads from multiple services to one table, using each service's field mapping."""
    return start_append(
        with_processing_time(curate_shapes(messages, default_shape, other_shapes)),
        table,
        config,
    )


def start_ingest_from_commits(
    topic: Topic, commits: DataFrame, consumer: str, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Recover from a lost checkpoint by resuming after the offsets ``consumer`` last committed.

    Partitions with no committed offset are read from the beginning. The per-partition offsets are
    passed to the source at job startup, and ``config`` specifies the new checkpoint.
    """
    offsets = get_committed_offsets(commits.filter(F.col("consumer") == consumer)).drop(
        "consumer"
    )
    messages = topic.stream(
        commits.sparkSession, after=dict(offsets.collect()), whole_backlog=True
    )
    return start_ingest(messages, table, config, keep=POSITION_COLUMNS)


def start_deduplicated_ingest(
    messages: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Append valid messages that have an event timestamp, deduplicating producer retries.

    Messages are deduplicated against the target table, so there is no growing streaming state and
    no limit on how late a duplicate may arrive. Duplicates share an event timestamp, so only the
    hours present in the batch are looked up.
    """
    dedup_key = ["fingerprint", "event_hour"]
    readings = with_processing_time(
        curate_valid(messages, [*POSITION_COLUMNS, "msg_key", "msg_value"])
        .filter(F.col("event_timestamp_ms").isNotNull())
        .select(
            *READING_COLUMNS,
            *POSITION_COLUMNS,
            fingerprint("msg_key", "msg_value").alias("fingerprint"),
            event_hour(),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        if batch.replayed:
            table.recover(batch.rows.sparkSession)
        deduplicated = first_per_key(
            batch.rows, dedup_key, [F.asc(name) for name in POSITION_COLUMNS]
        )
        with cached(deduplicated):
            table.append(table.missing(deduplicated, dedup_key))

    table.prepare(messages.sparkSession, readings.schema)
    return config.start(readings, write_batch)
