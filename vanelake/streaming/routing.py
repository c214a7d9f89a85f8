"""Routing of invalid records to a dead-letter table without blocking valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vanelake.operators.parsing import classify_messages, split_valid
from vanelake.schemas import PAYLOAD_SCHEMA
from vanelake.sinks.once import append_idempotent
from vanelake.sinks.tables import Table
from vanelake.storage import cached
from vanelake.streaming.batches import MicroBatch, StreamConfig


def start_routing(
    messages: DataFrame,
    accepted_table: Table,
    dead_letter_table: Table,
    config: StreamConfig,
    schema: str = PAYLOAD_SCHEMA,
) -> StreamingQuery:
    """Write each message to exactly one of two tables, preserving its raw bytes.

    Messages that match ``schema`` are accepted; the rest are dead-lettered with a ``reason``.
    The two writes are not atomic, so after a crash each appends only the rows its table is missing.
    """
    classified = classify_messages(messages, schema)
    tables = (accepted_table, dead_letter_table)
    for table, split_df in zip(tables, split_valid(classified)):
        table.prepare(messages.sparkSession, split_df.schema)

    def route_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            for table, df in zip(tables, split_valid(batch.rows)):
                append_idempotent(table, df, batch.replayed)

    return config.start(classified, route_batch)
