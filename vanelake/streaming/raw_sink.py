"""Raw sink for full payloads, partitioned by city and ingestion hour, with dead-letter routing."""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vanelake.functions.text import empty_to_null
from vanelake.operators.parsing import decode_messages, split_valid
from vanelake.operators.raw import RawLayout
from vanelake.schemas import PAYLOAD_SCHEMA, POSITION_COLUMNS, struct_of
from vanelake.session import get_parallelism
from vanelake.sinks.once import append_idempotent
from vanelake.sinks.tables import (
    TARGET_FILE_BYTES,
    TASK_BYTES,
    FileSizeTarget,
    WriteDistribution,
    Table,
)
from vanelake.sources.topic import Topic
from vanelake.storage import cached
from vanelake.streaming.batches import StreamConfig

_log = logging.getLogger(__name__)

# JSON text is about four times the size of the same data in Parquet.
_TEXT_COMPRESSION_RATIO = 4

# A city is a hot key if its row count exceeds this fraction of the average rows per task.
_BUSY_SHARE = 1 / 8

# Payloads are unique, so dictionary encoding doesn't help, and min/max statistics bloat footers.
_WRITER_OPTIONS = {
    "parquet.column.statistics.enabled#json_value": "false",
    "parquet.enable.dictionary#json_value": "false",
}


@dataclass(frozen=True)
class RawSink:
    """Writes messages that match ``schema``, without failing on invalid ones.

    With no schema, any JSON object is accepted. ``table`` stores each payload both verbatim in
    ``json_value`` and as one queryable column per top-level field. Any batch can add columns, so
    the table schema doesn't depend on batch boundaries. Rejected messages go to ``dead_letters``
    as raw bytes and to ``error_log`` in readable form. If ``dead_letter_topic`` is set, they are
    also published there at least once, so a crash may produce duplicates.
    """

    table: Table
    dead_letters: Table
    error_log: Table
    file_bytes: int = TARGET_FILE_BYTES
    schema: str | None = PAYLOAD_SCHEMA
    dead_letter_topic: Topic | None = None

    def __post_init__(self) -> None:
        if self.file_bytes < 1:
            raise ValueError("the target file size must be positive")

    def start(self, messages: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a query that writes a stream of messages to the sink."""
        return config.start(
            messages, lambda batch: self._land(batch.rows, batch.replayed)
        )

    def land(self, messages: DataFrame) -> None:
        """Write a batch of messages, skipping any that are already stored."""
        self._land(messages, replayed=True)

    def _land(self, messages: DataFrame, replayed: bool) -> None:
        spark = messages.sparkSession
        table = replace(self.table, options={**_WRITER_OPTIONS, **self.table.options})
        layout = RawLayout(
            declared=struct_of(self.schema) if self.schema else StructType(),
            stored=table.read(spark).columns if table.exists(spark) else [],
        )
        with cached(layout.parse(messages)) as parsed:
            stats = parsed.groupBy("reason").agg(
                F.count("*"), F.avg(F.length("msg_value"))
            )
            stats_by_reason = {
                reason: (count, avg_bytes)
                for reason, count, avg_bytes in stats.collect()
            }
            n_accepted, avg_payload_bytes = stats_by_reason.pop(None, (0, 1))
            accepted, rejected = split_valid(parsed)
            rejected = rejected.select(*messages.columns, "reason")

            file_size = FileSizeTarget(
                self.file_bytes, row_bytes=avg_payload_bytes / _TEXT_COMPRESSION_RATIO
            )
            distribution = _spread(table, accepted, n_accepted, file_size)
            append_idempotent(
                table, layout.rows(accepted), replayed, file_size, distribution
            )
            append_idempotent(self.dead_letters, rejected, replayed)
            append_idempotent(self.error_log, _build_rejection_logs(rejected), replayed)
            if stats_by_reason and self.dead_letter_topic:
                self.dead_letter_topic.publish(rejected)
        for reason, (count, _) in stats_by_reason.items():
            _log.warning(
                "rejected %d messages as %s; see %s", count, reason, self.error_log.name
            )


def _spread(
    table: Table, accepted: DataFrame, n_rows: int, file_size: FileSizeTarget
) -> WriteDistribution:
    """Return a write distribution sized to the batch, splitting hot cities by hour to limit skew.

    A low-volume city stays in one task, so its directory is created and committed once. There can
    be only a few hot cities per task, which bounds the list collected to the driver.
    """
    n_tasks = math.ceil(n_rows * file_size.row_bytes / TASK_BYTES)
    n_tasks = max(n_tasks, get_parallelism(accepted.sparkSession))
    partition_hash = F.xxhash64(F.struct(*table.partition_by))
    if "city" not in table.partition_by:
        return WriteDistribution(n_tasks, partition_hash)
    city_hash = F.xxhash64(empty_to_null("city"))
    counts = decode_messages(accepted).groupBy(city_hash).count()
    hot_key_counts = counts.filter(
        F.col("count") > _BUSY_SHARE * n_rows / n_tasks
    ).collect()
    is_hot_key = city_hash.isin([key for key, _ in hot_key_counts])
    return WriteDistribution(
        n_tasks, F.when(is_hot_key, partition_hash).otherwise(city_hash)
    )


def _build_rejection_logs(rejected: DataFrame) -> DataFrame:
    return rejected.select(
        F.current_timestamp().alias("logged_at"),
        "topic",
        *POSITION_COLUMNS,
        "reason",
        F.make_valid_utf8(F.col("msg_key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("msg_value").cast("string")).alias("value"),
    )
