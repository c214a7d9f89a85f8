"""The message topic between collectors and consumers, backed by Kafka or a Parquet directory.

Both implementations read rows with ``MESSAGE_SCHEMA`` and publish ``msg_key`` and
``msg_value``, so jobs are independent of the backend.
"""

import json
import math
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.operators.joins import broadcast_if_small
from vanelake.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS, struct_of
from vanelake.session import get_parallelism
from vanelake.sources.files import spread, stream_parquet

DEFAULT_TOPIC = "observations"

# Producer settings: wait for all replicas, retry three times, compress and batch briefly.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "16384",
}

_BATCH_MESSAGES_PER_CORE = 1_000_000

# The Kafka connector's sentinel for the earliest offset in a partition.
_EARLIEST_OFFSET = -2

# Beyond this many ranges, predicate pushdown costs a file scan more than it saves.
_MAX_PUSHDOWN_RANGES = 128

_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


class Topic(Protocol):
    """A log of keyed messages."""

    def read(self, spark: SparkSession, predicate: Column | None = None) -> DataFrame:
        """Read all retained messages, optionally filtered by ``predicate``."""

    def stream(
        self,
        spark: SparkSession,
        after: Mapping[int, int] | None = None,
        whole_backlog: bool = False,
    ) -> DataFrame:
        """Stream messages from the earliest offset, or from the checkpoint if there is one.

        ``after`` maps some or all partitions to the last offset to skip. Where possible, the source
        skips those messages without reading them.

        ``whole_backlog`` processes all available messages in one batch, unless the topic has a
        batch size. It suits jobs that cache nothing and write one file per city in every batch.
        """

    def publish(self, messages_df: DataFrame) -> None:
        """Publish one message per row from its ``msg_key`` and ``msg_value``."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for archived topics and for running without a broker."""

    path: str
    name: str = DEFAULT_TOPIC
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if not self.path or not self.name:
            raise ValueError("a folder topic needs a path and a name")

    def read(self, spark: SparkSession, predicate: Column | None = None) -> DataFrame:
        scan_df = self._scan(spark)
        if predicate is None:
            return spread(scan_df, scan_df, POSITION_COLUMNS)
        # Files are in arrival order, so matching rows may be concentrated in a few input splits.
        return spread(
            scan_df.filter(predicate), scan_df, POSITION_COLUMNS, splits_per_core=2
        )

    def stream(
        self,
        spark: SparkSession,
        after: Mapping[int, int] | None = None,
        whole_backlog: bool = False,
    ) -> DataFrame:
        messages_df = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch, whole_backlog
        )
        if after:
            messages_df = _filter_after_offsets(messages_df, after)
        return spread(messages_df, self._scan(spark), POSITION_COLUMNS)

    def publish(self, messages_df: DataFrame) -> None:
        # A new partition per call keeps (partition, offset) pairs unique without coordination.
        messages_df.select(
            F.lit(time.time_ns()).alias("msg_partition"),
            F.monotonically_increasing_id().alias("msg_offset"),
            F.lit(self.name).alias("topic"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("msg_timestamp"),
            F.lit(0).alias("timestamp_type"),
        ).write.mode("append").parquet(self.path)

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be installed."""

    servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.servers or not self.name:
            raise ValueError("a Kafka topic needs bootstrap servers and a name")

    def reader_options(
        self, spark: SparkSession, whole_backlog: bool = False
    ) -> dict[str, str]:
        """Return the Kafka connector options for reading.

        Large partitions are split across tasks. A backlog is split across micro-batches, or across
        more tasks if ``whole_backlog`` is set.
        """
        if whole_backlog:
            limit = {"maxRecordsPerPartition": str(_BATCH_MESSAGES_PER_CORE)}
        else:
            limit = {
                "maxOffsetsPerTrigger": str(
                    get_parallelism(spark) * _BATCH_MESSAGES_PER_CORE
                )
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(get_parallelism(spark)),
            **limit,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka connector options for publishing."""
        destination = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**destination, **PRODUCER_OPTIONS, **self.options}

    def read(self, spark: SparkSession, predicate: Column | None = None) -> DataFrame:
        messages_df = from_kafka(
            spark.read.load(format="kafka", **self.reader_options(spark))
        )
        return messages_df if predicate is None else messages_df.filter(predicate)

    def stream(
        self,
        spark: SparkSession,
        after: Mapping[int, int] | None = None,
        whole_backlog: bool = False,
    ) -> DataFrame:
        options = self.reader_options(spark, whole_backlog)
        if after:
            # Count Kafka partitions without fetching messages: an unsplit read plans a task each.
            unsplit_df = spark.read.load(
                format="kafka", **options | {"minPartitions": "1"}
            )
            options["startingOffsets"] = self.starting_offsets(
                after, unsplit_df.rdd.getNumPartitions()
            )
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def starting_offsets(self, after: Mapping[int, int], n_partitions: int) -> str:
        """Build the ``startingOffsets`` JSON. The connector requires every partition in it."""
        default_offsets = dict.fromkeys(range(n_partitions), _EARLIEST_OFFSET)
        return json.dumps(
            {
                self.name: default_offsets
                | {partition: offset + 1 for partition, offset in after.items()}
            }
        )

    def publish(self, messages_df: DataFrame) -> None:
        records_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records_df.write.save(format="kafka", **self.writer_options())


def _filter_after_offsets(
    messages_df: DataFrame, after: Mapping[int, int]
) -> DataFrame:
    """Drop consumed messages using literal predicates that allow row group pruning.

    With many partitions, those at similar offsets share a predicate, and an anti join removes the
    remaining consumed messages.
    """
    partitions = sorted(after, key=after.get)
    group_size = math.ceil(len(partitions) / _MAX_PUSHDOWN_RANGES)
    for start in range(0, len(partitions), group_size):
        up_to_min_offset = F.col("msg_offset") <= after[partitions[start]]
        in_group = F.col("msg_partition").isin(partitions[start : start + group_size])
        messages_df = messages_df.filter(~(in_group & up_to_min_offset))
    if group_size == 1:
        return messages_df
    offsets_table = pa.table({"_partition": list(after), "_last": list(after.values())})
    offsets_df = broadcast_if_small(
        messages_df.sparkSession.createDataFrame(offsets_table)
    )
    is_consumed = F.expr("msg_partition = _partition AND msg_offset <= _last")
    return messages_df.join(offsets_df, is_consumed, "left_anti")


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``MESSAGE_SCHEMA``."""
    renamed_df = records_df.withColumnsRenamed(_KAFKA_COLUMNS)
    return renamed_df.select(
        *(F.col(f.name).cast(f.dataType) for f in struct_of(MESSAGE_SCHEMA))
    )


def topic_at(address: str) -> Topic:
    """Return the topic for a ``kafka://host:port/name?option=value`` URL or a directory path."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(address)
