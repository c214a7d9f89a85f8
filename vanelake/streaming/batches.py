"""Helpers for starting streaming queries and writing each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vanelake.session import get_parallelism
from vanelake.sinks.keyed import KeyedTable
from vanelake.sinks.once import append_idempotent
from vanelake.sinks.tables import WriteDistribution, Table
from vanelake.storage import list_names

# Spark splits oversized shuffle partitions, adding one file per piece to each table partition in
# them. This many write tasks per input split limits that to the largest partitions.
_WRITE_TASKS_PER_SPLIT = 4


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. If ``replayed``, a previous run may have written some or all of it."""

    rows: DataFrame
    number: int
    replayed: bool

    def spread_for(self, table: Table) -> WriteDistribution | None:
        """Return a write distribution sized to this batch, or None for an unpartitioned table."""
        if not table.partition_by:
            return None
        n_tasks = _WRITE_TASKS_PER_SPLIT * self.rows.rdd.getNumPartitions()
        return WriteDistribution(
            max(n_tasks, get_parallelism(self.rows.sparkSession)),
            F.hash(*table.partition_by),
        )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every`` is set, e.g. ``"30 seconds"``, the query runs until stopped. Otherwise it processes
    all available data and stops. A checkpoint belongs to one job and one set of output tables.
    """

    checkpoint: str
    every: str | None = None

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError("a stream needs a checkpoint location")

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` for each micro-batch of ``stream_df``."""
        n_started = self.batches_begun(stream_df.sparkSession)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(
                lambda df, batch_id: handler(
                    MicroBatch(df, batch_id, batch_id < n_started)
                )
            )
            .start()
        )

    def batches_begun(self, spark: SparkSession) -> int:
        """Return the number of batches started by previous runs.

        Spark records each batch in the offset log before processing it.
        """
        offset_files = list_names(spark, f"{self.checkpoint}/offsets")
        return max(
            (int(name) + 1 for name in offset_files if name.isdigit()), default=0
        )

    def claim(self, spark: SparkSession, table: KeyedTable, schema: StructType) -> None:
        """Prepare a keyed table that is versioned by this checkpoint's batch IDs."""
        is_new = not self.batches_begun(spark)
        if (
            is_new
            and table.changes.exists(spark)
            and not table.changes.read(spark).isEmpty()
        ):
            raise ValueError(
                f"table {table.changes.name} was filled under another checkpoint"
            )
        table.prepare(spark, schema)


def start_append(
    stream_df: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Append a stream of messages or curated readings to a table, creating it if needed."""

    def write_batch(batch: MicroBatch) -> None:
        append_idempotent(
            table, batch.rows, batch.replayed, spread=batch.spread_for(table)
        )

    table.prepare(stream_df.sparkSession, stream_df.schema)
    return config.start(stream_df, write_batch)
