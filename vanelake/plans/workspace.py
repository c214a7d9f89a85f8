"""Isolated storage for the tables, topics and checkpoints of a single plan run."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from vanelake.sinks.keyed import KeyedTable
from vanelake.sinks.tables import CITY_PARTITIONING, CITY_HOUR_PARTITIONING, Table
from vanelake.sources.topic import FolderTopic
from vanelake.storage import get_checkpoint_dir
from vanelake.streaming.batches import StreamConfig
from vanelake.streaming.raw_sink import RawSink


class Workspace:
    """Generates table names and paths that are unique to one run."""

    def __init__(self, spark: SparkSession) -> None:
        self._id = uuid.uuid4().hex
        self._root = f"{get_checkpoint_dir(spark)}/workspace-{self._id}"

    def path(self, name: str) -> str:
        """Return a path under the workspace root."""
        return f"{self._root}/{name}"

    def table(self, name: str, partition_by: Mapping[str, str] | None = None) -> Table:
        """Return a handle to a new table without creating it."""
        return Table(f"{name}_{self._id}", self.path(name), partition_by or {})

    def curated_table(self, name: str = "curated") -> Table:
        """Return a table for readings, partitioned by city."""
        return self.table(name, CITY_PARTITIONING)

    def keyed_table(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts on ``key_columns``."""
        return KeyedTable(self.table(name), key_columns)

    def raw_sink(self) -> RawSink:
        """Return a raw sink partitioned by city and hour, with dead-letter and error log tables."""
        raw_table = self.table("raw", CITY_HOUR_PARTITIONING)
        return RawSink(raw_table, self.table("dead_letters"), self.table("error_log"))

    def topic(self) -> FolderTopic:
        """Return a directory-backed topic to publish to."""
        return FolderTopic(self.path("topic"))

    def run(self) -> StreamConfig:
        """Return a checkpointed stream config that stops after processing all available data."""
        return StreamConfig(self.path("checkpoint"))
