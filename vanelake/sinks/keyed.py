"""Upserts on append-only table formats."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vanelake.operators.ranking import first_per_key
from vanelake.schemas import struct_of
from vanelake.sinks.tables import Table

_VERSION_COLUMN = "change_version"
_DELETED_COLUMN = "change_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table backed by a changelog, resolving each key to its highest version.

    Upsert cost scales with the changed rows, not the table size. Writing a version again after a
    complete or partial write yields the same rows, so replaying a batch is idempotent.
    """

    changes: Table
    key: Sequence[str]

    def prepare(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table if it does not exist."""
        metadata_schema = struct_of(
            f"{_DELETED_COLUMN} BOOLEAN, {_VERSION_COLUMN} BIGINT"
        )
        self.changes.prepare(spark, StructType(schema.fields + metadata_schema.fields))

    def read(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of version ``through`` (inclusive)."""
        return self.resolve(self.changes.read(spark), through)

    def resolve(self, changes: DataFrame, through: int | None = None) -> DataFrame:
        """Like ``read``, but on a changelog subset that must hold all or none of each key's changes.

        Filtering by partition and key first keeps the lookup cost proportional to the matching rows.
        """
        return self._winners(changes, through).drop(_VERSION_COLUMN, _DELETED_COLUMN)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same key."""
        self._record(df.withColumn(_DELETED_COLUMN, F.lit(False)), version)

    def revise(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the rows that differ."""
        combined = new_df.withColumn(_DELETED_COLUMN, F.lit(False)).unionByName(
            old_df.select(*new_df.columns, F.lit(True).alias(_DELETED_COLUMN))
        )
        row_counts = combined.groupBy(*new_df.columns).agg(
            F.max(_DELETED_COLUMN).alias(_DELETED_COLUMN), F.count("*").alias("sides")
        )
        self._record(row_counts.filter(F.col("sides") == 1).drop("sides"), version)

    def compact_into(self, spark: SparkSession, target: Table) -> "KeyedTable":
        """Copy the table to ``target`` without superseded changes. The writer can resume on the copy."""
        target.require_empty(spark)
        target.append(self._winners(self.changes.read(spark), None))
        return KeyedTable(target, self.key)

    def _record(self, changes: DataFrame, version: int) -> None:
        self.changes.append(
            changes.withColumn(_VERSION_COLUMN, F.lit(version).cast("long"))
        )

    def _winners(self, changes: DataFrame, through: int | None) -> DataFrame:
        if through is not None:
            changes = changes.filter(F.col(_VERSION_COLUMN) <= through)
        latest = first_per_key(
            changes, self.key, [F.desc(_VERSION_COLUMN), F.asc(_DELETED_COLUMN)]
        )
        return latest.filter(~F.col(_DELETED_COLUMN))
