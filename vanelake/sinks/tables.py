"""Catalog tables that are created on first use and support additive schema evolution."""

import json
import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vanelake.functions.columns import quoted_column
from vanelake.functions.text import empty_to_null
from vanelake.operators.joins import prune_to_matching_ranges, null_safe_anti_join
from vanelake.session import get_parallelism, session_settings
from vanelake.sinks.folders import decode_partition_values, encode_partition_values
from vanelake.sinks.partitions import register_partitions, list_rewrite_dirs
from vanelake.sinks.statements import quote_literal, run_statement
from vanelake.storage import is_folder, make_folder

# Partitioning schemes, mapping column names to types.
CITY_PARTITIONING = {"city_name": "STRING"}
CITY_HOUR_PARTITIONING = {"city": "STRING", "ingestion_hour": "BIGINT"}
EVENT_DAY_PARTITIONING = {"event_day": "BIGINT"}

# Target data file size: 512 MiB.
TARGET_FILE_BYTES = 536_870_912

# Target output size per task when writing many small files: 16 MiB.
TASK_BYTES = 16_777_216

_FILE_FORMATS = ("parquet", "orc", "json")
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Files in low-volume partitions hold only a few rows, so minimize per-file overhead.
_PARQUET_FOLDER_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    # Parquet pages have their own checksums, so mounted file systems need no .crc sidecar files.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class FileSizeTarget:
    """Target file size and estimated on-disk row size, in bytes."""

    target_bytes: int
    row_bytes: float

    def settings(self) -> dict[str, int]:
        """Return Spark settings that target one file per task and cap the records per file."""
        return {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": self.target_bytes,
            "spark.sql.files.maxRecordsPerFile": math.ceil(
                self.target_bytes / self.row_bytes
            ),
        }


@dataclass(frozen=True)
class WriteDistribution:
    """Number of write tasks and a shuffle ``key`` that is constant within a table partition."""

    n_tasks: int
    key: Column


@dataclass(frozen=True)
class Table:
    """A table in the session's catalog, in any format that the session can write.

    If ``location`` is omitted, the catalog chooses one. Otherwise, existing files at that location
    are registered as the table, so jobs can restart even with a non-persistent catalog.
    ``properties`` are set at table creation, and ``options`` are applied to every write.
    Both are passed through unchanged, and the format may ignore them.
    """

    name: str
    location: str | None = None
    partition_by: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not all(part.isidentifier() for part in self.name.split(".")):
            raise ValueError(
                f"{self.name!r} is not a table name like catalog.database.table"
            )

    @property
    def has_folders(self) -> bool:
        """Whether the table is file-based with Hive-style partition directories."""
        return bool(self.partition_by) and self.format in _FILE_FORMATS

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists, registering it from existing files if needed."""
        return spark.catalog.tableExists(self.name) or self._adopt_files(spark)

    def require_empty(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` if the table has rows. Used by jobs that write a full table.

        An empty table is allowed because a failed run leaves one behind and must be retryable.
        """
        self.recover(spark)
        if self.exists(spark) and not self.read(spark).isEmpty():
            raise ValueError(f"table {self.name} already exists and has rows")

    def require_existing(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` if the table does not exist."""
        if not self.exists(spark):
            raise ValueError(f"there is no table {self.name}")

    def sibling(
        self, suffix: str, partition_by: Mapping[str, str] | None = None
    ) -> "Table":
        """Return an auxiliary table for job state, with ``suffix`` on its name and location."""
        location = self.location and f"{self.location.rstrip('/')}_{suffix}"
        return Table(f"{self.name}_{suffix}", location, partition_by or {}, self.format)

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, so rows just written by other sessions are included."""
        return decode_partition_values(self._scan(spark))

    def read_whole(self, spark: SparkSession) -> DataFrame:
        """Like ``read``, but list files eagerly for a full table scan."""
        return _force_file_listing(self.read(spark))

    def read_with_files(self, spark: SparkSession) -> DataFrame:
        """Like ``read_whole``, but add a ``_file`` struct of ``file_path`` and ``file_size``."""
        scan_df = self._scan(spark)
        metadata = scan_df.metadataColumn("_metadata")
        file_info = F.struct(
            *(metadata[name].alias(name) for name in ("file_path", "file_size"))
        )
        return _force_file_listing(
            decode_partition_values(scan_df.withColumn("_file", file_info))
        )

    def prepare(self, spark: SparkSession, schema: StructType) -> StructType:
        """Create the table or add any missing columns, and return its schema.

        No files are rewritten: new columns read as null in existing rows.
        """
        if not self.exists(spark):
            self._create(spark, schema)
        table_schema = self._scan(spark).schema
        existing_names = {name.lower() for name in table_schema.names}
        new_columns = StructType(
            [column for column in schema if column.name.lower() not in existing_names]
        )
        if not new_columns.fields:
            return table_schema
        run_statement(
            spark,
            f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toNullable().toDDL()})",
        )
        return self._scan(spark).schema

    def append(
        self,
        df: DataFrame,
        file_size: FileSizeTarget | None = None,
        spread: WriteDistribution | None = None,
    ) -> None:
        """Append rows in no particular order, matching columns by name.

        Rows are first rebalanced by table partition, so each partition gets one new file rather
        than one per task. A partition that is too large for one task is split across several.
        With ``spread``, small shuffle partitions are not coalesced up to the target file size.
        """
        settings = file_size.settings() if file_size else {}
        if self.partition_by and spread:
            keyed_df = self.as_stored(df).withColumn("_spread", spread.key)
            df = keyed_df.hint("rebalance", spread.n_tasks, "_spread").drop("_spread")
            settings["spark.sql.adaptive.coalescePartitions.enabled"] = False
        elif self.partition_by:
            df = self.as_stored(df).hint("rebalance", *self.partition_by)
            # File open overhead dominates small writes, so use every core even for a few rows.
            settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = 1
        with session_settings(df.sparkSession, settings):
            self.insert(df)

    def insert(self, df: DataFrame) -> None:
        """Insert rows without repartitioning, for callers that control the file layout."""
        self.insert_written(self.as_written(df))

    def insert_written(self, df: DataFrame) -> None:
        """Like ``insert``, but take the output of ``as_written``, optionally sorted."""
        default_options = (
            _PARQUET_FOLDER_OPTIONS
            if self.has_folders and self.format == "parquet"
            else {}
        )
        if not (default_options or self.options):
            df.write.insertInto(self.name)
            return
        # Use SQL because DataFrameWriter does not forward its options to file-based tables.
        options = (
            _format_sql_properties({**default_options, **self.options})
            .replace("{", "{{")
            .replace("}", "}}")
        )
        statement = f"INSERT INTO {self.name} WITH {options} TABLE {{rows}}"
        run_statement(df.sparkSession, statement, rows=df)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Normalize empty string partition values to null, as they will be read back.

        Partition directories cannot distinguish an empty string from null.
        """
        return df.withColumns(
            {name: empty_to_null(name) for name in self._folder_texts}
        )

    def as_filed(self, df: DataFrame) -> DataFrame:
        """Encode partition values for use in directory names."""
        return encode_partition_values(self.as_stored(df), self._folder_texts)

    def as_written(self, df: DataFrame) -> DataFrame:
        """Encode partition values, create or evolve the table, and align ``df`` to its schema."""
        df = self.as_filed(df)
        input_columns = {name.lower() for name in df.columns}
        return df.select(
            [
                (
                    quoted_column(column.name)
                    if column.name.lower() in input_columns
                    else F.lit(None).cast(column.dataType).alias(column.name)
                )
                for column in self.prepare(df.sparkSession, df.schema)
            ]
        )

    def missing(
        self, df: DataFrame, key_columns: Sequence[str], granularity: int = 1
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, using a null-safe anti join.

        The last key column must be a non-null integer, such as an epoch time or an offset. The
        table scan is pruned to that column's ranges in ``df``, computed at ``granularity``.
        """
        spark = df.sparkSession
        if not self.exists(spark):
            return df
        existing_df = self.read(spark)
        if not set(key_columns) <= set(existing_df.columns):
            return df
        return null_safe_anti_join(
            df,
            prune_to_matching_ranges(existing_df, df, key_columns[-1], granularity),
            key_columns,
        )

    def recover(self, spark: SparkSession) -> None:
        """Register partitions that a failed write stored but did not add to the catalog."""
        if self.has_folders and self.exists(spark):
            register_partitions(
                spark, self.name, self.folder(spark), len(self.partition_by)
            )

    def folder(self, spark: SparkSession) -> str:
        """Return the table's storage location from the catalog. The table must exist."""
        description = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[
            0
        ]
        return json.loads(description)["location"]

    @property
    def _folder_texts(self) -> list[str]:
        string_columns = [
            name for name, dtype in self.partition_by.items() if dtype == "STRING"
        ]
        return string_columns if self.has_folders else []

    def _scan(self, spark: SparkSession) -> DataFrame:
        if self.exists(spark):
            spark.catalog.refreshTable(self.name)
        return spark.table(self.name)

    def _create(self, spark: SparkSession, schema: StructType) -> None:
        data_schema = StructType(
            [column for column in schema if column.name not in self.partition_by]
        )
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({data_schema.toNullable().toDDL()})"
        statement += f" USING {self.format}"
        if self.partition_by:
            partition_ddl = ", ".join(
                f"{name} {dtype}" for name, dtype in self.partition_by.items()
            )
            statement += f" PARTITIONED BY ({partition_ddl})"
        if self.location:
            # Qualify the path, since the catalog resolves relative paths against its warehouse.
            statement += f" LOCATION {quote_literal(make_folder(spark, self.location))}"
        if self.properties:
            statement += f" TBLPROPERTIES {_format_sql_properties(self.properties)}"
        run_statement(spark, statement)

    def _adopt_files(self, spark: SparkSession) -> bool:
        if self.format not in _FILE_FORMATS or not self.location:
            return False
        if not is_folder(spark, self.location):
            return False
        rewrite_dirs = list_rewrite_dirs(spark, self.location)
        inferred = (
            self._schema_of_files(spark, path)
            for path in (self.location, *rewrite_dirs)
        )
        schemas = list(filter(None, inferred))
        if not schemas:
            return False
        self._create(spark, schemas[0])
        for schema in schemas[1:]:
            self.prepare(spark, schema)
        self.recover(spark)
        return True

    def _schema_of_files(self, spark: SparkSession, path: str) -> StructType | None:
        try:
            return (
                spark.read.format(self.format)
                .option("mergeSchema", True)
                .load(path)
                .schema
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to a few tasks per core instead of one per directory."""
    return session_settings(
        spark, {_LISTING_PARALLELISM_KEY: 2 * get_parallelism(spark)}
    )


def _force_file_listing(df: DataFrame) -> DataFrame:
    """List the scan's files eagerly so that later actions do not have to."""
    with limit_listing_parallelism(df.sparkSession):
        df.rdd.getNumPartitions()
    return df


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in properties.items()
    )
    return f"({', '.join(pairs)})"
