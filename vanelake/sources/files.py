"""Batch and streaming readers for Parquet files and directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vanelake.session import get_parallelism
from vanelake.storage import is_folder

_MAX_TASKS_PER_SPLIT = 16

# Payloads of this size decompress to about 1 GB of text, which one core can keep cached.
_BATCH_BYTES_PER_CORE = 64 * 2**20


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a Parquet directory or a single file as a stream.

    A backlog is processed in checkpointed micro-batches sized to the cluster. With
    ``whole_backlog`` it is processed as one batch, unless ``files_per_batch`` is set.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        reader = reader.option(
            "maxBytesPerTrigger", get_parallelism(spark) * _BATCH_BYTES_PER_CORE
        )
    if is_folder(spark, path):
        return reader.parquet(path)
    # The file source requires a literal path to be a directory, so match a single file by glob.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def read_with_schema_evolution(
    spark: SparkSession, paths: Sequence[str], schema: str | None = None
) -> DataFrame:
    """Read files with different schema versions as one DataFrame, without rewriting them.

    Columns are matched by name and are null in files that lack them. Added columns are detected
    automatically; type widening requires passing the current ``schema``.
    """
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(*paths)


def spread(
    df: DataFrame,
    scan_df: DataFrame,
    key_columns: Sequence[str],
    splits_per_core: float = 0.5,
) -> DataFrame:
    """Repartition ``df`` unless ``scan_df`` has more than ``splits_per_core`` splits per core.

    JSON compresses so well that a single input split can take seconds to parse. Input with enough
    splits is returned unchanged, so large inputs avoid the shuffle.
    """
    parallelism = get_parallelism(scan_df.sparkSession)
    n_splits = max(scan_df.rdd.getNumPartitions(), 1)
    if n_splits > splits_per_core * parallelism:
        return df
    # A stream's partition count stays fixed as its input grows, so use every core from the start.
    n_tasks = (
        parallelism
        if df.isStreaming
        else min(parallelism, n_splits * _MAX_TASKS_PER_SPLIT)
    )
    return df.repartition(n_tasks, *key_columns)
