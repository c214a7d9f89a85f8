"""File system helpers and shared storage for intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from vanelake.session import session_settings

# Caches are read only a few times, so compression is not worth its cost. Small batches limit buffer
# size for large payloads, and adaptive query execution applies to cached plans as to any other.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": False,
    "spark.sql.inMemoryColumnarStorage.batchSize": 1_000,
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vanelake-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics. A checkpoint would
    keep the size estimate instead, which iterative joins inflate without bound.
    """
    spark = rows.sparkSession
    path = generate_unique_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse and unpersist them on exit. Lost cache blocks are recomputed."""
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    if not is_folder(spark, directory):
        return []
    file_system, path = _resolve_hadoop_path(spark, directory)
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def list_glob_matches(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the relative paths under ``directory`` that match a glob such as ``*/*.json``."""
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    file_system, glob = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    statuses = file_system.globStatus(glob)
    if not statuses:
        return []
    # Fetch all paths as a single string, since every Py4J call is a round trip to the JVM.
    paths = spark.sparkContext._gateway.new_array(java.lang.Object, len(statuses))
    java.lang.System.arraycopy(
        hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, len(paths)
    )
    joined_paths = hadoop.util.StringUtils.join("\0", java.util.Arrays.asList(paths))
    depth = pattern.count("/") + 1
    return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")]


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory. Supports any Hadoop file system."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isDirectory()


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def write_file(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path. The file must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(path).toString()


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory that is hidden from readers of ``parent`` and deleted on exit."""
    location = make_folder(spark, f"{parent}/_scratch-{uuid.uuid4().hex}")
    try:
        yield location
    finally:
        file_system, path = _resolve_hadoop_path(spark, location)
        file_system.delete(path, True)


def move_files(spark: SparkSession, destination_by_source: Mapping[str, str]) -> None:
    """Move files within one file system, creating destination directories as needed."""
    if not destination_by_source:
        return
    file_system, _ = _resolve_hadoop_path(spark, next(iter(destination_by_source)))
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    for source, destination in destination_by_source.items():
        destination_path = to_path(destination)
        file_system.mkdirs(destination_path.getParent())
        if not file_system.rename(to_path(source), destination_path):
            raise OSError(f"cannot move {source} to {destination}")


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
