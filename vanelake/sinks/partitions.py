"""Register the partition locations of file-based tables in the catalog.

A partition is identified by its path, such as ``city=Oslo/ingestion_hour=7``. It is stored directly
under the table directory or, once rewritten, in the latest rewrite directory that contains it.
"""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from vanelake.sinks.folders import HIVE_DEFAULT_PARTITION
from vanelake.sinks.statements import quote_literal, run_statement
from vanelake.storage import list_glob_matches, list_names, move_files

_REWRITES_DIR = "_rewrites"
_PARTITIONS_PER_STATEMENT = 1_000


def list_rewrite_dirs(spark: SparkSession, folder: str) -> list[str]:
    """List the rewrite directories of the table in ``folder``, oldest first."""
    return [
        f"{folder}/{_REWRITES_DIR}/{version}"
        for version in _list_rewrite_versions(spark, folder)
    ]


def add_empty_partitions(
    spark: SparkSession, table_name: str, values: Iterable[Mapping]
) -> None:
    """Add the given partitions, creating a directory for each. The table must have no rewrites."""
    _add_partitions(spark, table_name, map(_build_partition_clause, values))


def swap_partitions(
    spark: SparkSession, table_name: str, folder: str, depth: int, drafts: str
) -> None:
    """Swap the partitions staged in ``drafts`` into the table, taking ownership of that directory.

    One partition is swapped first, to fail fast if the catalog rejects the change.
    """
    latest_version = max(_list_rewrite_versions(spark, folder), default=0)
    first_dir, remaining_dir = (
        f"{folder}/{_REWRITES_DIR}/{latest_version + step}" for step in (1, 2)
    )
    first_path, *remaining_paths = paths = _list_partition_paths(spark, drafts, depth)
    _add_partitions(
        spark,
        table_name,
        map(
            _partition_clause_from_path,
            _find_unregistered_paths(spark, table_name, paths),
        ),
    )
    move_files(spark, {f"{drafts}/{first_path}": f"{first_dir}/{first_path}"})
    _point(spark, table_name, [first_path], first_dir)
    if remaining_paths:
        move_files(spark, {drafts: remaining_dir})
        _point(spark, table_name, remaining_paths, remaining_dir)


def register_partitions(
    spark: SparkSession, table_name: str, folder: str, depth: int
) -> None:
    """Register partitions missing from the catalog, leaving existing locations unchanged."""
    rewrite_dirs = list_rewrite_dirs(spark, folder)
    if not rewrite_dirs:
        spark.catalog.recoverPartitions(table_name)
        return
    # Spark's recoverPartitions may point a rewritten partition back at its old files.
    latest_locations = {
        p: f"{root}/{p}"
        for root in (folder, *rewrite_dirs)
        for p in _list_partition_paths(spark, root, depth)
    }
    unregistered = _find_unregistered_paths(spark, table_name, latest_locations)
    _add_partitions(
        spark,
        table_name,
        (
            f"{_partition_clause_from_path(p)} LOCATION {quote_literal(latest_locations[p])}"
            for p in unregistered
        ),
    )


def _list_rewrite_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        map(int, filter(str.isdigit, list_names(spark, f"{folder}/{_REWRITES_DIR}")))
    )


def _list_partition_paths(spark: SparkSession, folder: str, depth: int) -> list[str]:
    return list_glob_matches(spark, folder, "/".join(["*=*"] * depth))


def _find_unregistered_paths(
    spark: SparkSession, table_name: str, paths: Iterable[str]
) -> list[str]:
    registered = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }
    return [path for path in paths if path not in registered]


def _add_partitions(
    spark: SparkSession, table_name: str, clauses: Iterable[str]
) -> None:
    clauses = list(clauses)
    for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        partitions = " ".join(clauses[start : start + _PARTITIONS_PER_STATEMENT])
        run_statement(spark, f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")


def _point(
    spark: SparkSession, table_name: str, paths: Sequence[str], place: str
) -> None:
    updates = [
        (_partition_clause_from_path(path), quote_literal(f"{place}/{path}"))
        for path in paths
    ]
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        # Re-adding a partition updates its location in the in-memory catalog, but not in a metastore.
        _add_partitions(
            spark,
            table_name,
            (f"{clause} LOCATION {location}" for clause, location in updates),
        )
        return
    for clause, location in updates:
        run_statement(
            spark, f"ALTER TABLE {table_name} {clause} SET LOCATION {location}"
        )


def _partition_clause_from_path(path: str) -> str:
    pairs = (segment.split("=") for segment in path.split("/"))
    return _build_partition_clause(
        {
            name: None if value == HIVE_DEFAULT_PARTITION else unquote(value)
            for name, value in pairs
        }
    )


def _build_partition_clause(values: Mapping) -> str:
    pairs = (
        f"{name} = {'NULL' if v is None else quote_literal(str(v))}"
        for name, v in values.items()
    )
    return f"PARTITION ({', '.join(pairs)})"
