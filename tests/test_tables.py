import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.building import create_df, reading, readings
from tests.comparing import assert_same_rows, collect_sorted_rows
from vanelake.session import session_settings
from vanelake.sinks.tables import FileSizeTarget, Table
from vanelake.sources.files import read_with_schema_evolution
from vanelake.storage import materialize, get_checkpoint_dir

KEY_VALUE_SCHEMA = "key STRING, value INT"


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.location).rglob("*.parquet"))


def test_append_writes_one_file_per_partition(spark, work):
    table = work.curated_table()
    table.append(readings(spark, [reading(city) for city in "abc" * 20]).repartition(6))
    assert sorted(file.parent.name[-1] for file in list_data_files(table)) == [
        "a",
        "b",
        "c",
    ]


def test_large_partition_is_split_by_target_file_size(spark, work):
    table = work.curated_table()
    table.append(
        readings(spark, [reading()] * 100),
        FileSizeTarget(target_bytes=1_000, row_bytes=40),
    )
    assert len(list_data_files(table)) >= 4 and table.read(spark).count() == 100


def test_columns_are_added_without_rewriting_files(spark, work):
    table = work.table("pairs")
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    old_files = list_data_files(table)
    table.append(create_df(spark, "added BOOLEAN, key STRING", [(True, "new")]))
    assert collect_sorted_rows(table.read(spark)) == [
        ("new", None, True),
        ("old", 1, None),
    ]
    assert old_files < list_data_files(table)


def test_unregistered_table_is_recovered_from_existing_files(spark, work):
    table = work.curated_table()
    table.append(readings(spark, [reading("007"), reading("1")]))
    unregistered_table = replace(table, name=f"{table.name}_again")
    assert collect_sorted_rows(unregistered_table.read(spark)) == collect_sorted_rows(
        table.read(spark)
    )


def test_relative_location_resolves_against_working_directory(spark, work):
    table = work.table("pairs")
    replace(table, location=os.path.relpath(table.location)).append(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    )
    assert len(list_data_files(table)) == 1


def test_table_name_validation_rejects_sql_injection():
    with pytest.raises(ValueError, match="not a table name"):
        Table("readings; DROP TABLE readings")


def test_old_files_are_readable_with_evolved_schema(spark, work):
    paths = [work.path("old"), work.path("new")]
    create_df(spark, "value SMALLINT", [(1,)]).write.parquet(paths[0])
    create_df(spark, KEY_VALUE_SCHEMA, [("a", 70_000)]).write.parquet(paths[1])
    assert_same_rows(
        read_with_schema_evolution(spark, paths, KEY_VALUE_SCHEMA),
        [(None, 1), ("a", 70_000)],
    )


def test_added_columns_are_inferred_without_explicit_schema(spark, work):
    paths = [work.path("old"), work.path("new")]
    create_df(spark, "value INT", [(1,)]).write.parquet(paths[0])
    create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]).write.parquet(paths[1])
    assert_same_rows(
        read_with_schema_evolution(spark, paths).select("key", "value"),
        [(None, 1), ("a", 2)],
    )


def test_keyed_table_keeps_latest_version_per_key(spark, work):
    table = work.keyed_table("pairs", ["key"])
    initial_rows = [("kept", 1), ("changed", 1), ("gone", 1), (None, 1)]
    updated_rows = [("kept", 1), ("changed", 2), ("added", 2), (None, 2)]
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, initial_rows), version=0)
    for _ in range(2):
        table.revise(
            table.read(spark, through=0),
            create_df(spark, KEY_VALUE_SCHEMA, updated_rows),
            version=1,
        )

    assert_same_rows(table.read(spark), updated_rows)
    assert_same_rows(table.read(spark, through=0), initial_rows)
    compacted = table.compact_into(spark, work.table("compacted"))
    assert_same_rows(compacted.read(spark), updated_rows)
    assert compacted.changes.read(spark).count() == len(updated_rows)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3).withColumn("lot", F.rand()))
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(materialized_df)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_are_restored_after_a_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    original_values = [spark.conf.get(key) for key in overrides]
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key) for key in overrides] == original_values


def test_append_writes_no_sidecar_files_to_partitions(spark, work):
    table = work.curated_table()
    table.append(readings(spark, map(reading, "abc")))
    assert set(Path(table.location).glob("city_name=*/*")) == list_data_files(table)
