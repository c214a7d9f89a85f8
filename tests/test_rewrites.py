"""Tests for jobs that rewrite table partitions. All payloads and readings are synthetic."""

import math
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.awkward_data import HOUR, MARCH_8, MARCH_15, timestamp_from_ms
from tests.building import (
    INVALID_PARTITION_VALUES,
    create_messages_df,
    payload,
    reading,
    readings,
    corrupt_files,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from vanelake.jobs.corrections import correct_readings, rebuild_period
from vanelake.sinks import partitions

EDGE_CASE_NAMES = [
    None,
    "007",
    " a/b=%41' ",
    "${env:HOME}\\",
    "{x}",
    *INVALID_PARTITION_VALUES,
]


def get_matching_files(spark, table, condition="true"):
    urls_df = (
        table.read_with_files(spark)
        .filter(condition)
        .select("_file.file_path")
        .distinct()
    )
    return {Path(unquote(urlparse(url).path)) for (url,) in urls_df.collect()}


def unregister_table(spark, table):
    """Drop the table from the catalog to simulate a new session."""
    spark.sql(f"DROP TABLE {table.name}")


def test_correction_is_idempotent_and_preserves_unaffected_files(spark, work):
    table = work.curated_table()
    invalid_rows = [
        reading("Oslo", 333.15),
        reading("Oslo", math.nan, MARCH_15 // 1000),
    ]
    table.append(
        readings(spark, [reading(), reading("Oslo"), *invalid_rows, invalid_rows[0]])
    )
    old_files = get_matching_files(spark, table)
    unaffected_files = get_matching_files(spark, table, "city_name = 'London'")

    correct_readings(spark, table)
    new_files = get_matching_files(spark, table)
    assert old_files & new_files == unaffected_files and all(
        file.exists() for file in old_files
    )
    correct_readings(spark, table)
    assert get_matching_files(spark, table) == new_files
    corrected_columns = ["temperature_celsius", "event_timestamp_ms"]
    original_exprs = [f"original.{name} AS old_{name}" for name in corrected_columns]
    assert_same_rows(
        table.read(spark).selectExpr(*corrected_columns, *original_exprs),
        [(7.5, MARCH_15, None, None), (60.0, MARCH_15, 333.15, MARCH_15)] * 2
        + [(None, MARCH_15, math.nan, MARCH_15 // 1000)],
    )


def test_rewritten_partitions_accept_appends_and_survive_catalog_loss(spark, work):
    table = work.curated_table()
    kelvin_rows = [reading(name, 273.15) for name in EDGE_CASE_NAMES]
    for _ in range(2):
        table.append(readings(spark, kelvin_rows))
        correct_readings(spark, table)
    table.append(readings(spark, kelvin_rows))
    unregister_table(spark, table)
    stored_df = table.read(spark).selectExpr(
        "city_name", "temperature_celsius", "original IS NULL"
    )
    expected = [(name, 0.0, False) for name in EDGE_CASE_NAMES] * 2
    assert_same_rows(
        stored_df, expected + [(name, 273.15, True) for name in EDGE_CASE_NAMES]
    )


@pytest.mark.parametrize("catalog_survives", [True, False])
def test_rewrite_can_be_retried_after_partial_failure(
    spark, work, monkeypatch, catalog_survives
):
    table = work.curated_table()
    kelvin_df = readings(spark, [reading(city, 273.15) for city in "abc"])
    table.append(kelvin_df)

    def simulate_crash(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(partitions, "_point", simulate_crash)
        correct_readings(spark, table)
    if not catalog_survives:
        unregister_table(spark, table)
    partial_df = table.read(spark).select("temperature_celsius")
    assert_same_rows(
        partial_df, [(273.15 if catalog_survives else 0.0,), (273.15,), (273.15,)]
    )
    table.append(kelvin_df)
    correct_readings(spark, table)
    final_df = table.read(spark).select("city_name", "original.temperature_celsius")
    assert_same_rows(final_df, [(city, 273.15) for city in "abc"] * 2)


def test_rebuild_replaces_only_target_period_and_prunes_source_partitions(spark, work):
    sink = work.raw_sink()
    table = work.curated_table()
    payloads = [
        payload(temp=1),
        payload(temp=1),
        payload("New", 2),
        payload(ms=MARCH_15 + HOUR),
    ]
    sink.land(create_messages_df(spark, payloads))
    corrupt_files(
        get_matching_files(spark, sink.table, f"ingestion_hour > {MARCH_15 // HOUR}")
    )
    out_of_period_rows = [
        reading(ms=ms, stored_ms=MARCH_8)
        for ms in (None, MARCH_15 - 1, MARCH_15 + HOUR)
    ]
    table.append(readings(spark, [reading(), reading("Gone"), *out_of_period_rows]))

    expected = [("London", 1.0, True, True)] * 2 + [("New", 2.0, True, True)]
    expected += [("London", 7.5, None, False)] * 3
    columns = ["city_name", "temperature_celsius", "rebuilt"]
    for _ in range(2):
        rebuild_period(
            spark,
            sink.table,
            table,
            timestamp_from_ms(MARCH_15),
            timestamp_from_ms(MARCH_15 + HOUR),
        )
        unregister_table(spark, table)
        is_reprocessed = f"unix_millis(processing_timestamp) > {MARCH_15}"
        assert_same_rows(
            table.read(spark).selectExpr(*columns, is_reprocessed), expected
        )


def test_table_populated_only_by_rebuild_survives_catalog_loss(spark, work):
    sink = work.raw_sink()
    table = work.curated_table()
    sink.land(create_messages_df(spark, [payload()]))
    table.append(readings(spark, []))
    rebuild_period(
        spark,
        sink.table,
        table,
        timestamp_from_ms(MARCH_15),
        timestamp_from_ms(MARCH_15 + 1),
    )
    unregister_table(spark, table)
    assert collect_sorted_rows(table.read(spark).select("city_name", "rebuilt")) == [
        ("London", True)
    ]


def test_rewrite_requires_existing_partitioned_table(spark, work):
    with pytest.raises(ValueError, match="there is no table"):
        correct_readings(spark, work.curated_table())
    work.table("flat").append(readings(spark, [reading()]))
    with pytest.raises(ValueError, match="not a partitioned table"):
        correct_readings(spark, work.table("flat"))


def test_rebuild_avoids_one_task_per_partition_directory(spark, work, stage_sizes):
    sink = work.raw_sink()
    table = work.curated_table()
    cities = list(map(str, range(33 + 4 * spark.sparkContext.defaultParallelism)))
    sink.land(
        create_messages_df(
            spark, [payload(city, ms=MARCH_15 + int(city) * HOUR) for city in cities]
        )
    )
    table.append(readings(spark, map(reading, cities)))
    period = timestamp_from_ms(MARCH_15), timestamp_from_ms(
        MARCH_15 + len(cities) * HOUR
    )
    assert max(
        stage_sizes(lambda: rebuild_period(spark, sink.table, table, *period))
    ) < len(cities)
    assert_same_rows(table.read_whole(spark).select("rebuilt"), [(True,)] * len(cities))


def test_correction_avoids_one_task_per_partition_directory(spark, work, stage_sizes):
    table = work.curated_table()
    n_cities = 33 + 4 * spark.sparkContext.defaultParallelism
    table.append(readings(spark, [reading(str(n), 273.15) for n in range(n_cities)]))
    assert max(stage_sizes(lambda: correct_readings(spark, table))) < n_cities
    assert_same_rows(
        table.read_whole(spark).select("temperature_celsius"), [(0.0,)] * n_cities
    )
