"""Test lookup ordering, partition pruning and predicate pushdown. The payloads are synthetic."""

import hashlib
import re
from pathlib import Path

import pytest

from tests.awkward_data import HOUR, MARCH_15, timestamp_from_ms
from tests.building import (
    INVALID_PARTITION_VALUES,
    create_messages_df,
    payload,
    reading,
    readings,
    corrupt_files,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from vanelake.plans.lookups.queries import latest_city_readings, raw_city_time_range
from vanelake.reports.lookups import (
    filter_by_city,
    get_latest_per_city,
    get_latest_readings,
    run_sql,
)


def corrupt_other_partitions(table, except_in):
    """Corrupt the table's Parquet files outside the partitions listed in ``except_in``."""
    files = Path(table.location).rglob("*.parquet")
    corrupt_files(
        file
        for file in files
        if str(file.parent.relative_to(table.location)) not in except_in
    )


def test_latest_readings_are_sorted_newest_first_and_scan_one_partition(spark, work):
    table = work.curated_table()
    newest_first = [(3, 1.0), (3, 2.0), (3, None), (-5, 0.0), (None, 0.5)]
    rows = [reading(temp=temp, ms=ms) for ms, temp in reversed(newest_first)]
    table.append(
        readings(spark, [*rows, reading(temp=0.75, ms=None), reading("london")])
    )
    corrupt_other_partitions(table, except_in=["city_name=London"])

    latest_df = get_latest_readings(spark, table.name, "London")
    assert [row.temperature_celsius for row in latest_df.collect()] == [
        t for _, t in newest_first
    ]


@pytest.mark.parametrize(
    "city",
    ["London", *INVALID_PARTITION_VALUES],
    ids=["usual", "long", "slashes", "NUL"],
)
def test_lookups_prune_partitions_for_any_city_name(spark, work, city):
    curated = work.curated_table()
    sink = work.raw_sink()
    curated.append(readings(spark, map(reading, ["London", *INVALID_PARTITION_VALUES])))
    sink.land(
        create_messages_df(spark, [payload()], 0, city.encode()).union(
            create_messages_df(spark, [b"{}"], 1)
        )
    )
    partition_value = (
        city
        if city == "London"
        else f"sha256-{hashlib.sha256(city.encode()).hexdigest()}"
    )
    corrupt_other_partitions(curated, except_in=[f"city_name={partition_value}"])
    corrupt_other_partitions(
        sink.table,
        except_in=[f"city={partition_value}/ingestion_hour={MARCH_15 // HOUR}"],
    )

    lookup_dfs = [
        get_latest_readings(spark, curated.name, city),
        filter_by_city(curated.read(spark), city),
        run_sql(
            spark,
            curated.name,
            f"SELECT * FROM {curated.name} WHERE city_name = '{city}'",
        ),
    ]
    assert [collect_sorted_rows(df.select("city_name")) for df in lookup_dfs] == [
        [(city,)]
    ] * 3
    time_range = timestamp_from_ms(MARCH_15), timestamp_from_ms(MARCH_15 + HOUR)
    assert (
        len(
            collect_sorted_rows(
                raw_city_time_range(spark, "", city, *time_range, sink.table.name)
            )
        )
        == 1
    )


def test_key_filter_is_pushed_down_to_topic_scan(spark, sample_data):
    assert "EqualTo(msg_key," in get_physical_plan(
        raw_city_time_range(spark, sample_data)
    )


def test_latest_readings_avoid_shuffle_and_prune_columns(spark, sample_data):
    plan = get_physical_plan(latest_city_readings(spark, sample_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "EqualTo(city_name,London)" in plan and "humidity_percent" not in plan


def test_latest_per_city_applies_window_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        get_latest_per_city(readings(spark, [reading()] * 9).repartition(2))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_time_range_lookup_prunes_city_and_hour_partitions(spark, work):
    sink = work.raw_sink()
    timestamps = [
        MARCH_15 - 1,
        MARCH_15 + 9,
        MARCH_15 + 10,
        MARCH_15 + HOUR,
        MARCH_15 + 2 * HOUR,
    ]
    sink.land(create_messages_df(spark, [payload("Soho", ms=ms) for ms in timestamps]))
    sink.land(
        create_messages_df(
            spark, [payload(ms=timestamps[2])], first_offset=9, key=b"Oslo"
        )
    )
    hours = (MARCH_15 // HOUR, MARCH_15 // HOUR + 1)
    corrupt_other_partitions(
        sink.table, except_in=[f"city=London/ingestion_hour={hour}" for hour in hours]
    )

    start = timestamp_from_ms(timestamps[2])
    end = timestamp_from_ms(timestamps[4])
    result_df = raw_city_time_range(spark, "", "London", start, end, sink.table.name)
    assert collect_sorted_rows(result_df.select("msg_offset")) == [(2,), (3,)]
