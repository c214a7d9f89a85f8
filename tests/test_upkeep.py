"""Idempotency tests for table repair, rewrite and summary jobs. All payloads are synthetic."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from tests.awkward_data import DAY, HOUR, MARCH_8, MARCH_15, timestamp_from_ms
from tests.building import (
    INVALID_PARTITION_VALUES,
    append_to_topic,
    create_messages_df,
    payload,
    reading,
    readings,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from vanelake.jobs.daily_summary import DailySummary
from vanelake.jobs.recovery import backfill, replay_dead_letters
from vanelake.jobs.retention import deduplicate, expire, read_archive
from vanelake.jobs.validation import validate_and_write
from vanelake.operators.parsing import classify_messages
from vanelake.schemas import CURATED_COLUMNS, POSITION_COLUMNS
from vanelake.streaming.ingest import start_ingest


def assert_file_sizes_near_target(inventory_df, target_bytes):
    file_stats = collect_sorted_rows(
        inventory_df.select("n_files", "total_bytes", "max_file_bytes")
    )
    assert file_stats
    for n_files, total_bytes, max_file_bytes in file_stats:
        assert (
            max_file_bytes <= 2 * target_bytes
            and 1 <= n_files <= 1 + 4 * total_bytes / target_bytes
        )


def test_deduplicate_rejects_existing_target_table(spark, work):
    readings_df = readings(spark, [reading()] * 2 + [reading(ms=None)] * 2)
    target = work.table("unique")
    deduplicate(readings_df, target)
    with pytest.raises(ValueError, match="already exists"):
        deduplicate(readings_df, target)
    assert collect_sorted_rows(target.read(spark).select("copies")) == [
        (1,),
        (1,),
        (2,),
    ]


def test_deduplicate_can_be_retried_if_no_rows_were_written(spark, work, crash):
    readings_df = readings(spark, [reading()] * 2)
    target = work.curated_table()
    with crash(target, rows=0):
        deduplicate(readings_df, target)
    deduplicate(readings_df, target)
    assert collect_sorted_rows(target.read(spark).select("copies")) == [(2,)]


def test_backfill_is_idempotent(spark, work):
    curated = work.curated_table()
    curated.append(readings(spark, [reading(temp=1.0)] * 2))
    messages_df = create_messages_df(
        spark, [payload(temp=2), payload("Oslo", 3), payload("Oslo", 4), payload("")]
    )
    messages_df = messages_df.union(
        create_messages_df(
            spark,
            [payload(name, 5) for name in INVALID_PARTITION_VALUES],
            first_offset=4,
        )
    )
    for _ in range(2):
        backfill(messages_df, curated)
    stored_df = curated.read(spark).select("city_name", "temperature_celsius")
    valid_partition_rows = [("London", 1.0), ("London", 1.0), ("Oslo", 3.0)]
    assert_same_rows(
        stored_df,
        valid_partition_rows + [(name, 5.0) for name in INVALID_PARTITION_VALUES],
    )


def test_replay_repairs_message_ingested_with_missing_fields(spark, work):
    curated = work.curated_table()
    messages_df = create_messages_df(spark, [payload(temp="2.5")])
    stream = append_to_topic(work.topic(), messages_df)
    start_ingest(stream, curated, work.run(), keep=POSITION_COLUMNS).awaitTermination()
    for _ in range(2):
        replay_dead_letters(
            classify_messages(messages_df), curated, work.table("still_rejected")
        )
    stored_df = curated.read(spark).select("temperature_celsius", "repaired")
    assert_same_rows(stored_df, [(None, None), (2.5, True)])


def test_dead_letter_replay_is_idempotent(spark, work):
    curated = work.curated_table()
    still_rejected = work.table("still_rejected")
    curated.append(readings(spark, [reading(temp=1.0)]))
    dead_letters_df = classify_messages(
        create_messages_df(spark, [payload(temp="2.5"), payload(temp="2,5"), b"broken"])
    )
    for _ in range(2):
        replay_dead_letters(dead_letters_df, curated, still_rejected)
    assert collect_sorted_rows(curated.read(spark).select("temperature_celsius")) == [
        (1.0,),
        (2.5,),
    ]
    assert collect_sorted_rows(still_rejected.read(spark).select("msg_value")) == [
        (payload(temp="2,5"),)
    ]


def test_validation_writes_each_message_exactly_once_after_crash(spark, work, crash):
    curated = work.curated_table()
    quarantine = work.table("quarantine")
    violations_by_payload = {
        payload(" ", 280.0): "city,temperature",
        payload(ms=MARCH_15 // 1_000): "time",
    }
    messages_df = create_messages_df(
        spark, [payload(), payload(ms=MARCH_15 + DAY), *violations_by_payload]
    )
    with crash(curated, rows=1):
        validate_and_write(messages_df, curated, quarantine)
    validate_and_write(messages_df, curated, quarantine)

    assert collect_sorted_rows(curated.read(spark).select("msg_offset")) == [(0,), (1,)]
    quarantined_df = quarantine.read(spark).select("msg_value", "violations")
    assert_same_rows(quarantined_df, list(violations_by_payload.items()))


def test_summary_refresh_counts_late_readings_once_after_crash(spark, work, crash):
    summary = DailySummary(work.table("daily"))
    initial_rows = [reading(temp=2.0, ms=MARCH_8, stored_ms=MARCH_8)]
    late_rows = [reading(temp=4.0, ms=MARCH_8 + HOUR), reading(temp=9.0)]
    summary.refresh(readings(spark, initial_rows))
    with crash(summary.table, rows=1):
        summary.refresh(readings(spark, initial_rows + late_rows))
    for _ in range(2):
        summary.refresh(readings(spark, initial_rows + late_rows))

    assert collect_sorted_rows(
        summary.read(spark, changes_since=timestamp_from_ms(MARCH_8))
    ) == [
        ("London", MARCH_8 // DAY, 2, 2.0, 4.0, 3.0, "updated"),
        ("London", MARCH_15 // DAY, 1, 9.0, 9.0, 9.0, "inserted"),
    ]


def test_expiry_resumes_after_crash_without_duplicating_rows(spark, work, crash):
    archive = work.table("archive")
    retained = work.curated_table("retained")
    retained_rows = [reading(ms=MARCH_8)] * 3 + [reading(None, ms=None)]
    readings_df = readings(
        spark,
        [*retained_rows, reading(ms=MARCH_8 - 1), reading(temp=-999.0, ms=MARCH_8 - 2)],
    )
    with crash(retained, rows=2):
        expire(readings_df, timestamp_from_ms(MARCH_8), archive, retained)
    expire(readings_df, timestamp_from_ms(MARCH_8), archive, retained)

    assert_same_rows(retained.read(spark).select(*CURATED_COLUMNS), retained_rows)
    expected_summary = ("London", MARCH_8 // HOUR - 1, 2, 1, 7.5, 7.5, 7.5, 80.0, 3.5)
    assert collect_sorted_rows(read_archive(spark, archive)) == [expected_summary]
