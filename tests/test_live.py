"""Streams that maintain a keyed table must be independent of input order and batching.

Each stream receives the edge-case dataset in shuffled batches, so most rows arrive late. It is
restarted after every batch and crashes once mid-write. The final table must still match the result
of its reference SQL over the full dataset.
"""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import DAY, HOUR, MARCH_15, MINUTE, timestamp_from_ms
from tests.building import (
    append_to_topic,
    create_df,
    create_messages_df,
    payload,
    reading,
    readings,
    corrupt_files,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from vanelake.plans.index import sql_for
from vanelake.plans.live import queries
from vanelake.schemas import CURATED_SCHEMA, POSITION_COLUMNS, READING_COLUMNS
from vanelake.session import session_settings
from vanelake.sources import datasets
from vanelake.sources.files import stream_parquet
from vanelake.streaming import summaries
from vanelake.streaming.confirmations import SEND_KEY, UnconfirmedSendTracker
from vanelake.streaming.frost import ALERT_KEY, FrostAlertTracker
from vanelake.streaming.rain import EPISODE_KEY, start_rain_episodes

NUM_BATCHES = 3


@pytest.fixture
def in_deliveries(awkward_data, tmp_path, crash):
    """Run ``start_query`` on a data directory after each new batch, and again after a crash."""

    def run_batches(table, start_query):
        for batch_index in range(NUM_BATCHES):
            for name in ("topic_messages", "weather_readings", "producer_sends"):
                rows = pq.read_table(datasets.path(awkward_data, name))
                shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
                dataset_dir = Path(datasets.path(tmp_path, name))
                dataset_dir.mkdir(exist_ok=True)
                batch = rows.take(shuffled_indices[batch_index::NUM_BATCHES])
                pq.write_table(batch, dataset_dir / f"{batch_index}.parquet")
            if batch_index == 1:
                with crash(table.changes, rows=2):
                    start_query(str(tmp_path)).awaitTermination()
            start_query(str(tmp_path)).awaitTermination()

    return run_batches


@pytest.fixture
def arrive(spark, work):
    """Append readings to a source directory and return a streaming DataFrame over it."""

    def append_readings(*rows):
        readings(spark, rows).write.mode("append").parquet(work.path("arrivals"))
        return stream_parquet(spark, work.path("arrivals"), CURATED_SCHEMA)

    return append_readings


@pytest.mark.parametrize(
    ("plan", "summary", "key"),
    [
        (
            queries.stream_hourly_summary,
            summaries.hourly_temperatures,
            summaries.HOURLY_KEY,
        ),
        (
            queries.stream_rejection_rate,
            summaries.rejection_rate,
            summaries.REJECTION_KEY,
        ),
    ],
)
def test_summaries_do_not_double_count(
    spark, work, awkward_data, in_deliveries, plan, summary, key
):
    table = work.keyed_table("summary", key)

    def start_query(data_dir):
        summary_df = summary(datasets.topic(data_dir).stream(spark))
        return summaries.start_summary(summary_df, table, work.run())

    in_deliveries(table, start_query)
    assert_matches_sql(table.read(spark), awkward_data, sql_for(plan))


def test_sliding_windows_include_late_messages(
    spark, work, awkward_data, in_deliveries
):
    table = work.keyed_table("winds", summaries.WIND_KEY)
    directory = datasets.directory(spark, awkward_data)

    def start_query(data_dir):
        wind_df = summaries.aggregate_sliding_wind(
            datasets.topic(data_dir).stream(spark), directory
        )
        return summaries.start_summary(wind_df, table, work.run())

    in_deliveries(table, start_query)
    reference_sql = sql_for(queries.stream_sliding_wind_by_country)
    assert_matches_sql(table.read(spark), awkward_data, reference_sql)


def test_late_messages_never_replace_current_conditions(
    spark, work, awkward_data, in_deliveries
):
    table = work.keyed_table("current", summaries.CURRENT_KEY)

    def start_query(data_dir):
        current_df = summaries.current_conditions(
            datasets.topic(data_dir).stream(spark)
        )
        return summaries.start_summary(current_df, table, work.run())

    in_deliveries(table, start_query)
    current_df = table.read(spark).select(*READING_COLUMNS, *POSITION_COLUMNS)
    assert_matches_sql(
        current_df, awkward_data, sql_for(queries.stream_upsert_current_conditions)
    )


def test_rain_episodes_include_late_readings(spark, work, awkward_data, in_deliveries):
    table = work.keyed_table("episodes", EPISODE_KEY)

    def start_query(data_dir):
        stream = datasets.stream(spark, data_dir, "weather_readings")
        return start_rain_episodes(stream, table, work.run())

    in_deliveries(table, start_query)
    assert_matches_sql(
        table.read(spark), awkward_data, sql_for(queries.stream_rain_sessions)
    )


def test_frost_alerts_include_late_readings(spark, work, awkward_data, in_deliveries):
    table = work.keyed_table("alerts", ALERT_KEY)

    def start_query(data_dir):
        stream = datasets.stream(spark, data_dir, "weather_readings")
        return FrostAlertTracker(table).start(stream, work.run())

    in_deliveries(table, start_query)
    assert_matches_sql(
        table.read(spark), awkward_data, sql_for(queries.stream_frost_alerts)
    )


def test_sends_are_confirmed_regardless_of_arrival_order(
    spark, work, awkward_data, in_deliveries
):
    table = work.keyed_table("unconfirmed", SEND_KEY)

    def start_query(data_dir):
        sends_df = datasets.stream(spark, data_dir, "producer_sends")
        messages_df = datasets.stream(spark, data_dir, "topic_messages")
        return UnconfirmedSendTracker(table).start(sends_df, messages_df, work.run())

    in_deliveries(table, start_query)
    assert_matches_sql(
        table.read(spark), awkward_data, sql_for(queries.stream_unconfirmed_sends)
    )


def test_late_rain_reading_merges_two_episodes(spark, work, arrive):
    episodes = work.keyed_table("episodes", EPISODE_KEY)
    start_ms, middle_ms, end_ms = (MARCH_15 + step * 90 * MINUTE for step in range(3))

    stream = arrive(
        reading(ms=start_ms, sky="rain"), reading(ms=end_ms, sky="Fine Rain")
    )
    start_rain_episodes(stream, episodes, work.run()).awaitTermination()
    assert episodes.read(spark).count() == 2

    stream = arrive(reading(ms=middle_ms, sky="rain"))
    start_rain_episodes(stream, episodes, work.run()).awaitTermination()
    assert collect_sorted_rows(episodes.read(spark)) == [
        ("London", start_ms, end_ms, 3)
    ]


def test_frost_alert_stays_open_near_zero_until_split_by_late_thaw(spark, work, arrive):
    alerts = work.keyed_table("alerts", ALERT_KEY)
    times = [MARCH_15 + hours * HOUR for hours in (0, 7, 14, 21)]

    stream = arrive(
        *(reading(temp=temp, ms=times[i]) for i, temp in ((0, 0), (1, 2), (3, -4)))
    )
    FrostAlertTracker(alerts).start(stream, work.run()).awaitTermination()
    assert collect_sorted_rows(alerts.read(spark)) == [("London", times[0], None, -4.0)]

    FrostAlertTracker(alerts).start(
        arrive(reading(temp=2.5, ms=times[2])), work.run()
    ).awaitTermination()
    expected = [("London", times[0], times[2], 0.0), ("London", times[3], None, -4.0)]
    assert_same_rows(alerts.read(spark), expected)


@contextmanager
def only_readable(work, *partitions):
    """Temporarily corrupt the live tables' files outside ``partitions`` so reading them fails."""
    files = Path(work.path("")).glob("live*/**/*.parquet")
    original_contents = corrupt_files(
        file for file in files if file.parent.name not in partitions
    )
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def day_partition_names(*day_offsets):
    return [f"event_day={MARCH_15 // DAY + offset}" for offset in day_offsets]


def test_rain_reading_extends_multi_day_episode_without_scanning_history(
    spark, work, arrive
):
    episodes = work.keyed_table("live", EPISODE_KEY)
    now = MARCH_15 + 12 * HOUR
    times = [now - 40 * DAY, *range(now - 3 * DAY, now, HOUR)]
    stream = arrive(*(reading(ms=ms, sky="rain") for ms in times))
    start_rain_episodes(stream, episodes, work.run()).awaitTermination()
    with only_readable(work, *day_partition_names(0)):
        stream = arrive(
            reading(ms=now, sky="rain"), reading(ms=now // 1_000, sky="rain")
        )
        start_rain_episodes(stream, episodes, work.run()).awaitTermination()
    expected = [(now // 1_000, 1), (times[0], 1), (times[1], 73)]
    assert_same_rows(episodes.read(spark).select("start_ms", "n"), expected)


def test_frost_tracker_scans_only_between_nearest_thaws_and_cleans_up_staging(
    spark, work, arrive
):
    def run_tracker(temps_by_day):
        rows = (
            reading(temp=temp, ms=MARCH_15 + day * DAY)
            for day, temp in temps_by_day.items()
        )
        FrostAlertTracker(alerts).start(arrive(*rows), work.run()).awaitTermination()

    def list_staging_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("stage-*"))

    alerts = work.keyed_table("live", ALERT_KEY)
    initial_staging_dirs = list_staging_dirs()
    run_tracker(
        {-200: -1, -199: 5, -101: 5, -99: 5, -60: -2, -59: 5, -20: 5, -19: -3, -1: -1}
    )
    with only_readable(work, *day_partition_names(-101, -99, -20, -19, -1)):
        run_tracker({-100: -7, 0: 9})
    expected = [(-200, -199, -1.0), (-100, -99, -7.0), (-60, -59, -2.0), (-19, 0, -3.0)]
    assert_same_rows(
        alerts.read(spark).drop("city_name"),
        [
            (MARCH_15 + start * DAY, MARCH_15 + end * DAY, min_temp)
            for start, end, min_temp in expected
        ],
    )
    assert list_staging_dirs() == initial_staging_dirs


def test_frost_alerts_handle_sparse_out_of_order_readings(spark, work, arrive):
    rng = random.Random(1)
    alerts = work.keyed_table("alerts", ALERT_KEY)
    min_temps = {}
    for _ in range(3):
        rows = []
        for city in [*range(150)] * 4:
            ms = MARCH_15 + rng.randrange([12, 40, 400, 4_000][city % 4]) * 5 * HOUR
            rows.append(reading(str(city), rng.choice([-3, -1, 1, 5]), ms))
            min_temps[str(city), ms] = min(
                rows[-1][1], min_temps.get((str(city), ms), 5)
            )
        FrostAlertTracker(alerts).start(arrive(*rows), work.run()).awaitTermination()

    expected, open_alerts = [], {}
    for (city, ms), temp in sorted(min_temps.items()):
        if temp <= 0:
            start_ms, min_temp = open_alerts.get(city, (ms, temp))
            open_alerts[city] = start_ms, float(min(min_temp, temp))
        elif temp > 2 and city in open_alerts:
            start_ms, min_temp = open_alerts.pop(city)
            expected.append((city, start_ms, ms, min_temp))
    expected += [
        (city, start_ms, None, min_temp)
        for city, (start_ms, min_temp) in open_alerts.items()
    ]
    assert_same_rows(alerts.read(spark), expected)


def test_late_message_confirms_send_without_scanning_other_periods(spark, work):
    def run_tracker(send_times, publish_times):
        sends = [
            (send_id, 1, "t", None, b"x", timestamp_from_ms(ms))
            for send_id, ms in send_times.items()
        ]
        messages = [
            (0, ms, "t", None, b"x", timestamp_from_ms(ms), 0) for ms in publish_times
        ]
        streams = []
        for name, rows in (("producer_sends", sends), ("topic_messages", messages)):
            dataset_dir = datasets.path(work.path("input"), name)
            create_df(spark, datasets.SCHEMAS[name], rows).write.mode("append").parquet(
                dataset_dir
            )
            streams.append(datasets.stream(spark, work.path("input"), name))
        UnconfirmedSendTracker(unconfirmed).start(
            *streams, work.run()
        ).awaitTermination()

    unconfirmed = work.keyed_table("live", SEND_KEY)
    period = MARCH_15 // (2 * HOUR)
    run_tracker(
        {1: MARCH_15 - DAY, 2: MARCH_15 - 1, 3: MARCH_15 + DAY}, [MARCH_15 - 2 * DAY]
    )
    with only_readable(work, f"period={period - 1}"):
        run_tracker({4: MARCH_15 + 2 * DAY}, [MARCH_15 + MINUTE])
    assert collect_sorted_rows(unconfirmed.read(spark).select("send_id")) == [
        (1,),
        (3,),
        (4,),
    ]


def test_state_store_uses_session_shuffle_partition_count(spark, work):
    table = work.keyed_table("rates", summaries.REJECTION_KEY)
    rates_df = summaries.rejection_rate(
        append_to_topic(work.topic(), create_messages_df(spark, [payload()]))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 400}):
        summaries.start_summary(rates_df, table, work.run()).awaitTermination()
    assert len(list(Path(work.run().checkpoint, "state", "0").glob("[0-9]*"))) == 400


def test_resuming_table_with_new_checkpoint_raises(spark, work):
    table = work.keyed_table("hours", summaries.HOURLY_KEY)
    messages_df = create_messages_df(spark, [payload()])
    table.upsert(summaries.hourly_temperatures(messages_df), version=5)
    hourly_df = summaries.hourly_temperatures(
        append_to_topic(work.topic(), messages_df)
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        summaries.start_summary(hourly_df, table, work.run())
