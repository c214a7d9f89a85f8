"""Rain episodes, updated incrementally as readings arrive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vanelake.functions.times import DAY_MS, MAX_GAP_MS, day_bucket, elapsed, floor_div
from vanelake.operators.joins import broadcast_if_small, prune_to_matching_ranges
from vanelake.operators.readings import filter_rainy_readings
from vanelake.schemas import struct_of
from vanelake.sinks.keyed import KeyedTable
from vanelake.sinks.tables import EVENT_DAY_PARTITIONING
from vanelake.storage import cached
from vanelake.streaming.batches import MicroBatch, StreamConfig

EPISODE_KEY = ("city_name", "start_ms")

_EPISODE_SCHEMA = "city_name STRING, start_ms BIGINT, end_ms BIGINT, n BIGINT"
_CITY_DAY_KEY = ["city_name", "event_day"]


def start_rain_episodes(
    readings: DataFrame,
    episodes: KeyedTable,
    config: StreamConfig,
    max_gap_ms: int = MAX_GAP_MS,
) -> StreamingQuery:
    """Sessionize each city's rainy readings into episodes, splitting on gaps over ``max_gap_ms``.

    A session window would require a watermark and drop late readings. Instead, stored episodes act
    as the state, so an arbitrarily late reading can extend one episode or merge two. A side table
    indexes each episode by every day it spans, and a batch reads only the days within
    ``max_gap_ms`` of its readings.
    """
    [day_index] = side_tables(episodes)

    def update_episodes(batch: MicroBatch) -> None:
        # Readings in the same ``max_gap_ms`` slot share an episode, so pre-aggregate by slot.
        slots = batch.rows.groupBy(
            "city_name", floor_div("event_timestamp_ms", max_gap_ms)
        ).agg(
            F.min("event_timestamp_ms").alias("start_ms"),
            F.max("event_timestamp_ms").alias("end_ms"),
            F.count("*").alias("n"),
        )
        with cached(slots.select(struct_of(_EPISODE_SCHEMA).names)) as partial_episodes:
            city_days = (
                _explode_by_day(partial_episodes, max_gap_ms)
                .select(_CITY_DAY_KEY)
                .distinct()
            )
            pruned = prune_to_matching_ranges(
                day_index.changes.read(city_days.sparkSession),
                city_days,
                "event_day",
                1,
            )
            matched = pruned.join(
                broadcast_if_small(city_days), _CITY_DAY_KEY, "left_semi"
            )
            old = (
                day_index.resolve(matched, batch.number - 1)
                .select(partial_episodes.columns)
                .distinct()
            )
            new = _merge_episodes(old.unionByName(partial_episodes), max_gap_ms)
            episodes.revise(old, new, batch.number)
            day_index.revise(_explode_by_day(old), _explode_by_day(new), batch.number)

    config.claim(readings.sparkSession, episodes, struct_of(_EPISODE_SCHEMA))
    config.claim(readings.sparkSession, day_index, struct_of(_EPISODE_SCHEMA))
    return config.start(
        filter_rainy_readings(readings).select("city_name", "event_timestamp_ms"),
        update_episodes,
    )


def side_tables(episodes: KeyedTable) -> tuple[KeyedTable]:
    """Return the state table that indexes episodes by day."""
    day_index_changes = episodes.changes.sibling("calendar", EVENT_DAY_PARTITIONING)
    return (KeyedTable(day_index_changes, (*EPISODE_KEY, "event_day")),)


def _explode_by_day(intervals: DataFrame, margin_ms: int = 0) -> DataFrame:
    """Explode each interval into one row per ``event_day`` within ``margin_ms`` of it."""

    def get_day_bucket(column: str, offset_ms: int) -> Column:
        return day_bucket(column) + day_bucket(
            F.pmod(column, F.lit(DAY_MS)) + offset_ms
        )

    days = F.sequence(
        get_day_bucket("start_ms", -margin_ms), get_day_bucket("end_ms", margin_ms)
    )
    return intervals.withColumn("event_day", F.explode(days))


def _merge_episodes(intervals: DataFrame, max_gap_ms: int) -> DataFrame:
    city_window = Window.partitionBy("city_name").orderBy("start_ms", "end_ms", "n")
    prev_max_end = F.max("end_ms").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("reached_ms", prev_max_end)
        .withColumn("opens", elapsed("reached_ms", "start_ms") > max_gap_ms)
        .withColumn("episode", F.count_if("opens").over(city_window))
        .groupBy("city_name", "episode")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("n").alias("n"),
        )
        .drop("episode")
    )
