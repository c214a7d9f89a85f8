"""Frost alerts, updated incrementally as readings arrive."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vanelake.operators.joins import (
    broadcast_if_small,
    prune_to_matching_ranges,
    prune_to_spans,
)
from vanelake.operators.readings import event_day, filter_valid_temperature
from vanelake.operators.series import (
    aggregate_runs,
    aggregate_runs_within_slice,
    time_slice,
)
from vanelake.schemas import struct_of
from vanelake.sinks.keyed import KeyedTable
from vanelake.sinks.tables import EVENT_DAY_PARTITIONING, Table
from vanelake.storage import cached
from vanelake.streaming.batches import MicroBatch, StreamConfig

ALERT_KEY = ("city_name", "opened_ms")

_ALERT_SCHEMA = "city_name STRING, opened_ms BIGINT, closed_ms BIGINT, min_temp DOUBLE"
_INTERVAL_SCHEMA = (
    "city_name STRING, slice BIGINT, since_ms BIGINT, frozen BOOLEAN, min_temp DOUBLE"
)
_SLICE_KEY = ["city_name", "event_day", "slice"]

# Successive search radii, in days, for finding the nearest thaw. The last one covers all time.
_SEARCH_DAYS = (1, 32, 2**40)


@dataclass(frozen=True)
class FrostAlertTracker:
    """Opens an alert at or below ``freezing`` and closes it above ``thawed``, in event-time order.

    A late reading can open, split or merge past alerts, so state is kept in two side tables: the
    full temperature history, and the frost and thaw intervals of each six-hour slice. A batch
    re-reads only the affected slices, plus the intervals from the last thaw before its readings to
    the first thaw after them. Alerts outside that range cannot have changed.
    """

    alerts: KeyedTable
    freezing: float = 0.0
    thawed: float = 2.0

    def __post_init__(self) -> None:
        if self.thawed < self.freezing:
            raise ValueError("the thaw threshold cannot lie below the frost threshold")

    def start(self, readings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a query that updates alerts from a stream of curated readings."""
        _, interval_table = side_tables(self.alerts)
        config.claim(readings.sparkSession, self.alerts, struct_of(_ALERT_SCHEMA))
        config.claim(readings.sparkSession, interval_table, struct_of(_INTERVAL_SCHEMA))
        temperatures = filter_valid_temperature(readings).select(
            "city_name",
            event_day(),
            time_slice("event_timestamp_ms").alias("slice"),
            "event_timestamp_ms",
            F.col("temperature_celsius").alias("min_temp"),
        )
        return config.start(temperatures, self._update)

    def _update(self, batch: MicroBatch) -> None:
        spark = batch.rows.sparkSession
        version = batch.number
        history_table, interval_table = side_tables(self.alerts)
        with ExitStack() as stack:
            temperatures = stack.enter_context(cached(batch.rows))
            # Duplicates do not affect a minimum, so appending a replayed batch again is safe.
            history_table.append(temperatures)
            slices = stack.enter_context(
                cached(temperatures.select(_SLICE_KEY).distinct())
            )
            self._update_stretches(slices, version)

            changes = interval_table.changes.read(spark)
            day_ranges = stack.enter_context(
                cached(_get_affected_day_ranges(temperatures))
            )
            # The first batch has no prior state to search.
            for search_days in _SEARCH_DAYS if version else ():
                intervals = interval_table.resolve(
                    _filter_to_day_ranges(changes, day_ranges)
                )
                day_ranges = stack.enter_context(
                    cached(_expand_day_ranges(day_ranges, intervals, search_days))
                )
            # Alerts truncated by the day ranges are identical in both versions, so are not written.
            changes_in_range = _filter_to_day_ranges(changes, day_ranges)
            old, new = (
                _build_alerts(interval_table.resolve(changes_in_range, v))
                for v in (version - 1, version)
            )
            self.alerts.revise(old, new, version)

    def _update_stretches(self, slices: DataFrame, version: int) -> None:
        history_table, interval_table = side_tables(self.alerts)
        min_temp = F.col("min_temp")
        slice_keys = broadcast_if_small(slices)

        def read_affected_slices(table: Table) -> DataFrame:
            pruned = prune_to_matching_ranges(
                table.read(slices.sparkSession), slices, "event_day", 1
            )
            return pruned.join(slice_keys, _SLICE_KEY, "left_semi")

        frost_states = (
            read_affected_slices(history_table)
            .groupBy(*_SLICE_KEY, "event_timestamp_ms")
            .agg(F.min(min_temp).alias("min_temp"))
            .filter((min_temp <= self.freezing) | (min_temp > self.thawed))
            .withColumn("frozen", min_temp <= self.freezing)
        )
        new = aggregate_runs_within_slice(
            frost_states,
            _SLICE_KEY,
            "event_timestamp_ms",
            "frozen",
            {"min_temp": F.min},
        )
        old = interval_table.resolve(
            read_affected_slices(interval_table.changes), through=version - 1
        )
        columns = [*_SLICE_KEY, F.col("start").alias("since_ms"), "frozen", "min_temp"]
        interval_table.revise(old, new.select(*columns), version)


def side_tables(alerts: KeyedTable) -> tuple[Table, KeyedTable]:
    """Return the state tables for temperatures and frost/thaw intervals, partitioned by day."""
    interval_changes = alerts.changes.sibling("stretches", EVENT_DAY_PARTITIONING)
    history_table = alerts.changes.sibling("history", EVENT_DAY_PARTITIONING)
    return history_table, KeyedTable(interval_changes, (*_SLICE_KEY, "since_ms"))


def _get_affected_day_ranges(temperatures: DataFrame) -> DataFrame:
    """Return a one-day range (``low`` to ``high``) per ``city`` and ``day`` with new readings."""
    event_time = F.col("event_timestamp_ms")
    by_city_day = temperatures.groupBy(
        F.col("city_name").alias("city"), F.col("event_day").alias("day")
    )
    time_bounds = by_city_day.agg(
        F.min(event_time).alias("first_ms"), F.max(event_time).alias("last_ms")
    )
    return time_bounds.withColumns({"low": F.col("day"), "high": F.col("day")})


def _in_day_range() -> Column:
    return F.expr("city_name = city AND event_day BETWEEN low AND high")


def _filter_to_day_ranges(changes: DataFrame, day_ranges: DataFrame) -> DataFrame:
    pruned = prune_to_spans(changes, "event_day", day_ranges)
    return pruned.join(broadcast_if_small(day_ranges), _in_day_range(), "left_semi")


def _expand_day_ranges(
    day_ranges: DataFrame, intervals: DataFrame, search_days: int
) -> DataFrame:
    """Extend each range to ``search_days`` from its ``day`` on any side with no thaw found yet."""
    since_ms, day = F.col("since_ms"), F.col("day")
    low = F.when(F.min(since_ms) < F.col("first_ms"), F.min("low")).otherwise(
        day - search_days
    )
    high = F.when(F.max(since_ms) > F.col("last_ms"), F.max("high")).otherwise(
        day + search_days
    )
    return (
        day_ranges.join(intervals.filter(~F.col("frozen")), _in_day_range(), "left")
        .groupBy("city", "day", "first_ms", "last_ms")
        .agg(low.alias("low"), high.alias("high"))
    )


def _build_alerts(intervals: DataFrame) -> DataFrame:
    aggregations = {"min_temp": F.min}
    runs = aggregate_runs(
        intervals, ["city_name"], "since_ms", F.col("slice"), "frozen", aggregations
    )
    return runs.filter("frozen").select(
        "city_name",
        F.col("start").alias("opened_ms"),
        F.col("next.start").alias("closed_ms"),
        "min_temp",
    )
