"""A daily temperature summary that is refreshed from newly stored readings only."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.functions.columns import build_aggregations
from vanelake.operators.readings import event_day, filter_valid_temperature
from vanelake.reports.lookups import filter_as_of
from vanelake.sinks.keyed import KeyedTable
from vanelake.sinks.tables import Table
from vanelake.storage import cached

_KEY_COLUMNS = ["city_name", "event_day"]

# The function that merges each stored daily aggregate with that of new readings.
_AGGREGATIONS = {
    "n": F.sum,
    "sum_temp": F.sum,
    "min_temp": F.min,
    "max_temp": F.max,
    "first_stored_at": F.min,
    "last_stored_at": F.max,
}


@dataclass(frozen=True)
class DailySummary:
    """Aggregates per city and UTC day, with a progress table that tracks the high-water mark.

    The high-water mark uses processing time, so a late-arriving reading still updates its event
    day. It is committed after the upsert, so a refresh that fails in between is simply redone.
    """

    table: Table

    def refresh(self, readings: DataFrame, until: datetime | None = None) -> None:
        """Merge in the readings stored since the last refresh, optionally only up to ``until``."""
        spark = readings.sparkSession
        last_watermark_us = self._read_through_us(spark)
        if last_watermark_us is not None:
            last_watermark = F.timestamp_micros(F.lit(last_watermark_us))
            readings = readings.filter(F.col("processing_timestamp") > last_watermark)
        if until is not None:
            readings = filter_as_of(readings, until)

        with cached(_merge_aggregates(_to_partial_aggregates(readings))) as updates:
            self._days.prepare(spark, updates.schema)
            new_watermark_us = updates.agg(
                F.unix_micros(F.max("last_stored_at"))
            ).first()[0]
            if new_watermark_us is None:
                return
            existing = self._stored(spark, last_watermark_us).join(
                updates, _KEY_COLUMNS, "left_semi"
            )
            self._days.upsert(
                _merge_aggregates(updates.unionByName(existing)), new_watermark_us
            )
        watermark_column = F.lit(new_watermark_us).cast("long").alias("read_through_us")
        self._progress.append(spark.range(1, numPartitions=1).select(watermark_column))

    def read(self, spark: SparkSession, changes_since: datetime) -> DataFrame:
        """Return the summary, with each day's change since ``changes_since`` in ``last_action``."""
        action = (
            F.when(F.col("last_stored_at") <= F.lit(changes_since), "unchanged")
            .when(F.col("first_stored_at") > F.lit(changes_since), "inserted")
            .otherwise("updated")
        )
        return self._stored(spark, self._read_through_us(spark)).select(
            *_KEY_COLUMNS,
            "n",
            "min_temp",
            "max_temp",
            (F.col("sum_temp") / F.col("n")).alias("mean_temp"),
            action.alias("last_action"),
        )

    @property
    def _days(self) -> KeyedTable:
        return KeyedTable(self.table, _KEY_COLUMNS)

    @property
    def _progress(self) -> Table:
        return self.table.sibling("progress")

    def _stored(self, spark: SparkSession, watermark_us: int | None) -> DataFrame:
        return self._days.read(spark, watermark_us).filter(
            F.lit(watermark_us is not None)
        )

    def _read_through_us(self, spark: SparkSession) -> int | None:
        if not self._progress.exists(spark):
            return None
        return self._progress.read(spark).agg(F.max("read_through_us")).first()[0]


def _to_partial_aggregates(readings: DataFrame) -> DataFrame:
    temperature = F.col("temperature_celsius")
    stored_at = F.col("processing_timestamp")
    return filter_valid_temperature(readings).select(
        "city_name",
        event_day(),
        F.lit(1).alias("n"),
        *(temperature.alias(name) for name in ("sum_temp", "min_temp", "max_temp")),
        *(stored_at.alias(name) for name in ("first_stored_at", "last_stored_at")),
    )


def _merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy(*_KEY_COLUMNS).agg(
        *build_aggregations(_AGGREGATIONS)
    )
