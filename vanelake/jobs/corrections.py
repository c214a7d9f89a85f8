"""Jobs that correct invalid values or rebuild a time range in the curated table.

Both jobs rewrite only the affected city partitions and are safe to rerun after a failure.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanelake.functions.ranges import out_of_range_to_null
from vanelake.functions.text import utf8_bytes
from vanelake.functions.times import SECOND_MS, epoch_ms
from vanelake.operators.curation import (
    DECLARED_SHAPE,
    PayloadShape,
    curate,
    with_processing_time,
)
from vanelake.reports.lookups import filter_raw_by_time
from vanelake.schemas import struct_of
from vanelake.sinks.rewrites import rewrite_partitions
from vanelake.sinks.tables import Table, limit_listing_parallelism
from vanelake.storage import materialize

# Plausible temperatures in kelvin, and epoch seconds for the years 2001 to 2286.
_KELVIN_OFFSET = 273.15
_KELVIN_RANGE = (183.15, 333.15)
_EPOCH_SECONDS_RANGE = (1_000_000_000, 9_999_999_999)

_ORIGINAL_VALUES_SCHEMA = """
    original STRUCT<
        temperature_celsius: DOUBLE, humidity_percent: INT, wind_speed_mps: DOUBLE,
        event_timestamp_ms: BIGINT
    >
"""


def correct_readings(spark: SparkSession, curated: Table) -> None:
    """Convert kelvin to Celsius and epoch seconds to milliseconds; null other out-of-range values.

    Values are corrected independently, and no rows are added or dropped. Corrected rows keep their
    four previous values in ``original``, which is null for all other rows. It is written together
    with the correction, so a failure cannot lose or duplicate it. The job is idempotent.
    """
    corrected_columns = _build_corrected_columns()
    current_values = F.struct(*corrected_columns)
    needs_correction = ~current_values.eqNullSafe(
        F.struct(*(value.alias(name) for name, value in corrected_columns.items()))
    )

    def write_corrected(existing: DataFrame, staging: Table) -> None:
        original = F.when(needs_correction, current_values).otherwise(F.col("original"))
        staging.append(
            existing.withColumn("original", original).withColumns(corrected_columns)
        )

    curated.require_existing(spark)
    curated.recover(spark)
    curated.prepare(spark, struct_of(_ORIGINAL_VALUES_SCHEMA))
    with limit_listing_parallelism(spark):
        rewrite_partitions(
            curated, curated.read(spark).filter(needs_correction), write_corrected
        )


def rebuild_period(
    spark: SparkSession,
    raw: Table,
    curated: Table,
    start: datetime,
    end: datetime,
    shape: PayloadShape = DECLARED_SHAPE,
) -> None:
    """Rebuild the readings with an event time in ``[start, end)`` from ``raw``.

    All existing readings in the period are deleted, even those missing from the raw table. Each
    raw message in the period yields one reading, flagged as ``rebuilt`` and with this run's time
    as its processing timestamp. Readings with a null event time belong to no period. Only the
    hours of ``raw`` that overlap the period are scanned.
    """
    if end <= start:
        raise ValueError("a period must end after it starts")
    for table in (raw, curated):
        table.require_existing(spark)
        table.recover(spark)
    payloads = filter_raw_by_time(raw.read(spark), start, end)
    readings = curate(
        payloads.select(utf8_bytes(F.col("json_value")).alias("msg_value")), shape
    )
    timestamped = with_processing_time(readings, datetime.now(timezone.utc))
    with limit_listing_parallelism(spark):
        rebuilt = materialize(timestamped.withColumn("rebuilt", F.lit(True)))
    event_time_ms = F.col("event_timestamp_ms")
    in_period = event_time_ms.between(epoch_ms(start), epoch_ms(end) - 1)

    def write_rebuilt(existing: DataFrame, staging: Table) -> None:
        retained = existing.filter(event_time_ms.isNull() | ~in_period)
        staging.append(retained.unionByName(rebuilt, allowMissingColumns=True))

    curated.prepare(spark, rebuilt.schema)
    outdated = curated.read(spark).filter(in_period)
    with limit_listing_parallelism(spark):
        rewrite_partitions(
            curated,
            outdated.unionByName(rebuilt, allowMissingColumns=True),
            write_rebuilt,
        )


def _build_corrected_columns() -> dict[str, Column]:
    temperature = F.col("temperature_celsius")
    event_time = F.col("event_timestamp_ms")
    from_kelvin = F.when(
        temperature.between(*_KELVIN_RANGE), temperature - _KELVIN_OFFSET
    )
    from_seconds = F.when(
        event_time.between(*_EPOCH_SECONDS_RANGE), event_time * SECOND_MS
    )
    return {
        "temperature_celsius": from_kelvin.otherwise(
            out_of_range_to_null("temperature_celsius")
        ),
        "humidity_percent": out_of_range_to_null("humidity_percent"),
        "wind_speed_mps": out_of_range_to_null("wind_speed_mps"),
        "event_timestamp_ms": from_seconds.otherwise(event_time),
    }
