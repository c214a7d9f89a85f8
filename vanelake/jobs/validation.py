"""Validate readings before writing them to the curated table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.functions.ranges import is_in_valid_range
from vanelake.functions.times import DAY_MS, unix_millis_ceil
from vanelake.operators.curation import curate, with_processing_time
from vanelake.schemas import CURATED_COLUMNS, POSITION_COLUMNS
from vanelake.sinks.once import append_idempotent
from vanelake.sinks.tables import Table
from vanelake.storage import cached

# A larger gap between event and publish time indicates a wrong clock or a timestamp in seconds.
MAX_CLOCK_SKEW_MS = DAY_MS


def validate_and_write(messages: DataFrame, curated: Table, quarantine: Table) -> None:
    """Append valid readings to ``curated`` and all other messages to ``quarantine``.

    Quarantined messages keep their raw bytes and list their ``violations``. Messages already in a
    table are skipped, so the job is idempotent and can also process streaming micro-batches.
    """
    readings = with_processing_time(curate(messages, keep=messages.columns))
    is_valid = F.col("violations") == ""
    validated = readings.withColumn("violations", violations())
    # Keep the raw bytes only for quarantined rows, as they would otherwise dominate the cache.
    with cached(
        validated.withColumn("msg_value", F.when(~is_valid, F.col("msg_value")))
    ) as validated:
        accepted = validated.filter(is_valid).select(
            *POSITION_COLUMNS, *CURATED_COLUMNS
        )
        rejected = validated.filter(~is_valid).select(*messages.columns, "violations")
        append_idempotent(curated, accepted)
        append_idempotent(quarantine, rejected)


def violations() -> Column:
    """Return a reading's failed rules as a comma-separated string. Humidity and wind may be null."""
    earliest = unix_millis_ceil("msg_timestamp") - MAX_CLOCK_SKEW_MS
    latest = F.unix_millis("msg_timestamp") + MAX_CLOCK_SKEW_MS
    required, optional = F.lit(False), F.lit(True)
    rules = {
        "city": F.coalesce(F.trim("city_name") != "", required),
        "temperature": F.coalesce(is_in_valid_range("temperature_celsius"), required),
        "humidity": F.coalesce(is_in_valid_range("humidity_percent"), optional),
        "wind": F.coalesce(is_in_valid_range("wind_speed_mps"), optional),
        "time": F.coalesce(
            F.col("event_timestamp_ms").between(earliest, latest), required
        ),
    }
    return F.concat_ws(
        ",", *(F.when(~is_valid, name) for name, is_valid in rules.items())
    )
