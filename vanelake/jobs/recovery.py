"""Replay and backfill jobs for readings that the stream did not write to the curated table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.functions.times import HOUR_MS
from vanelake.operators.curation import (
    DECLARED_SHAPE,
    curate_valid,
    to_readings,
    with_processing_time,
)
from vanelake.operators.parsing import TYPE_MISMATCH
from vanelake.operators.ranking import first_per_key
from vanelake.operators.readings import filter_with_city_and_time
from vanelake.operators.repair import unquote_numbers
from vanelake.schemas import POSITION_COLUMNS, READING_KEY_COLUMNS
from vanelake.sinks.once import OFFSET_STEP, append_idempotent
from vanelake.sinks.tables import Table
from vanelake.storage import cached


def replay_dead_letters(
    dead_letters: DataFrame, curated: Table, still_rejected: Table
) -> None:
    """Replay dead letters with a type mismatch, parsing quoted numbers as numeric values.

    Messages that now match the schema are appended to ``curated`` and flagged as ``repaired``, to
    distinguish them from the incomplete rows ingested for the same messages. The rest go to
    ``still_rejected`` with their original bytes. Both tables record message positions, so the
    replay is idempotent.
    """
    with cached(
        unquote_numbers(dead_letters.filter(F.col("reason") == TYPE_MISMATCH))
    ) as reparsed:
        matches_schema = F.col("payload").isNotNull()
        recovered = to_readings(
            reparsed.filter(matches_schema), DECLARED_SHAPE, POSITION_COLUMNS
        )
        repaired = with_processing_time(recovered).withColumn("repaired", F.lit(True))
        curated.recover(dead_letters.sparkSession)
        curated.append(
            curated.missing(repaired, ["repaired", *POSITION_COLUMNS], OFFSET_STEP)
        )
        append_idempotent(
            still_rejected, reparsed.filter(~matches_schema).drop("payload")
        )


def backfill(messages: DataFrame, curated: Table) -> datetime:
    """Insert topic readings missing from the table and return their processing timestamp.

    Readings are deduplicated by city and event time, keeping the earliest message. Existing rows
    are never updated, and only those in the topic's time ranges are scanned.
    """
    merged_at = datetime.now(timezone.utc)
    topic_order = [F.asc(name) for name in POSITION_COLUMNS]
    published = filter_with_city_and_time(curated.as_stored(curate_valid(messages)))
    deduplicated = first_per_key(published, READING_KEY_COLUMNS, topic_order)
    curated.recover(messages.sparkSession)
    with cached(deduplicated.drop(*POSITION_COLUMNS)) as readings:
        missing = curated.missing(readings, READING_KEY_COLUMNS, HOUR_MS)
        curated.append(with_processing_time(missing, merged_at))
    return merged_at
