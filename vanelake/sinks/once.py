"""Idempotent appends for rows consumed from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.operators.joins import except_all_by_columns
from vanelake.schemas import POSITION_COLUMNS, READING_COLUMNS
from vanelake.sinks.tables import FileSizeTarget, WriteDistribution, Table

# Offsets within this distance of each other are looked up in a table as a single range.
OFFSET_STEP = 1_000_000


def append_idempotent(
    table: Table,
    df: DataFrame,
    replayed: bool = True,
    file_size: FileSizeTarget | None = None,
    spread: WriteDistribution | None = None,
) -> None:
    """Append the rows of ``df`` that were not already written by an earlier attempt.

    Rows are matched by partition and offset if present, otherwise by reading values within the same
    micro-batch. Pass ``replayed=False`` to skip the lookup when this is known to be the first attempt.
    """
    if replayed and table.exists(df.sparkSession):
        table.recover(df.sparkSession)
        df = table.as_stored(df)
        if set(POSITION_COLUMNS) <= set(df.columns):
            df = table.missing(df, POSITION_COLUMNS, OFFSET_STEP)
        else:
            df = _exclude_stored_readings(table, df)
    table.append(df, file_size, spread)


def _exclude_stored_readings(table: Table, readings: DataFrame) -> DataFrame:
    first_row = readings.select(F.unix_micros("processing_timestamp")).first()
    if first_row is None:
        return readings
    is_same_batch = F.col("processing_timestamp") == F.timestamp_micros(
        F.lit(first_row[0])
    )
    stored = table.read(readings.sparkSession).filter(is_same_batch)
    # Identical readings count as separate rows, so subtract only as many as were stored.
    return except_all_by_columns(readings, stored, READING_COLUMNS)
