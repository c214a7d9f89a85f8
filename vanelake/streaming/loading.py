"""Streaming load of already curated readings, such as another table's files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vanelake.operators.joins import prune_to_matching_ranges, except_all_by_columns
from vanelake.sinks.tables import Table
from vanelake.streaming.batches import MicroBatch, StreamConfig


def start_load(
    readings: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Append each row once, keeping duplicates, with the table's properties and writer options.

    Readings retain their original processing times, so each batch tags its rows with
    ``load_batch``. After a crash, the tag identifies which identical rows were already written.
    """

    def with_load_batch(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(
            "load_batch", F.xxhash64(F.lit(config.checkpoint), F.lit(batch_id))
        )

    def write_batch(batch: MicroBatch) -> None:
        spark = batch.rows.sparkSession
        df = table.as_stored(with_load_batch(batch.rows, batch.number))
        if batch.replayed:
            table.recover(spark)
            existing = prune_to_matching_ranges(table.read(spark), df, "load_batch", 1)
            df = except_all_by_columns(df, existing, df.columns)
        table.append(df, spread=batch.spread_for(table))

    table.prepare(readings.sparkSession, with_load_batch(readings, 0).schema)
    return config.start(readings, write_batch)
