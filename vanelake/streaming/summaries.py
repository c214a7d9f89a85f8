"""Summary metrics computed incrementally, directly from the topic.

Each is a streaming aggregation. Rows are partially aggregated before the shuffle, state holds one
entry per result row, and a batch upserts only the rows it changed. There is no watermark, so late
messages are never dropped. The same functions produce identical results on batch DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vanelake.functions.ranges import is_in_valid_range
from vanelake.functions.text import empty_to_null
from vanelake.functions.times import MINUTE_MS, POLL_INTERVAL_MS, floor_div
from vanelake.operators.curation import curate_valid
from vanelake.operators.joins import broadcast_if_small
from vanelake.operators.parsing import (
    try_parse_payloads,
    parse_valid_payloads,
    payload_matches_schema,
)
from vanelake.operators.readings import (
    event_hour,
    temperature_aggregates,
    filter_with_city_and_time,
    filter_valid_temperature,
)
from vanelake.schemas import POSITION_COLUMNS, INGESTION_TIMESTAMP_COLUMN
from vanelake.session import session_settings
from vanelake.sinks.keyed import KeyedTable
from vanelake.streaming.batches import StreamConfig

HOURLY_KEY = ("city_name", "event_hour")
CURRENT_KEY = ("city_name",)
WIND_KEY = ("country", "window_start_ms")
REJECTION_KEY = ("window_start",)

# Keep state on executor disk rather than on the heap, and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def start_summary(
    summary: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Start a query that upserts the streaming aggregation ``summary`` into ``table``.

    The state store uses the session's shuffle partition count, which is then fixed for the
    lifetime of the checkpoint.
    """
    spark = summary.sparkSession
    config.claim(spark, table, summary.schema)
    with session_settings(spark, _STATE_SETTINGS):
        return config.start(
            summary, lambda batch: table.upsert(batch.rows, batch.number), "update"
        )


def hourly_temperatures(messages: DataFrame) -> DataFrame:
    """Return the count, range and mean of valid temperatures per city and hour."""
    readings = filter_valid_temperature(curate_valid(messages, keep=()))
    return readings.groupBy("city_name", event_hour()).agg(*temperature_aggregates())


def current_conditions(messages: DataFrame) -> DataFrame:
    """Return each city's latest reading by event time, so late data never replaces newer data."""
    reading_struct = F.struct(
        "event_timestamp_ms",
        *POSITION_COLUMNS,
        "temperature_celsius",
        "humidity_percent",
        "wind_speed_mps",
        "weather_description",
    )
    by_city = filter_with_city_and_time(curate_valid(messages)).groupBy("city_name")
    return by_city.agg(F.max(reading_struct).alias("newest")).select(
        "city_name", "newest.*"
    )


def aggregate_sliding_wind(
    messages: DataFrame,
    city_directory: DataFrame,
    slide_ms: int = 10 * MINUTE_MS,
    n_slides: int = 3,
) -> DataFrame:
    """Aggregate wind speed per country over sliding windows.

    Windows start every ``slide_ms`` and last ``n_slides * slide_ms``. Cities with no country in
    ``city_directory`` are grouped under a null country.
    """
    wind_readings = parse_valid_payloads(messages, ["name"]).select(
        F.col("payload.name").alias("city_name"),
        F.col("payload.wind.speed").alias("wind_speed_mps"),
        floor_div(F.col("payload")[INGESTION_TIMESTAMP_COLUMN], slide_ms).alias(
            "slide"
        ),
    )
    windowed = (
        wind_readings.filter(
            F.col("slide").isNotNull() & is_in_valid_range("wind_speed_mps")
        )
        .join(
            broadcast_if_small(city_directory.select("city_name", "country")),
            "city_name",
            "left",
        )
        .withColumn(
            "slide", F.explode(F.sequence(F.col("slide") - (n_slides - 1), "slide"))
        )
        .withColumn("window_start_ms", F.try_multiply("slide", F.lit(slide_ms)))
    )
    return windowed.groupBy(*WIND_KEY).agg(
        F.count("*").alias("n"),
        F.avg("wind_speed_mps").alias("mean_wind"),
        F.max("wind_speed_mps").alias("max_wind"),
    )


def rejection_rate(messages: DataFrame) -> DataFrame:
    """Count invalid messages, and valid messages with no city name, per polling interval.

    A rise in invalid messages indicates a faulty collector; a rise in missing city names indicates
    a payload format change.
    """
    interval = floor_div(F.unix_millis("msg_timestamp"), POLL_INTERVAL_MS)
    is_missing_city = payload_matches_schema() & empty_to_null("payload.name").isNull()
    return (
        try_parse_payloads(messages, ["name"])
        .groupBy(F.timestamp_millis(interval * POLL_INTERVAL_MS).alias("window_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(~payload_matches_schema()).alias("n_rejected"),
            F.count_if(is_missing_city).alias("n_nameless"),
        )
        .withColumn("rejected_share", F.col("n_rejected") / F.col("n_messages"))
    )
