"""Conversion between message payloads and curated table rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vanelake.functions.documents import get_nested_field
from vanelake.functions.ranges import non_finite_to_null
from vanelake.functions.text import empty_to_null, utf8_bytes
from vanelake.operators.parsing import (
    parse_valid_payloads,
    merge_types,
    parse_payloads,
    prune_schema,
)
from vanelake.schemas import (
    PAYLOAD_SCHEMA,
    POSITION_COLUMNS,
    SECOND_PAYLOAD_SCHEMA,
    INGESTION_TIMESTAMP_COLUMN,
)


@dataclass(frozen=True)
class PayloadShape:
    """Mapping from one service's payload schema to the curated columns.

    ``fields`` maps each column to a path in ``schema``, and ``divisors`` converts units. ``marker``
    is the discriminator between shapes: a payload matches this one if that field is an object.
    """

    name: str
    schema: str
    fields: Mapping[str, str]
    divisors: Mapping[str, float] = field(default_factory=dict)
    marker: str | None = None

    def with_fields(self, **paths: str) -> "PayloadShape":
        """This shape with more columns, as in ``with_fields(pressure_hpa="main.pressure")``."""
        return replace(self, fields={**self.fields, **paths})

    def needed_schema(self) -> StructType:
        """Return the schema pruned to the mapped fields and the marker."""
        markers = [self.marker] if self.marker else []
        return prune_schema(self.schema, [*self.fields.values(), *markers])

    def members(self) -> dict[str, Column]:
        """Return the raw values of the mapped fields in the parsed ``payload`` column."""
        return {
            name: get_nested_field("payload", path)
            for name, path in self.fields.items()
        }

    def columns(self) -> dict[str, Column]:
        """Return the curated column expressions, with unit conversions applied."""
        columns = self.members()
        for name, divisor in self.divisors.items():
            columns[name] = columns[name] / divisor
        # Partition directories cannot distinguish an empty string from null, so all tables use null.
        columns["city_name"] = empty_to_null(columns["city_name"])
        return columns


# Source paths of the curated columns. No unit conversion or range validation is applied.
DECLARED_SHAPE = PayloadShape(
    name="declared",
    schema=PAYLOAD_SCHEMA,
    fields={
        "city_name": "name",
        "temperature_celsius": "main.temp",
        "humidity_percent": "main.humidity",
        "wind_speed_mps": "wind.speed",
        "weather_description": "weather[0].description",
        "event_timestamp_ms": INGESTION_TIMESTAMP_COLUMN,
    },
)

SECOND_SHAPE = PayloadShape(
    name="second",
    schema=SECOND_PAYLOAD_SCHEMA,
    fields={
        "city_name": "place.name",
        "temperature_celsius": "now.temp_c",
        "humidity_percent": "now.humidity",
        "wind_speed_mps": "now.wind_kph",
        "weather_description": "now.sky.text",
        "event_timestamp_ms": INGESTION_TIMESTAMP_COLUMN,
    },
    divisors={"wind_speed_mps": 3.6},
    marker="place",
)


def curate(
    messages: DataFrame, shape: PayloadShape = DECLARED_SHAPE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and one reading per message. Malformed messages yield nulls."""
    return to_readings(parse_payloads(messages, shape.needed_schema()), shape, keep)


def curate_valid(
    messages: DataFrame, keep: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Like ``curate``, but only for messages whose full payload conforms to the declared schema."""
    valid_df = parse_valid_payloads(messages, DECLARED_SHAPE.fields.values())
    return to_readings(valid_df, DECLARED_SHAPE, keep)


def curate_shapes(
    messages: DataFrame,
    default: PayloadShape,
    alternatives: Sequence[PayloadShape],
    keep: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Convert each JSON object to a reading using the first matching alternative, else ``default``.

    The ``shape`` column records which shape was used. Each message is parsed once for all shapes.
    """
    if not all(shape.marker for shape in alternatives):
        raise ValueError("every shape but the default needs a marker")
    schema = reduce(
        merge_types, (shape.needed_schema() for shape in (default, *alternatives))
    )
    columns = {"shape": F.lit(default.name), **default.columns()}
    for shape in reversed(alternatives):
        shape_columns = {"shape": F.lit(shape.name), **shape.columns()}
        has_marker = get_nested_field("payload", shape.marker).isNotNull()
        columns = {
            name: F.when(has_marker, shape_columns.get(name)).otherwise(
                columns.get(name)
            )
            for name in columns | shape_columns
        }
    parsed = parse_payloads(messages, schema).filter(F.col("payload").isNotNull())
    return parsed.select(*keep, *(expr.alias(name) for name, expr in columns.items()))


def to_readings(
    parsed: DataFrame, shape: PayloadShape, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and the curated columns from rows with a parsed ``payload``."""
    return parsed.select(
        *keep, *(expr.alias(name) for name, expr in shape.columns().items())
    )


def with_processing_time(
    readings: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add the audit timestamp. In a stream it is constant per micro-batch, including on replay."""
    timestamp = F.current_timestamp() if processed_at is None else F.lit(processed_at)
    return readings.withColumn("processing_timestamp", timestamp)


def encode_messages(df: DataFrame, key: Column, payload: Column) -> DataFrame:
    """Encode ``key`` and the JSON string ``payload`` as UTF-8 messages ready to publish."""
    return df.select(
        utf8_bytes(key).alias("msg_key"), utf8_bytes(payload).alias("msg_value")
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialise each stored reading as a message in the declared shape (the inverse of ``curate``).

    Null fields are included. JSON does not support NaN or infinity, so those also become null.
    """
    payload = F.struct(
        F.col("city_name").alias("name"),
        F.struct(
            non_finite_to_null("temperature_celsius").alias("temp"),
            F.col("humidity_percent").alias("humidity"),
        ).alias("main"),
        F.struct(non_finite_to_null("wind_speed_mps").alias("speed")).alias("wind"),
        F.array(F.struct(F.col("weather_description").alias("description"))).alias(
            "weather"
        ),
        F.col("event_timestamp_ms").alias(INGESTION_TIMESTAMP_COLUMN),
    )
    payload_json = F.to_json(payload, {"ignoreNullFields": "false"})
    return encode_messages(readings, F.col("city_name"), payload_json)
