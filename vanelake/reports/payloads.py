"""Reports on topic payloads: parse errors, undeclared fields and schema drift."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vanelake.functions.columns import build_aggregations
from vanelake.functions.documents import get_json_number, get_json_string
from vanelake.operators.inference import (
    ARRAY_ELEMENT,
    count_shapes,
    extract_shape_fields,
    format_path,
)
from vanelake.operators.parsing import parse_json_objects, parse_payloads
from vanelake.schemas import PAYLOAD_SCHEMA, POSITION_COLUMNS, struct_of


def error_summary(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters by failure reason, with the position and raw bytes of the first one."""
    by_reason = dead_letters.groupBy("reason").agg(
        F.count("*").alias("n"),
        F.min(F.struct(*POSITION_COLUMNS, "msg_value")).alias("first"),
    )
    return by_reason.select(
        "reason",
        "n",
        F.col("first.msg_partition").alias("first_partition"),
        F.col("first.msg_offset").alias("first_offset"),
        F.hex("first.msg_value").alias("sample_hex"),
    )


def undeclared_fields(messages: DataFrame) -> DataFrame:
    """Extract gust, precipitation, UV and alert fields from messages that contain any of them.

    These fields are parsed as VARIANT to avoid assuming a type. All other fields are skipped.
    """
    variant_schema = struct_of(
        "wind VARIANT, rain VARIANT, snow VARIANT, uv VARIANT, alerts VARIANT"
    )
    fields = {
        "wind_gust": get_json_number("payload.wind", "$.gust"),
        "rain_1h": get_json_number("payload.rain", "$.1h"),
        "snow_1h": get_json_number("payload.snow", "$.1h"),
        "uv_index": F.coalesce(
            get_json_number("payload.uv", "$"), get_json_number("payload.uv", "$.index")
        ),
        "alert_count": F.array_size(F.col("payload.alerts").try_cast("array<variant>")),
        "first_alert_text": get_json_string("payload.alerts", "$[0].text"),
    }
    fields_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    extracted = parse_payloads(messages, variant_schema).select(
        *POSITION_COLUMNS, F.inline(F.array(fields_struct))
    )
    return extracted.dropna(how="all", subset=list(fields))


def schema_drift(messages: DataFrame, schema: str = PAYLOAD_SCHEMA) -> DataFrame:
    """Report message counts and first and last seen times for each field path and JSON type.

    ``declared`` flags paths in ``schema``. Nested objects are traversed recursively; arrays are not.
    """
    timestamp_aggs = {"first_seen": F.min, "last_seen": F.max}
    documents = parse_json_objects(messages).withColumns(
        dict.fromkeys(timestamp_aggs, F.col("msg_timestamp"))
    )
    shapes = count_shapes(documents, timestamp_aggs)
    fields_outside_arrays = F.filter(
        extract_shape_fields("shape"),
        lambda f: ~F.array_contains(f["trail"], ARRAY_ELEMENT),
    )
    field_types = F.transform(
        fields_outside_arrays,
        lambda f: F.struct(
            format_path(f["trail"]).alias("path"),
            F.when(f["kind"].isin("bigint", "double"), "number")
            .otherwise(f["kind"])
            .alias("kind"),
        ),
    )
    return (
        shapes.select("n", *timestamp_aggs, F.inline(F.array_distinct(field_types)))
        .groupBy("path", "kind")
        .agg(F.sum("n").alias("n_messages"), *build_aggregations(timestamp_aggs))
        .withColumn(
            "declared", F.col("path").isin(*_iter_declared_paths(struct_of(schema)))
        )
    )


def _iter_declared_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _iter_declared_paths(field.dataType, f"{prefix}{field.name}.")
