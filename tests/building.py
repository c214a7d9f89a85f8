"""Helpers for building small test inputs. All payloads and readings are synthetic."""

import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.awkward_data import MARCH_15, timestamp_from_ms
from vanelake.schemas import CURATED_SCHEMA, MESSAGE_SCHEMA, struct_of
from vanelake.sources.topic import FolderTopic

# Invalid as directory names: too long, too long after escaping, and containing a NUL byte.
INVALID_PARTITION_VALUES = ["町" * 90, "/" * 100, "a\0b"]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with a DDL schema. Arrow keeps rows in the JVM, which is much faster."""
    struct_type = struct_of(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def payload(
    name: object = "London", temp: object = 7.5, ms: object = MARCH_15, **more
) -> bytes:
    document = {"name": name, "main": {"temp": temp, "pressure": 1012}}
    return json.dumps({**document, "ingestion_timestamp_ms": ms, **more}).encode()


def create_messages_df(
    spark: SparkSession,
    values: Iterable[bytes | None],
    first_offset: int = 0,
    key=b"London",
) -> DataFrame:
    rows = [
        (0, offset, "observations", key, value, timestamp_from_ms(MARCH_15), 0)
        for offset, value in enumerate(values, first_offset)
    ]
    return create_df(spark, MESSAGE_SCHEMA, rows)


def append_to_topic(topic: FolderTopic, messages_df: DataFrame) -> DataFrame:
    """Append messages to a topic as a single file and return the topic's streaming DataFrame."""
    messages_df.coalesce(1).write.mode("append").parquet(topic.path)
    return topic.stream(messages_df.sparkSession)


def corrupt_files(files: Iterable[Path]) -> dict[Path, bytes]:
    """Corrupt files so that reading them fails, and return their original contents."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not parquet")
    return original_contents


def reading(
    city="London", temp=7.5, ms=MARCH_15, stored_ms=MARCH_15, sky="clear"
) -> tuple:
    return city, temp, 80, 3.5, sky, ms, timestamp_from_ms(stored_ms)


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, CURATED_SCHEMA, rows)
