"""Build rows for the raw table, which stores each payload in full.

Each row holds the original JSON text and one column per top-level field. Declared fields use their
declared types. All others are stored as strings, with non-string values kept as JSON text, so a
column's type never depends on which values arrived first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from vanelake.functions.documents import (
    CORRUPT_RECORD_COLUMN,
    get_nested_field,
    parse_strict_json,
    parse_json_fields,
)
from vanelake.functions.times import hour_bucket
from vanelake.operators.members import (
    normalize_column_name,
    collect_distinct_names,
    coalesce_colliding_fields,
    unpack_fields,
)
from vanelake.operators.parsing import decode_messages, parse_and_classify
from vanelake.schemas import POSITION_COLUMNS, INGESTION_TIMESTAMP_COLUMN

_MESSAGE_COLUMNS = (*POSITION_COLUMNS, "msg_timestamp", "msg_key", "city", "json_value")
_RESERVED_NAMES = {
    normalize_column_name(name)
    for name in (*_MESSAGE_COLUMNS, INGESTION_TIMESTAMP_COLUMN, "ingestion_hour")
}
_INGESTION_TIMESTAMP_FIELD = StructField(INGESTION_TIMESTAMP_COLUMN, LongType())

# Prefix for payload fields whose names collide with another column of the table.
_COLLISION_PREFIX = "payload_"


@dataclass(frozen=True)
class RawLayout:
    """The ``declared`` schema that payloads must match and the columns already ``stored``."""

    declared: StructType
    stored: Sequence[str]

    def parse(self, messages: DataFrame) -> DataFrame:
        """Add each message's rejection ``reason``, ``payload`` and ``new_members``.

        A single parse validates the message and extracts every existing table column. New fields
        are detected by scanning the JSON keys, without deserializing their values.
        """
        undeclared_columns = (name for name in self.stored if not self._is_taken(name))
        schema = StructType(
            [
                *self.declared,
                *(StructField(n, StringType()) for n in undeclared_columns),
            ]
        )
        json_keys = F.json_object_keys(F.col("msg_value").cast("string"))
        new_fields = F.when(
            F.col("reason").isNull(),
            F.array_except(
                json_keys, F.lit([INGESTION_TIMESTAMP_COLUMN, *schema.names])
            ),
        )
        return parse_and_classify(messages, schema).withColumn(
            "new_members", new_fields
        )

    def rows(self, valid_messages: DataFrame) -> DataFrame:
        """Build table rows from parsed messages, reparsing only those with new fields.

        An undeclared ingestion timestamp must not cause rejections, so in that case every message
        is reparsed for it in the same pass. ``city`` is the message key, not the payload's name.
        """
        new_fields = collect_distinct_names(valid_messages, F.col("new_members"))
        known_fields = valid_messages.schema["payload"].dataType.names
        df, known_columns = unpack_fields(
            decode_messages(valid_messages), F.col("payload"), known_fields
        )
        del known_columns[CORRUPT_RECORD_COLUMN]
        if _INGESTION_TIMESTAMP_FIELD in self.declared.fields:
            reparsed = F.when(
                F.size("new_members") > 0,
                parse_json_fields("json_value", new_fields, StringType()),
            )
            df, new_columns = unpack_fields(df, reparsed, new_fields)
            ingestion_timestamp = F.col(known_columns.pop(INGESTION_TIMESTAMP_COLUMN))
        else:
            reparsed = parse_json_fields(
                "json_value",
                new_fields,
                StringType(),
                also=[_INGESTION_TIMESTAMP_FIELD],
            )
            df, new_columns = unpack_fields(
                df, reparsed, [*new_fields, INGESTION_TIMESTAMP_COLUMN]
            )
            ingestion_timestamp = F.col(new_columns.pop(INGESTION_TIMESTAMP_COLUMN))

        field_values = {
            name: F.col(column)
            for name, column in (known_columns | new_columns).items()
        }
        declared_columns = {
            _escape_reserved_name(n): field_values.pop(n)
            for n in self.declared.names
            if n in field_values
        }
        columns = (
            declared_columns
            | {INGESTION_TIMESTAMP_COLUMN: ingestion_timestamp}
            | coalesce_colliding_fields(field_values, self.stored, self._column_name)
        )
        df = df.select(
            *_MESSAGE_COLUMNS, *(v.alias(name) for name, v in columns.items())
        )
        return df.withColumn("ingestion_hour", hour_bucket(INGESTION_TIMESTAMP_COLUMN))

    def _is_taken(self, name: str) -> bool:
        declared_names = {
            normalize_column_name(_escape_reserved_name(field_name))
            for field_name in self.declared.names
        }
        return _is_reserved(name) or normalize_column_name(name) in declared_names

    def _column_name(self, field_name: str) -> str:
        name = field_name.lower()
        while self._is_taken(name):
            name = _COLLISION_PREFIX + name
        return name


def extract_raw_number(raw_df: DataFrame, path: str) -> Column:
    """Extract the number at a path such as ``wind.gust`` from each payload in the raw table.

    The JSON text is parsed only if the field is not declared as a double.
    """
    data_type = raw_df.schema
    for name in path.split("."):
        data_type = (
            data_type[name].dataType
            if isinstance(data_type, StructType) and name in data_type.names
            else None
        )
    if data_type == DoubleType():
        return F.col(path)
    path_schema = DoubleType()
    for name in reversed(path.split(".")):
        path_schema = StructType([StructField(name, path_schema)])
    return get_nested_field(parse_strict_json("json_value", path_schema), path)


def _is_reserved(name: str) -> bool:
    """Check whether the table reserves a name. A leading underscore marks an internal column."""
    return normalize_column_name(name) in _RESERVED_NAMES or name.startswith("_")


def _escape_reserved_name(name: str) -> str:
    return _COLLISION_PREFIX + name if _is_reserved(name) else name
