"""Parse message bytes into payloads, with or without a declared schema.

A payload *matches* a schema if every declared field it contains has the declared type. Missing,
null and undeclared fields always match, and a string field accepts any value as its JSON text.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from vanelake.functions.documents import (
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    parse_variant_object,
    get_nested_field,
    parse_strict_json,
)
from vanelake.functions.text import try_decode_utf8
from vanelake.schemas import PAYLOAD_SCHEMA, POSITION_COLUMNS, struct_of

# Rejection reasons, in the order they are checked.
EMPTY_VALUE = "empty_value"
INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
TYPE_MISMATCH = "type_mismatch"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse each payload several times. A generator acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the key as ``city`` and the value as ``json_value``; invalid UTF-8 becomes null."""
    return messages.withColumns(
        {"city": try_decode_utf8("msg_key"), "json_value": try_decode_utf8("msg_value")}
    )


def parse_payloads(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each message permissively into a ``payload`` column.

    A field with the wrong type becomes null without affecting the others. The whole payload is null
    unless the value is a UTF-8 JSON object. The parser skips fields that are not in ``schema``, so
    narrow it with ``prune_schema`` first.
    """
    json_text = try_decode_utf8("msg_value")
    parsed = F.col("payload")
    payload = F.when(parsed[CORRUPT_RECORD_COLUMN].isNull(), parsed).when(
        is_json_object(json_text), _restore_arrays(parsed, json_text, schema)
    )
    return with_column_evaluated_once(_try_parse(messages, schema), "payload", payload)


def try_parse_payloads(
    messages: DataFrame, paths: Iterable[str] = (), schema: str = PAYLOAD_SCHEMA
) -> DataFrame:
    """Add a ``payload`` column that is valid only where ``payload_matches_schema`` is true.

    Numeric fields are always parsed to validate their types. String fields always match, so only
    those at or below ``paths`` are included.
    """
    validation_schema = _drop_string_fields(struct_of(schema))
    return _try_parse(
        messages, merge_types(prune_schema(schema, paths), validation_schema)
    )


def payload_matches_schema() -> Column:
    """Check that ``try_parse_payloads`` read a schema-conforming UTF-8 JSON object. Never null."""
    return (
        F.col("payload").isNotNull() & F.col("payload")[CORRUPT_RECORD_COLUMN].isNull()
    )


def parse_valid_payloads(
    messages: DataFrame, paths: Iterable[str] = (), schema: str = PAYLOAD_SCHEMA
) -> DataFrame:
    """Return messages matching ``schema``, with its numeric fields and ``paths`` in ``payload``."""
    return try_parse_payloads(messages, paths, schema).filter(payload_matches_schema())


def classify_messages(messages: DataFrame, schema: str = PAYLOAD_SCHEMA) -> DataFrame:
    """Add a rejection ``reason`` to each message, or null if it matches ``schema``.

    Valid messages are parsed once; only invalid ones are inspected again.
    """
    return parse_and_classify(messages, _drop_string_fields(struct_of(schema))).drop(
        "payload"
    )


def parse_and_classify(messages: DataFrame, schema: StructType) -> DataFrame:
    """Like ``classify_messages``, but keep each valid message's ``payload`` from the same parse."""
    value = F.col("msg_value")
    json_text = try_decode_utf8("msg_value")
    reason = (
        F.when(payload_matches_schema(), None)
        .when(value.isNull() | value.cast("string").rlike(r"\A\s*\z"), EMPTY_VALUE)
        .when(json_text.isNull(), INVALID_UTF8)
        .when(is_json_object(json_text), TYPE_MISMATCH)
        .otherwise(MALFORMED_JSON)
    )
    return with_column_evaluated_once(_try_parse(messages, schema), "reason", reason)


def split_valid(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``classify_messages`` into valid messages and dead letters."""
    is_rejected = F.col("reason").isNotNull()
    return classified.filter(~is_rejected).drop("reason"), classified.filter(
        is_rejected
    )


def filter_json_objects(messages: DataFrame) -> DataFrame:
    """Keep messages whose value is a JSON object, checking syntax without deserializing it."""
    flagged = with_column_evaluated_once(
        messages, "_is_object", is_json_object(try_decode_utf8("msg_value"))
    )
    return flagged.filter("_is_object").drop("_is_object")


def parse_json_objects(messages: DataFrame) -> DataFrame:
    """Keep messages whose value is a JSON object, parsed into the variant column ``document``."""
    parsed = with_column_evaluated_once(
        messages, "document", parse_variant_object(try_decode_utf8("msg_value"))
    )
    return parsed.filter(F.col("document").isNotNull())


def flatten_payloads(messages: DataFrame, schema: str = PAYLOAD_SCHEMA) -> DataFrame:
    """Flatten each message into its position, its key as ``city`` and the declared leaf fields.

    Columns are named after their paths, e.g. ``main_temp``. An array produces its length, e.g.
    ``weather_count``, and the leaf fields of its first element.
    """
    declared_schema = struct_of(schema)
    leaf_columns = _iter_leaf_columns(F.col("payload"), declared_schema, ())
    return parse_payloads(decode_messages(messages), declared_schema).select(
        *POSITION_COLUMNS, "city", *leaf_columns
    )


def prune_schema(schema: str, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the fields needed to read ``paths``, such as ``weather[0].main``."""
    split_paths = (
        [segment.partition("[")[0] for segment in path.split(".")] for path in paths
    )
    return reduce(
        merge_types,
        (_prune_to_path(struct_of(schema), segments) for segments in split_paths),
        StructType(),
    )


def merge_types(left: DataType, right: DataType) -> DataType:
    """Recursively merge the fields of two types. Shared fields must have matching types."""
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(merge_types(left.elementType, right.elementType))
    if isinstance(left, StructType) and isinstance(right, StructType):
        field_types = {field.name: field.dataType for field in left}
        for field in right:
            field_types[field.name] = merge_types(
                field_types.get(field.name, field.dataType), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    if left != right:
        raise ValueError(
            f"a member is both {left.simpleString()} and {right.simpleString()}"
        )
    return left


def _try_parse(messages: DataFrame, schema: StructType) -> DataFrame:
    parse_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    return with_column_evaluated_once(
        messages,
        "payload",
        parse_strict_json(try_decode_utf8("msg_value"), parse_schema),
    )


def _drop_string_fields(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_drop_string_fields(data_type.elementType))
    if isinstance(data_type, StructType):
        non_string_fields = (
            field for field in data_type if field.dataType != StringType()
        )
        return StructType(
            [
                StructField(f.name, _drop_string_fields(f.dataType))
                for f in non_string_fields
            ]
        )
    return data_type


def _prune_to_path(data_type: DataType, segments: list[str]) -> DataType:
    if not segments:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_to_path(data_type.elementType, segments))
    if not isinstance(data_type, StructType) or segments[0] not in data_type.names:
        raise ValueError(f"the schema has no member {segments[0]!r}")
    return StructType(
        [
            StructField(
                segments[0],
                _prune_to_path(data_type[segments[0]].dataType, segments[1:]),
            )
        ]
    )


def _iter_leaf_columns(
    column: Column, data_type: DataType, path: tuple[str, ...]
) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_columns(
                column[field.name], field.dataType, (*path, field.name)
            )
    elif isinstance(data_type, ArrayType):
        yield F.array_size(column).alias("_".join((*path, "count")))
        yield from _iter_leaf_columns(F.get(column, 0), data_type.elementType, path)
    else:
        yield column.alias("_".join(path))


def _iter_struct_arrays(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, StructType]]:
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, StructType):
            yield from _iter_struct_arrays(data_type, f"{prefix}{field.name}.")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            yield prefix + field.name, data_type.elementType


def _restore_arrays(payload: Column, json_text: Column, schema: StructType) -> Column:
    """Restore arrays that Spark dropped due to a non-object element, nulling only that element."""
    for path, element_schema in _iter_struct_arrays(schema):
        restored = F.coalesce(
            get_nested_field(payload, path),
            _read_elements(json_text, path, element_schema),
        )
        payload = payload.withField(path, restored)
    return payload


def _read_elements(json_text: Column, path: str, element_schema: StructType) -> Column:
    string_array_schema: DataType = ArrayType(StringType())
    for name in reversed(path.split(".")):
        string_array_schema = StructType([StructField(name, string_array_schema)])
    # Strings preserve number formatting; variants distinguish objects from quoted JSON objects.
    return F.zip_with(
        get_nested_field(parse_strict_json(json_text, string_array_schema), path),
        F.try_variant_get(F.try_parse_json(json_text), f"$.{path}", "array<variant>"),
        lambda element_json, element_variant: F.when(
            F.schema_of_variant(element_variant).startswith("OBJECT"),
            parse_strict_json(element_json, element_schema),
        ),
    )
