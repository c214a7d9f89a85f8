"""Parse payloads whose numbers were sent as quoted strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from vanelake.functions.documents import CORRUPT_RECORD_COLUMN, parse_strict_json
from vanelake.functions.text import try_decode_utf8
from vanelake.operators.parsing import with_column_evaluated_once
from vanelake.schemas import PAYLOAD_SCHEMA, struct_of

# JSON syntax for integers and for numbers in general.
_INTEGER_PATTERN = r"\A-?(0|[1-9][0-9]*)\z"
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def unquote_numbers(messages: DataFrame, schema: str = PAYLOAD_SCHEMA) -> DataFrame:
    """Add ``payload``, casting strings that are valid JSON numbers to their declared types.

    The payload is null if it still does not match ``schema``. Padding, units and decimal commas are
    not repaired, because that would require guessing the intended value.
    """
    declared_schema = struct_of(schema)
    lenient_schema = StructType(
        [
            *_numeric_types_to_string(declared_schema),
            StructField(CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    parsed = with_column_evaluated_once(
        messages,
        "payload",
        parse_strict_json(try_decode_utf8("msg_value"), lenient_schema),
    )
    string_payload = F.col("payload")
    is_valid = string_payload[
        CORRUPT_RECORD_COLUMN
    ].isNull() & _has_valid_numeric_strings(string_payload, declared_schema)
    repaired = F.when(
        is_valid,
        string_payload.dropFields(CORRUPT_RECORD_COLUMN).try_cast(declared_schema),
    )
    return with_column_evaluated_once(parsed, "payload", repaired)


def _numeric_types_to_string(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _numeric_types_to_string(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_numeric_types_to_string(data_type.elementType))
    return StringType() if isinstance(data_type, NumericType) else data_type


def _has_valid_numeric_strings(column: Column, data_type: DataType) -> Column:
    """Check recursively that each numeric field is null or a valid number of its declared type."""
    is_valid = F.lit(True)
    if isinstance(data_type, StructType):
        for field in data_type:
            is_valid &= _has_valid_numeric_strings(column[field.name], field.dataType)
    elif isinstance(data_type, ArrayType):
        is_valid = F.forall(
            column,
            lambda element: _has_valid_numeric_strings(element, data_type.elementType),
        )
    elif isinstance(data_type, IntegralType):
        is_valid = (
            column.rlike(_INTEGER_PATTERN) & column.try_cast(data_type).isNotNull()
        )
    elif isinstance(data_type, NumericType):
        is_valid = column.rlike(_NUMBER_PATTERN)
    return column.isNull() | is_valid
