"""Column expressions for JSON strings and parsed payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from vanelake.functions.columns import ColumnOrName, as_column
from vanelake.schemas import INGESTION_TIMESTAMP_COLUMN

# Struct field that captures the raw text of a document that could not be fully parsed.
CORRUPT_RECORD_COLUMN = "__unconverted__"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Splits JSON into tokens: strings, brackets, commas and the text between them.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],]|[^"{}\[\],]++'

# Matches the quoted ingestion timestamp key, allowing any character to be Unicode-escaped.
_TIMESTAMP_KEY_PATTERN = (
    r'\A"'
    + "".join(rf"({c}|\\u(?i:{ord(c):04x}))" for c in INGESTION_TIMESTAMP_COLUMN)
    + r'"\z'
)


def parse_strict_json(text: ColumnOrName, schema: DataType) -> Column:
    """Parse standard JSON with the given schema. Fields of the wrong type become null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_fields(
    text: ColumnOrName,
    field_names: Sequence[str],
    data_type: DataType,
    also: Sequence[StructField] = (),
) -> Column:
    """Parse arbitrary top-level ``field_names`` as ``data_type``, followed by the fields in ``also``."""
    schema = StructType(
        [*(StructField(name, data_type) for name in field_names), *also]
    )
    unused_name = "_" * (max(map(len, schema.names), default=0) + 1)
    return F.from_json(
        text, schema, _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": unused_name}
    )


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is valid JSON of any type. Never returns null."""
    return F.try_parse_json(text).isNotNull()


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is a JSON object, including an empty one. Never returns null."""
    # A schema with no data fields validates the syntax without materialising any values.
    parsed = parse_strict_json(
        text, StructType([StructField(CORRUPT_RECORD_COLUMN, StringType())])
    )
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    )


def is_nonempty_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is a JSON object with at least one field. Never returns null."""
    return as_column(text).rlike(r'\A\s*\{\s*"') & is_json(text)


def parse_variant_object(text: ColumnOrName) -> Column:
    """Parse a JSON object as a schemaless variant, returning null for any other input."""
    text = as_column(text)
    return F.when(text.startswith("{") | text.rlike(r"\A\s+\{"), F.try_parse_json(text))


def get_json_number(document: ColumnOrName, path: str) -> Column:
    """Return the number at ``path`` in a variant, or null for other types, including quoted numbers."""
    value = F.try_variant_get(document, path, "variant")
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(is_number, value.try_cast("double"))


def get_json_string(document: ColumnOrName, path: str) -> Column:
    """Return the string at ``path`` in a variant, or null for other types."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def get_json_boolean(document: ColumnOrName, path: str) -> Column:
    """Return the boolean at ``path`` in a variant, or null for other types."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def get_nested_field(payload: ColumnOrName, path: str) -> Column:
    """Extract the value at a path such as ``weather[0].description`` from a parsed payload.

    Returns null if a parent is null or an array index is out of bounds.
    """
    value = as_column(payload)
    for segment in path.split("."):
        name, *indexes = segment.replace("]", "").split("[")
        value = value[name]
        for index in indexes:
            value = F.get(value, int(index))
    return value


def set_json_timestamp(
    body: ColumnOrName, timestamp_ms: ColumnOrName | None = None
) -> Column:
    """Set a non-empty JSON object's ingestion timestamp to ``timestamp_ms`` (default: current time).

    An existing value is replaced in place; otherwise the field is inserted after the opening
    brace. The rest of the response text is preserved.
    """
    body = as_column(body)
    timestamp_ms = (
        F.unix_millis(F.current_timestamp())
        if timestamp_ms is None
        else as_column(timestamp_ms)
    )
    body_with_timestamp = F.concat(
        F.lit(f'{{"{INGESTION_TIMESTAMP_COLUMN}": '),
        timestamp_ms.cast("string"),
        F.lit(", "),
        F.substr(body, F.instr(body, "{") + 1),
    )
    # A substring search is much cheaper than parsing and can only miss a Unicode-escaped key.
    may_have_timestamp = body.contains(INGESTION_TIMESTAMP_COLUMN) | body.contains(
        "\\u00"
    )
    has_timestamp = may_have_timestamp & F.array_contains(
        F.json_object_keys(body), INGESTION_TIMESTAMP_COLUMN
    )
    return F.when(has_timestamp, _replace_json_timestamp(body, timestamp_ms)).otherwise(
        body_with_timestamp
    )


def _replace_json_timestamp(body: Column, timestamp_ms: Column) -> Column:
    """Scan the JSON tokens to locate and replace the top-level ingestion timestamp value."""

    def build_state(
        offset: Column, depth: Column, after_key: Column, start: Column, end: Column
    ) -> Column:
        fields = {
            "at": offset,
            "depth": depth,
            "named": after_key,
            "start": start,
            "end": end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def scan_token(state: Column, token: Column) -> Column:
        offset = state["at"]
        is_top_level = state["depth"] == 1
        is_value_start = state["named"] & token.contains(":")
        is_value_end = is_top_level & state["start"].isNotNull() & token.isin(",", "}")
        return build_state(
            offset + F.length(token),
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int"),
            is_top_level & token.rlike(_TIMESTAMP_KEY_PATTERN),
            F.coalesce(state["start"], F.when(is_value_start, offset)),
            F.coalesce(state["end"], F.when(is_value_end, offset)),
        )

    def replace_value(state: Column) -> Column:
        suffix = F.substr(body, state["end"] + 1)
        return F.concat(
            F.left(body, state["start"]),
            F.lit(": "),
            timestamp_ms.cast("string"),
            suffix,
        )

    null_offset = F.lit(None).cast("int")
    initial_state = build_state(
        F.lit(0), F.lit(0), F.lit(False), null_offset, null_offset
    )
    return F.aggregate(
        F.regexp_extract_all(body, F.lit(_JSON_TOKEN_PATTERN), 0),
        initial_state,
        scan_token,
        replace_value,
    )
