"""Schema inference for JSON documents.

Each document is reduced to its shape, the schema string Spark reports for it. Shapes are
deduplicated before the shuffle, and only the distinct ones are parsed into fields.

A field's ``trail`` lists its path segments: ``[".weather", "[]", ".id"]`` for ``weather[].id``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.functions.columns import AggFunction, build_aggregations
from vanelake.operators.parsing import with_column_evaluated_once
from vanelake.session import session_settings
from vanelake.storage import materialize

ARRAY_ELEMENT = "[]"

# Example shape: OBJECT<name: STRING, rain: OBJECT<`1h`: DECIMAL(2,1)>, zones: ARRAY<BIGINT>>.
_SCHEMA_TOKEN_PATTERN = r"(?:(?:(?:`[^`]*+`)++|\w++): )?[A-Z]++<?|>"
_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "VOID": "null",
    "VARIANT": "mixed",
}

# Without this, Spark treats {"A": 1} and {"a": 1} in one array as having the same field.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": True}


def count_shapes(
    documents: DataFrame, metrics: Mapping[str, AggFunction] | None = None
) -> DataFrame:
    """Return the row count ``n`` and ``metrics`` per ``shape`` of the variant column ``document``."""

    def aggregate_by_shape(df: DataFrame, shape: Column) -> DataFrame:
        shapes_df = with_column_evaluated_once(df, "shape", shape)
        return shapes_df.groupBy("shape").agg(
            *build_aggregations({"n": F.sum, **(metrics or {})})
        )

    counts = aggregate_by_shape(
        documents.withColumn("n", F.lit(1)), F.schema_of_variant("document")
    )
    # Decimal precision and scale inflate the number of shapes, but are too slow to strip per row.
    return aggregate_by_shape(
        counts, F.regexp_replace("shape", r"(`[^`]*+`)|\(\d+,\d+\)", "$1")
    )


def extract_shape_fields(shape_col: str) -> Column:
    """Return all fields below a shape's root as an array of (``trail``, ``kind``) structs."""

    def parse_token(acc: Column, token: Column) -> Column:
        parents, fields = acc["parents"], acc["found"]
        segments = F.array_append(parents, _parse_path_segment(token))
        is_closing = token == ">"
        return F.struct(
            F.when(is_closing, F.slice(parents, 1, F.size(parents) - 1))
            .when(token.endswith("<"), segments)
            .otherwise(parents)
            .alias("parents"),
            F.when(is_closing, fields)
            .otherwise(
                F.array_append(
                    fields, F.struct(segments.alias("trail"), _parse_type(token))
                )
            )
            .alias("found"),
        )

    tokens = F.regexp_extract_all(shape_col, F.lit(_SCHEMA_TOKEN_PATTERN), 0)
    initial_state = F.struct(
        F.array().cast("array<string>").alias("parents"),
        F.array()
        .cast("array<struct<trail: array<string>, kind: string>>")
        .alias("found"),
    )
    return F.aggregate(
        F.slice(tokens, 2, F.size(tokens) - 2), initial_state, parse_token
    )["found"]


def format_path(segments: Column) -> Column:
    """Join path segments into a path string."""
    return F.substr(F.array_join(segments, ""), F.lit(2))


def infer_paths(documents: DataFrame) -> DataFrame:
    """Infer a common ``data_type`` for every ``path`` in the variant column ``document``.

    Integers are ``bigint``, widened to ``double`` if any value is fractional. Paths with mixed
    types or only nulls fall back to ``string``. Descendants of a mixed-type path are omitted.
    """
    with session_settings(documents.sparkSession, _CASE_SENSITIVE_CONF):
        fields = materialize(_explode_fields(documents).distinct())
    segments = F.col("trail")
    types = fields.groupBy(format_path(segments).alias("path")).agg(_common_type())
    parents = F.transform(
        segments, lambda _, depth: format_path(F.slice(segments, 1, depth))
    )
    ancestors = fields.select(
        format_path(segments).alias("path"),
        F.explode(F.slice(parents, 2, F.size(segments))).alias("parent"),
    )
    mixed_paths = types.filter(F.col("kind") == "mixed").select(
        F.col("path").alias("parent")
    )
    pruned = types.join(
        ancestors.join(mixed_paths, "parent", "left_semi"), "path", "left_anti"
    )
    needs_fallback = F.col("kind").isin("mixed", "null")
    return pruned.select(
        "path",
        F.when(needs_fallback, "string").otherwise(F.col("kind")).alias("data_type"),
    )


def _explode_fields(documents: DataFrame) -> DataFrame:
    return count_shapes(documents).select(F.inline(extract_shape_fields("shape")))


def _common_type() -> Column:
    types = F.array_sort(F.array_remove(F.collect_set("kind"), "null"))
    return (
        F.when(F.size(types) <= 1, F.coalesce(F.get(types, 0), F.lit("null")))
        .when(types == F.lit(["bigint", "double"]), "double")
        .otherwise("mixed")
        .alias("kind")
    )


def _parse_path_segment(token: Column) -> Column:
    name = F.regexp_extract(token, r"(?s)\A(`?)(.*)\1: [A-Z]+<?\z", 2)
    unquoted = F.replace(name, F.lit("``"), F.lit("`"))
    return F.when(token.contains(":"), F.concat(F.lit("."), unquoted)).otherwise(
        ARRAY_ELEMENT
    )


def _parse_type(token: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(name) for pair in _TYPE_NAMES.items() for name in pair)
    )
    return type_map[F.regexp_extract(token, r"([A-Z]+)<?\z", 1)].alias("kind")
