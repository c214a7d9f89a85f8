"""Load JSON payloads into a table with schema inference and evolution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from vanelake.functions.columns import quoted_column
from vanelake.functions.documents import parse_json_fields
from vanelake.operators.members import (
    collect_distinct_names,
    coalesce_colliding_fields,
    unpack_fields,
)
from vanelake.operators.parsing import filter_json_objects
from vanelake.session import session_settings
from vanelake.sinks.tables import Table

_FIRST_SEEN_PREFIX = "first seen in load "

# A table needs at least one column, even if all its payloads so far are empty objects.
_PLACEHOLDER_FIELD = "_no_members"

_VARIANT_SETTINGS = {
    # Avoid losing a value when one of its nested objects has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": True,
    # Shredding variants into typed columns would make each file's layout depend on its first rows.
    "spark.sql.variant.writeShredding.enabled": False,
}


def load_payloads(messages: DataFrame, table: Table, load_number: int) -> None:
    """Append one row per JSON object, creating the table or adding columns as needed.

    Each top-level field becomes a column with a lowercase name. Fields that differ only in case
    are coalesced to the first non-null value. Columns are variants, so later loads can contain
    values of any type, size or nesting depth. Query them with syntax such as
    ``main:temp::double``. ORC does not support variants, so it stores them as strings.
    """
    spark = messages.sparkSession
    payloads = filter_json_objects(messages).select(
        F.col("msg_value").cast("string").alias("json_value")
    )
    field_names = collect_distinct_names(payloads, F.json_object_keys("json_value"))
    parsed = parse_json_fields("json_value", field_names, VariantType())
    payloads, field_columns = unpack_fields(payloads, parsed, field_names)

    def to_storage_value(column: str) -> Column:
        variant = F.when(~F.is_variant_null(column), F.col(column))
        return variant.cast("string") if table.format == "orc" else variant

    existing_columns = table.read(spark).columns if table.exists(spark) else []
    values = coalesce_colliding_fields(
        {name: to_storage_value(column) for name, column in field_columns.items()},
        existing_columns,
    )
    column_metadata = {"comment": f"{_FIRST_SEEN_PREFIX}{load_number}"}
    columns = [
        value.alias(name, metadata=column_metadata) for name, value in values.items()
    ]
    placeholder = (
        F.lit(None).alias(existing_columns[0])
        if existing_columns
        else F.lit(True).alias(_PLACEHOLDER_FIELD)
    )
    with session_settings(spark, _VARIANT_SETTINGS):
        table.append(payloads.select(columns or placeholder))


def column_report(spark: SparkSession, table: Table) -> DataFrame:
    """Report the load that added each payload column, its non-null count and the total row count."""
    payloads = table.read(spark)
    column_stats = [
        F.struct(
            F.lit(field.name),
            F.lit(int(field.metadata["comment"].removeprefix(_FIRST_SEEN_PREFIX))),
            F.count(quoted_column(field.name)),
            F.count("*"),
        )
        for field in payloads.schema
        if field.metadata.get("comment", "").startswith(_FIRST_SEEN_PREFIX)
    ]
    stats_schema = "column_name: string, first_load: int, non_null_rows: bigint, table_rows: bigint"
    report = payloads.groupBy().agg(
        F.array(*column_stats).cast(f"array<struct<{stats_schema}>>").alias("entries")
    )
    return report.select(F.inline("entries"))
