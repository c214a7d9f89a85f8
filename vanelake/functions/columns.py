"""Helpers for column references, multi-column aggregation and row size estimation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType, TimestampType

ColumnOrName = Column | str

# An aggregate function that can also merge its own partial results: min, max or sum.
AggFunction = Callable[[ColumnOrName], Column]


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def build_aggregations(agg_funcs: Mapping[str, AggFunction]) -> list[Column]:
    """Build one aggregate expression per column, aliased to the original column name."""
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed bytes per row for the columns in ``schema``."""
    size = F.lit(8 * len(schema)).cast("long")
    for field in schema:
        if not isinstance(field.dataType, NumericType | BooleanType | TimestampType):
            size += F.zeroifnull(
                F.octet_length(quoted_column(field.name).cast("string"))
            )
    return size
