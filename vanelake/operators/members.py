"""Helpers for flattening arbitrarily named top-level JSON fields into columns."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_distinct_names(df: DataFrame, names: Column) -> list[str]:
    """Collect distinct strings in the ``names`` arrays. Each becomes a column, so expect few."""
    return sorted(name for (name,) in df.select(F.explode(names)).distinct().collect())


def normalize_column_name(name: str) -> str:
    """Return a key shared by all names that Spark resolves to the same column once lowercased."""
    return "".join(c.upper() if len(c.upper()) == 1 else c for c in name.lower())


def unpack_fields(
    df: DataFrame, parsed: Column, names: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Add fields ``names`` of struct ``parsed`` as columns, and also return a field-to-column map.

    Columns are numbered because fields that differ only in case can only be resolved by position.
    """
    columns = {
        name: f"member_{index}" for index, name in enumerate(names, len(df.columns))
    }
    if columns:
        df = df.select("*", F.inline(F.array(parsed)).alias(*columns.values()))
    return df, columns


def coalesce_colliding_fields(
    fields: Mapping[str, Column],
    existing: Iterable[str],
    rename: Callable[[str], str] = str.lower,
) -> dict[str, Column]:
    """Key fields by target column name, reusing the ``existing`` name on a collision.

    If several fields map to one column, the first non-null value in field name order is used.
    """
    names = {normalize_column_name(name): name for name in existing}
    values = defaultdict(list)
    for field in sorted(fields):
        target = rename(field)
        values[names.setdefault(normalize_column_name(target), target)].append(
            fields[field]
        )
    return {name: F.coalesce(*candidates) for name, candidates in values.items()}
