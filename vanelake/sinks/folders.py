"""Encoding for partition values that are not safe to use in directory names.

Directory names have a length limit and cannot contain NUL. An unsafe value is replaced by its
digest, and the original is stored in a companion data column that is null for all other rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_PREFIX = "_exact_"

_DIGEST_PREFIX = "sha256-"

# The maximum directory name length on HDFS and local disks, the characters that Spark escapes as
# %XX, and the directory name it uses for null partition values.
_MAX_DIR_NAME_BYTES = 255
_ESCAPED_PATH_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def encode_partition_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Hash unsafe values in the string partition ``columns``, keeping originals in companion columns."""
    for name in columns:
        df = df.withColumn(
            EXACT_PREFIX + name, F.when(~_is_safe_partition_value(name), F.col(name))
        )
        df = df.withColumn(name, F.coalesce(_digest(EXACT_PREFIX + name), name))
    return df


def decode_partition_values(df: DataFrame) -> DataFrame:
    """Reverse ``encode_partition_values`` while preserving partition pruning on the original value.

    Plain and hashed partitions are scanned separately. The digest predicate is true for all hashed
    rows, but lets the optimizer turn an equality filter on the value into a partition filter.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    for exact_col in string_cols:
        name = exact_col.removeprefix(EXACT_PREFIX)
        if name != exact_col and name in string_cols:
            is_hashed = F.col(name).startswith(_DIGEST_PREFIX)
            plain_df = df.filter(F.col(name).isNull() | ~is_hashed)
            hashed_df = df.filter(is_hashed & (F.col(name) == _digest(exact_col)))
            df = plain_df.union(hashed_df.withColumn(name, F.col(exact_col))).drop(
                exact_col
            )
    return df


def _digest(column: str) -> Column:
    return F.concat(F.lit(_DIGEST_PREFIX), F.sha2(column, 256))


def _is_safe_partition_value(column: str) -> Column:
    value = F.col(column)
    max_value_bytes = _MAX_DIR_NAME_BYTES - len(f"{column}=")
    size = F.octet_length(value)
    escaped_size = size + 2 * F.regexp_count(value, F.lit(_ESCAPED_PATH_CHARS_PATTERN))
    is_within_limit = (size <= max_value_bytes // 3) | (escaped_size <= max_value_bytes)
    is_reserved = value.startswith(_DIGEST_PREFIX) | (value == HIVE_DEFAULT_PARTITION)
    return (
        is_within_limit & F.is_valid_utf8(value) & ~value.contains("\0") & ~is_reserved
    )
