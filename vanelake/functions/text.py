"""Conversions between message bytes and text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vanelake.functions.columns import ColumnOrName, as_column


def try_decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes."""
    return as_column(text).cast("binary")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def mentions(text: ColumnOrName, word: str) -> Column:
    """Check whether the text contains the ASCII ``word``, ignoring case. Returns null for null input."""
    return as_column(text).rlike(f"(?i){re.escape(word)}")


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a null-safe SHA-256 hash of the columns' bytes.

    Matching messages on this 32-byte hash keeps their payloads out of the shuffle. Each value is
    length-prefixed so that the same bytes split differently across columns do not collide.
    """
    encoded_parts = []
    for value in map(utf8_bytes, columns):
        length_prefix = utf8_bytes(F.concat(F.length(value).cast("string"), F.lit(":")))
        encoded_parts += [
            F.coalesce(length_prefix, F.lit(b"null:")),
            F.coalesce(value, F.lit(b"")),
        ]
    return F.unhex(F.sha2(F.concat(*encoded_parts), 256))
