"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.session import session_settings
from vanelake.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the named column as a string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression used inside an array function is otherwise re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def slice_bytes(content: Column, start: Column, end: Column) -> Column:
    """Return the text between two UTF-8 byte offsets, avoiding the scan character offsets need."""
    return F.substring(
        content, (start + 1).cast("int"), (end - start).cast("int")
    ).cast("string")


def text_outside_ranges(content: Column, starts: Column, ends: Column) -> Column:
    """Return the text fragments outside the given byte ranges, which may overlap or be adjacent."""

    def extract_gaps(content: Column) -> Column:
        def slice_gap(end: Column, start: Column) -> Column:
            return F.when(
                end < start, slice_bytes(content, F.greatest(end, F.lit(0)), start)
            )

        # With starts and ends sorted independently, an end precedes the next start only at a gap.
        sorted_ends = F.concat(F.array(F.lit(-1)), F.sort_array(ends))
        sorted_starts = F.concat(F.sort_array(starts), F.array(F.length(content) + 1))
        return F.array_compact(F.zip_with(sorted_ends, sorted_starts, slice_gap))

    return let(content.cast("binary"), extract_gaps)


def document_key() -> Column:
    """Build a deterministic document key that tolerates null or duplicate ids.

    Rows with the same id and text share a key. If the id is null, ``check`` is negative.
    """
    doc_id = F.col("doc_id").cast("long")
    text = text_or_empty()
    return F.struct(
        F.coalesce(doc_id, F.xxhash64(text)).alias("id"),
        F.when(doc_id.isNull(), -1)
        .otherwise(F.hash(text).bitwiseAND(2**31 - 1))
        .alias("check"),
    )


def document_id(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.when(key["check"] >= 0, key["id"])


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column, replacing any with the same name."""
    temp_col = unique_column_name(rows, "_result")
    rows = rows.withColumn(temp_col, result)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame, key: Column, results: DataFrame
) -> DataFrame:
    """Left join ``results`` onto ``docs``, matching ``key`` to the unique ``doc`` column.

    The results are materialized first, so the optimizer knows their size and can split partitions
    skewed by heavily duplicated rows.
    """
    join_key = unique_column_name(docs, "_doc")
    temp_col = unique_column_name(docs, "_found")
    values = F.struct(*(name for name in results.columns if name != "doc"))
    lookup = store(results).select(F.col("doc").alias(join_key), values.alias(temp_col))
    # Computing the join key as its own column avoids shuffling text that is unused downstream.
    joined = docs.withColumn(join_key, key).join(lookup, join_key, "left")
    return with_fields(joined, F.col(temp_col)).drop(join_key, temp_col)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up its shuffle files on the executors."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    with session_settings(rows.sparkSession, settings):
        return materialize(rows)
