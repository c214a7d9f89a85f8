"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    doc _doc _result _found _salt _turn _copy bucket word id start kind weight fold
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\0\0 \0",
    "😀 é ß 日本語",
    "a b c d",
    "12 34",
]

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo pel".split(),
    "bb": "sch ung ei zä ber tz ach kü".split(),
    "cc": "да ни ко ру ле ми ст ов".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of random words built from the syllables of ``lang``."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)) + "."


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs assigned from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def add_conflicting_columns(df, *output_columns):
    """Add columns whose names may collide with an operator's intermediate or output columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *output_columns, "a.b"]}
    )


def kept_clashes(row) -> bool:
    """Return whether the default columns from ``add_conflicting_columns`` are unchanged."""
    return all(row[name] == "mine" for name in [*CONFLICTING_COLUMNS, "a.b"])


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql_file, data_dir: str, table_name: str) -> Counter:
    """Run a SQL file in DuckDB against one table in ``data_dir`` and return a multiset of rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return to_multiset(connection.sql(sql_file.read_text("utf-8")).fetchall())


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def is_native_plan(df) -> bool:
    """Return whether the physical plan is free of Python operators."""
    return not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
