"""Helpers for inspecting Spark results and comparing them against DuckDB."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from vanelake.sources.datasets import SCHEMAS


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in (*SCHEMAS, "legacy_readings"):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(query).to_arrow_table()


def read_records(data_dir: str, dataset_name: str) -> list[dict]:
    """Read a dataset as a list of dicts, for computing expected results in plain Python."""
    return pq.read_table(Path(data_dir, f"{dataset_name}.parquet")).to_pylist()


def parse_json_object(text: str | bytes | None) -> dict | None:
    """Parse a string or UTF-8 bytes as a JSON object, returning None for any other input."""
    try:
        document = json.loads(text.decode() if isinstance(text, bytes) else text or "")
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual, expected = (
        (
            sorted(rows, key=_row_sort_key)
            if isinstance(rows, list)
            else collect_sorted_rows(rows)
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> list[str]:
    """Assert that ``df`` matches the query's columns, types and rows. Return extra column names."""
    expected = run_duckdb_query(data_dir, query)
    expected_columns = expected.schema.names
    assert [name for name in df.columns if name in expected_columns] == expected_columns
    actual = df.toArrow().select(expected_columns)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
    return [name for name in df.columns if name not in expected_columns]


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return value


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.4f}" for value in row if isinstance(value, float)]
    return exact_values, [value is None for value in row], rounded_floats


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
