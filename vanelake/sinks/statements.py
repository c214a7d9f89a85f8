"""Helpers for SQL statements that contain identifiers and values derived from the data."""

from pyspark.sql import DataFrame, SparkSession

from vanelake.session import session_settings


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_statement(spark: SparkSession, statement: str, **dataframes: DataFrame) -> None:
    """Run SQL without variable substitution, so ``${env:...}`` from a payload is not expanded."""
    with session_settings(spark, {"spark.sql.variable.substitute": False}):
        spark.sql(statement, **dataframes)
