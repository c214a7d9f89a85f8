"""Look up plans and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "collection",
    "ingest",
    "payloads",
    "lookups",
    "upkeep",
    "monitoring",
    "quality",
    "weather",
    "live",
    "learning",
    "steps",
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    modules = (import_module(f"{__package__}.{area}.queries") for area in AREAS)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_for(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has no exact SQL equivalent.

    Nondeterministic columns, such as wall-clock times and file sizes, are omitted. Any shared views
    in ``views/`` that the query references are prepended as CTEs. The queries are for testing, so
    they exist only in the source tree and are not installed with the package.
    """
    sql_path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    if not sql_path.is_file():
        return None
    statement = sql_path.read_text("utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _get_required_views(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _get_required_views(statement: str) -> dict[str, str]:
    required_views = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        view_path = Path(__file__).parent / "views" / f"{name}.sql"
        if view_path.is_file():
            view_sql = view_path.read_text("utf-8")
            required_views |= _get_required_views(view_sql) | {name: view_sql}
    return required_views
