"""Named queries: functions of a session and a folder of tables that return a frame to show."""

from __future__ import annotations

import functools
import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll import sources
from tillroll.operators.frames import cast_decimals_to_double

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans.customers",
    "plans.ingest",
    "plans.models",
    "plans.payments",
    "plans.payroll",
    "plans.quality",
    "plans.reports",
    "plans.sales",
    "streaming",
)
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """List a function under its name, and have it return its exact amounts as doubles."""

    @functools.wraps(function)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return cast_decimals_to_double(function(spark, data_dir))

    _queries[function.__name__] = run
    return run


def all_queries() -> dict[str, Query]:
    """Every named query, sorted by name."""
    for package in _PACKAGES:
        importlib.import_module(f"tillroll.{package}.queries")
    return dict(sorted(_queries.items()))


def equivalent_sql(named: Query) -> str | None:
    """A DuckDB statement with the query's result over the same tables, if SQL can state it.

    A statement may use the views in ``sources/*.sql``, which are put in front of it.
    """
    file = Path(inspect.getfile(inspect.unwrap(named))).with_name(
        f"{named.__name__}.sql"
    )
    if not file.exists():
        return None
    statement = file.read_text(encoding="utf-8")
    views = ",\n".join(
        f"{name} AS (\n{text})"
        for name, text in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {views}\nSELECT * FROM (\n{statement})" if views else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """The shared views that a statement needs, each after those it needs itself."""
    needed: dict[str, str] = {}
    for file in sorted(Path(sources.__file__).parent.glob("*.sql")):
        if re.search(rf"\b(FROM|JOIN) {file.stem}\b", statement):
            text = file.read_text(encoding="utf-8")
            needed |= _resolve_view_dependencies(text) | {file.stem: text}
    return needed
