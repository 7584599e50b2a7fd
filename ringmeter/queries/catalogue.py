"""Registry of queries by name, with reference SQL for most of them."""

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from ringmeter.queries import (
    agents,
    callers,
    ingest,
    live,
    metrics,
    predictions,
    queues,
    roster,
    services,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        roster,
        metrics,
        live,
        queues,
        agents,
        callers,
        predictions,
        services,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL over the input tables, or None if it cannot be expressed in SQL.

    The SQL favors clarity over scalability. ``$name`` placeholders expand recursively to ``sql/shared/name.sql``.
    """
    sql_dir = resources.files(__package__) / "sql"
    if not (sql_dir / f"{name}.sql").is_file():
        return None
    fragments = {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in (sql_dir / "shared").iterdir()
    }
    sql = (sql_dir / f"{name}.sql").read_text("utf-8")
    while (expanded := Template(sql).safe_substitute(fragments)) != sql:
        sql = expanded
    return sql
