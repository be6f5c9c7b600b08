"""Registry for looking up queries and their reference SQL by name.

The statements in `sql/` are in DuckDB's dialect and share no code with the queries, so the tests use
them as an independent check. CTEs used by multiple statements are in `sql/shared/`.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from stowline.queries import (
    destination,
    estimates,
    feed_health,
    identity,
    live,
    quality,
    reports,
    self_match,
    steps,
    volumes,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    self_match,
    live,
    quality,
    volumes,
    destination,
    feed_health,
    reports,
    identity,
    estimates,
    steps,
)
_SQL = files("stowline.queries") / "sql"
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_query_sql(name: str) -> str | None:
    """Load a query's reference SQL, or return None if the query can't be expressed in SQL.

    The SQL is a single statement over views named after the input tables.
    """
    sql_file = _SQL / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return prepend_shared_blocks(sql_file.read_text(encoding="utf-8"))


def prepend_shared_blocks(statement: str) -> str:
    """Prepend the shared CTEs listed in the statement's `-- uses: a, b` line, including transitive dependencies."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for line in _USES.findall(sql):
            for cte_name in line.split(", "):
                body = (_SQL / "shared" / f"{cte_name}.sql").read_text(encoding="utf-8")
                collect_ctes(body)
                ctes.setdefault(cte_name, f"{cte_name} AS (\n{body})")

    collect_ctes(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )
