"""Reference SQL definitions (DuckDB dialect) for the queries with exact results.

They favour readability over performance, and the tests validate each query against its definition. A definition lives
in ``sql/<query name>.sql`` in the query's package and may use the named relations in ``common_relations.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's self-contained SQL over views named after the input tables, or None if it has no definition."""
    query_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    if not query_file.is_file():
        return None
    common_file = files("tagtide") / "common_relations.sql"
    return f"{common_file.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query_file.read_text(encoding='utf-8')})"
