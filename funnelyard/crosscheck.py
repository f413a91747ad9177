"""Independent DuckDB SQL implementations of the queries, used to cross-check the Spark results.

A query's SQL, if it has any, lives in `sql/<function name>.sql` next to its module. It references the source
tables by name and may use the CTEs defined in `common_tables.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

COMMON_TABLES_PATH = Path(__file__).with_name("common_tables.sql")


def build_crosscheck_sql(query: Callable) -> str | None:
    """Return a self-contained SQL statement that computes the query's result, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    return f"{COMMON_TABLES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
