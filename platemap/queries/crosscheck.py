"""Independent DuckDB SQL reference implementations of the built-in queries.

``sql/<name>.sql`` computes the expected result of the query with that name by brute force, using
views named after the input tables. The tests compare each query with its reference SQL. WKT
columns are excluded because their text representation can vary.

The files are templates: ``{other}`` includes another file as a subquery, and ``{snippet(a; b)}``
inlines a file's text with the arguments substituted for ``$1`` and ``$2``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(name: str, *args: str) -> str:
    """Render the SQL template ``name``, substituting ``args`` and expanding includes."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    sql = re.sub(r"\$(\d)", lambda m: args[int(m[1]) - 1], path.read_text("utf-8"))
    sql = re.sub(
        r"\{(\w+)\((.*?)\)\}", lambda m: render_sql(m[1], *m[2].split("; ")), sql
    )
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"(\n{render_sql(m[1])})", sql)
