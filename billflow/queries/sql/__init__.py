"""Reference implementations of the queries in plain DuckDB SQL, used to verify results in tests.

Each `<query>.sql` is a brute-force statement over the input tables. Shared definitions live in
`views/`, and a file declares the ones it depends on with `-- uses: a, b` on its first line.
`name_key(column)` is a macro that lowercases a name and strips its accents.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"
_NAME_KEY_TEMPLATE = (
    r"translate(replace(lower(strip_accents(\1)), 'ß', 'ss'), 'đħłøŧ', 'dhlot')"
)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(query_name: str) -> str:
    """Return a query's SQL with its views inlined as CTEs and `name_key` macros expanded."""
    statement = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    full_sql = f"WITH {ctes}\nFROM (\n{statement})" if ctes else statement
    return re.sub(r"name_key\(([\w.]+)\)", _NAME_KEY_TEMPLATE, full_sql)


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's transitive view dependencies as {name: SQL}, in topological order."""
    first_line = statement.partition("\n")[0]
    view_names = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    views = {}
    for name in map(str.strip, view_names):
        view_sql = (_SQL_DIR / "views" / f"{name}.sql").read_text(encoding="utf-8")
        views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
