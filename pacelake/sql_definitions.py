"""Load the DuckDB reference queries that the tests use to cross-check the Spark jobs.

The queries are stored in ``sql`` directories next to the code. ``{{name}}`` expands to the statement in
``name.sql``, and ``{{name: x}}`` to the expression in ``name.sql`` with ``x`` substituted for ``$value``.
"""

import re
from functools import cache
from pathlib import Path

_INNERMOST_INCLUDE = re.compile(r"\{\{(\w+)(?:: ((?:(?!\{\{).)*?))?\}\}", re.DOTALL)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the named SQL statement with all includes expanded."""
    return expand_sql(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    def expand_include(match: re.Match) -> str:
        return "(" + load_sql(match[1]).strip().replace("$value", f"({match[2]})") + ")"

    while _INNERMOST_INCLUDE.search(sql):
        sql = _INNERMOST_INCLUDE.sub(expand_include, sql)
    return sql
