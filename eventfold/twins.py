"""Reference SQL: plain DuckDB implementations of the queries, used to test their results.

A query's reference SQL is in `sql/<function name>.sql` next to its module. A `$name` placeholder
expands to the common table expressions in `plans/sql/<name>.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql"


def get_reference_sql(query: Callable, suffix: str = "") -> str | None:
    """Return the query's reference SQL, if any. Approximate queries use the suffix `_exact`."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}{suffix}.sql"
    if not path.exists():
        return None
    shared_ctes = {
        sql_file.stem: sql_file.read_text("utf-8").strip()
        for sql_file in _SHARED_SQL_DIR.glob("*.sql")
    }
    return Template(path.read_text("utf-8")).safe_substitute(shared_ctes)
