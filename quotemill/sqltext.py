"""Reference SQL for the queries, which the tests run in DuckDB and compare with Spark's results.

The SQL for `package.queries.name` is in `package/sql/name.sql`. A `$fragment` placeholder expands
to the shared SQL in `quotemill/sql/fragment.sql`.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return _expand_includes(sql_file) if sql_file.is_file() else None


def _expand_includes(sql_file) -> str:
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: _expand_includes(files(__package__) / "sql" / f"{match[1]}.sql"),
        sql_file.read_text(encoding="utf-8").strip(),
    )
