"""Reference SQL definitions for the queries that have a single exact result.

Each is stored next to its query as NAME.sql, in the DuckDB dialect, and favours clarity over scalability. The tests
validate the Spark jobs against them. A definition can reference another as {{NAME}} to use it as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Return the SQL definition of `name`, with referenced definitions inlined as subqueries."""
    path = next(_PACKAGE_DIR.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"{name} has no SQL definition")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
