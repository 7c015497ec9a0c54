"""Single-node DuckDB SQL reference queries, used to verify the Spark results.

Each ``sql/<query>.sql`` defines one query. Use ``${name}`` to include another query or a ``sql/parts`` fragment.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load the SQL for a query or shared fragment, recursively expanding its includes."""
    file = _SQL_DIR / f"{name}.sql"
    template = (
        file if file.is_file() else _SQL_DIR / "parts" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_sql(match[1])}", template)
