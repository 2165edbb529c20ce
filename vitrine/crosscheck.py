"""Loader for the reference SQL that tests run in DuckDB to verify query results.

Statements are stored in the `sql` folder of each query's package. `{{package/name}}` includes
another statement as a subquery, whose input can be overridden by a common table expression.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+/\w+)\}\}")


def expand_sql(template: str) -> str:
    """Recursively expand the includes in `template` into subqueries."""
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(match[1])})", template)


def load_sql(name: str) -> str:
    """Load the statement identified by `package/name` and expand its includes."""
    package, statement = name.split("/")
    return expand_sql(
        (files(f"vitrine.{package}") / "sql" / f"{statement}.sql").read_text("utf-8")
    )
