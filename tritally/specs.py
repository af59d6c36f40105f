"""Reference SQL that specifies each query's expected result, stored in a `sql` folder next to the query's code.

The specs are written for DuckDB over views named after the stored tables. Jobs never run them; tests
compare each Spark result against its spec. A `{{name}}` placeholder includes another spec as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_spec(name: str) -> str:
    """Load the named SQL spec and recursively expand its includes."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(
            f"Expected one SQL statement called {name!r}, found {len(paths)}."
        )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_spec(match[1])})",
        paths[0].read_text(encoding="utf-8"),
    )
