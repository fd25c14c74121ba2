"""Reference SQL queries, in DuckDB's dialect, that define the expected output of each job.

Each query lives in the ``sql`` directory next to its job and is written for clarity rather than scale. The
tests compare job output against them. A ``{{name}}`` placeholder expands to the named query as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_find_sql_files())


def load_query(name: str) -> str:
    """Load a query and expand its placeholders. It reads from views named after the raw tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_query(match[1])}\n)",
        _find_sql_files()[name].read_text().strip(),
    )
