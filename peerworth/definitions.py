"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each ``<name>.sql`` file in this package defines one result, favoring simplicity over
scalability. A ``${other}`` placeholder expands to another definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def list_definition_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_load_definitions())


def get_definition(name: str) -> str:
    """Return the named query over the input tables, with placeholders expanded recursively."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{get_definition(match[1])}\n)",
        _load_definitions()[name],
    )
