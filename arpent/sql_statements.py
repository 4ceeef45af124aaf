"""Load the ``.sql`` files that reproduce job results in DuckDB SQL."""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists in the package."""
    return name in _find_statement_files()


def load_statement(name: str) -> str:
    """Read ``<name>.sql``, recursively expanding each ``{{other}}`` include into a subquery."""
    sql = _find_statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
