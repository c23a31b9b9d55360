"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each package keeps its statements in its ``sql`` folder. They are deliberately naive (for example,
balances use day-by-day recursion) so that they share no algorithm with the Spark code.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> frozenset[str]:
    """Return the names of all SQL statements."""
    return frozenset(_SQL_FILES)


def definition(name: str) -> str:
    """Return the named SQL statement, with each ``{{other}}`` placeholder expanded to that statement as a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{definition(match[1])}\n)", sql)
