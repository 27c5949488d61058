"""Reference implementations of the queries in DuckDB SQL, used to validate their results.

A query's reference SQL is in ``sql/<function name>.sql`` next to its module. It reads the raw tables by name
and may use the common table expressions (CTEs) in ``sql/common.sql``. It omits surrogate keys because their
values are arbitrary.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_COMMON_SQL_PATH = Path(__file__).parent / "sql" / "common.sql"


def load_expected_sql(query: Callable) -> str | None:
    """Load a query's reference SQL with the CTEs it needs, or return None if it has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_common_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on.

    Shared CTEs are separated by blank lines, and each must follow its dependencies. Any blank-line-separated
    blocks before the statement itself are CTEs that override raw tables, so they are placed first.
    """
    *override_ctes, statement = statement.split("\n\n")
    required_ctes: list[str] = []
    for cte in reversed(
        _COMMON_SQL_PATH.read_text(encoding="utf-8").strip().split("\n\n")
    ):
        name = re.search(r"^(\w+) AS", cte, re.MULTILINE)[1]
        if re.search(rf"\b{name}\b", "\n".join([statement, *required_ctes])):
            required_ctes.insert(0, cte)
    return (
        "WITH "
        + ",\n".join(override_ctes + required_ctes)
        + f"\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )
