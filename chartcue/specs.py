"""Reference SQL specs for validating query results with DuckDB.

Each package keeps its specs in its `sql` directory, named after the query. They are written for
clarity rather than scale, and assume the default config at the pinned run time. A spec includes
another as a subquery with a `{spec_name}` placeholder.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether the named SQL spec exists. Estimates and predictions have none."""
    return name in _find_sql_files()


def load_sql_spec(name: str) -> str:
    """Load a SQL spec with its subqueries inlined. It reads views named after the source tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda match: f"(\n{load_sql_spec(match[1])})", sql)
