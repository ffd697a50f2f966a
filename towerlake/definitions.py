"""Reference SQL definitions of the queries, used to verify the Spark jobs against an independent engine.

Definitions are stored in each package's ``sql`` folder, use the DuckDB dialect and query views named after the
snapshot's tables. A ``{{name}}`` placeholder includes another definition.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates, samples and fitted models have none."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a query's SQL, recursively expanding its includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_definition(match[1])}", sql)
