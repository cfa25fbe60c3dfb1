"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package has a ``sql`` directory that defines its queries' expected results for one sample run
time, as simply as possible. The tests compare the Spark results against these statements.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load the SQL that defines query ``name`` over the source tables, with includes expanded."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand_includes(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL definition is named {name!r}")


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` in ``statement`` with that definition, in parentheses."""
    return _INCLUDE.sub(lambda match: f"(\n{load_sql_definition(match[1])})", statement)
