"""Loader for the DuckDB SQL reference implementations of the Spark jobs.

Each package stores its statements in its `sql` directory. They favor simplicity over scalability,
which makes them an independent check on the Spark code: the tests run both and compare the
results. A statement can include another as a subquery with a `$name` placeholder.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the SQL statement `name`. It expects tables to be registered under their own names."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one statement called {name!r}, found {len(paths)}")
    return expand_references(paths[0].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with the referenced statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
