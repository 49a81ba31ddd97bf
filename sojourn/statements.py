"""Reference SQL for the named queries, used to verify their results in DuckDB.

Each package stores its statements in a `sql` folder. They reference the input tables by
name and assume the default settings. A `${name}` placeholder expands to the statement of that
name, as a subquery, or to one of the `CONSTANTS`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template

from sojourn.rules import EXCLUDED_DESTINATIONS

CONSTANTS = {"EXCLUDED_DESTINATIONS": " ".join(EXCLUDED_DESTINATIONS)}


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_statement(name: str) -> str:
    """Render a SQL statement, recursively inlining its dependencies as subqueries."""
    template = Template(statement_files()[name].read_text(encoding="utf-8"))
    dependencies = set(template.get_identifiers()) - set(CONSTANTS)
    return template.substitute(
        CONSTANTS, **{dep: f"(\n{render_statement(dep)})" for dep in dependencies}
    )
