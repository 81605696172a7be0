"""Reference SQL for the named queries, in DuckDB's dialect.

The statements live in each package's ``sql`` directory. They favor readability over speed, and
the tests validate the Spark results against them. They rely on DuckDB sorting nulls last in
either direction.

A statement declares its dependencies in a line such as ``-- uses: dim_company, dim_concept``.
Use ``-- uses: some_rows AS raw_companyfacts`` to substitute a statement for an input table.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """List all statement names, including those used only as dependencies."""
    return sorted(_files())


def statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{sql})" for cte, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_dependencies(reference: str) -> dict[str, str]:
    name, _, alias = reference.partition(" AS ")
    sql = _files()[name].read_text(encoding="utf-8")
    ctes = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes.update(_resolve_dependencies(dependency))
    return {**ctes, alias or name: sql}
