"""Reference implementations of the named queries in plain DuckDB SQL over the raw tables.

The statements live in each package's ``sql`` directory, one file per result. They are not optimised for scale, which
keeps them short enough to review by hand. The tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Build a self-contained statement from the named SQL file, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _find_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
