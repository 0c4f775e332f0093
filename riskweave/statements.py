"""Reference implementations in plain DuckDB SQL, used to validate the results of the Spark jobs.

Each statement is a file in the ``sql`` directory next to its job. It reads the raw tables by name and declares the
statements it depends on in a ``-- uses:`` line. The statements favor obvious correctness over scalability.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by the name of the result it computes."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_query(name: str) -> str:
    """Build a self-contained query for a statement, inlining its dependencies as common table expressions."""
    sql_by_name: dict[str, str] = {}

    def add_statement(cte_name: str) -> None:
        sql = statement_files()[cte_name].read_text(encoding="utf-8").strip()
        for dependency in (
            " ".join(re.findall(r"^-- uses:(.*)$", sql, flags=re.MULTILINE))
            .replace(",", " ")
            .split()
        ):
            if dependency not in sql_by_name:
                add_statement(dependency)
        sql_by_name[cte_name] = sql

    add_statement(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
