"""Reference DuckDB SQL queries that define each job's expected output. Tests compare each job against its query.

A job's query is stored in ``sql/<job>.sql`` next to its module. A ``-- uses: a, b as c`` directive prepends other
queries as common table expressions (CTEs). Shared queries are in the package's top-level ``sql`` directory.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the tables in the data directory."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _load_query_parts(name).items()
    )
    sql = _files()[name].read_text()
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _load_query_parts(name: str) -> dict[str, str]:
    ctes = {}
    for line in re.findall(
        r"^-- uses: (.*)$", _files()[name].read_text(), re.MULTILINE
    ):
        for dependency, _, alias in (
            entry.partition(" as ") for entry in line.split(", ")
        ):
            ctes |= {
                **_load_query_parts(dependency),
                alias or dependency: _files()[dependency].read_text(),
            }
    return ctes
