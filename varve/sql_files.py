"""Load the reference SQL for each query, written in the DuckDB dialect.

Each package has one file per query in its `sql` directory. Jobs never run these files: they are independent
reference implementations that the tests compare the Spark results against. A file can query other files as
tables by declaring them as dependencies, e.g. `-- uses: flights_fact, airport_dimension`. An aliased entry such as
`flights_bronze_load AS flight_legs` overrides that input table for all subsequent entries.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by query name."""
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def load_sql(name: str) -> str:
    """Load the named SQL statement with its dependencies inlined."""
    return with_dependencies(sql_files()[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend the transitive dependencies of `statement` as common table expressions (CTEs)."""
    paths_by_name = sql_files()
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for entry in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            name, _, alias = entry.partition(" AS ")
            if (alias or name) not in ctes:
                dependency_sql = paths_by_name[name].read_text(encoding="utf-8")
                collect_dependencies(dependency_sql)
                ctes[alias or name] = dependency_sql

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"
