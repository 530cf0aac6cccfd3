"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the ``sql`` folder next to its Spark implementation. The tests run both against
the same source tables and compare the results. A first line of ``-- uses: a, b`` declares
dependencies on other definitions, which the statement reads as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_definition_files(*extra_packages: Path) -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    packages = (_PACKAGE_DIR, *extra_packages)
    return {
        file.stem: file for package in packages for file in package.glob("*/sql/*.sql")
    }


def definition(name: str, *extra_packages: Path) -> str:
    """Return self-contained SQL for ``name``, with all its dependencies included as CTEs."""
    files = find_definition_files(*extra_packages)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = files[cte_name].read_text(encoding="utf-8")
            header_match = re.match(r"-- uses: (.*)\n", sql)
            for dependency in header_match[1].split(", ") if header_match else ():
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
