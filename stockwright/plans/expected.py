"""DuckDB reference queries that compute each job's exact expected result at default settings.

Queries run over the input tables. A file in ``sql`` may begin with ``-- uses: a, b`` to name files
in ``sql/shared``, which are prepended as common table expressions (CTEs) of the same names.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_expected_sql(job: str) -> str:
    """Return a single SQL statement that computes the job's expected result."""
    return prepend_shared_ctes((_SQL_DIR / f"{job}.sql").read_text("utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query uses, including transitive dependencies."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for names in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for name in names.split(", "):
                cte_sql = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
                collect_dependencies(cte_sql)
                ctes.setdefault(name, cte_sql)

    collect_dependencies(query)
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"
