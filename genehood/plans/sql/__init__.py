"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file states what the job of that name returns, in plain SQL
over the input tables registered as views under their names.  The shared
intermediate tables are in ``analysis_tables.sql``; :func:`reference_sql`
prefixes them to a job's query.
"""

from __future__ import annotations

import re
from importlib import resources

_CTE_START = re.compile(r"^\w+ AS \(", re.IGNORECASE)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "analysis_tables.sql")


def reference_sql(name: str) -> str:
    """A complete query (one ``WITH`` statement) for the job ``name``."""
    base = _read("analysis_tables").rstrip()
    body = _read(name).strip()
    sep = ",\n" if _CTE_START.match(body) else "\n"
    return f"WITH\n{base}{sep}{body}\n"
