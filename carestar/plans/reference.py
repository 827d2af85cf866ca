"""DuckDB statements of what the queries return, used by the tests.

``star_schema.sql`` restates staging and the marts as one WITH clause over
the raw tables; each ``<query>.sql`` continues it with the query's SELECT.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = "reference_sql"
_PRELUDE = "star_schema.sql"


def _read(name: str) -> str:
    return resources.files("carestar.plans").joinpath(_FOLDER, name).read_text()


def reference_queries() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files("carestar.plans").joinpath(_FOLDER)
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name != _PRELUDE)


def reference_sql(name: str) -> str:
    """Full DuckDB SQL for ``name`` over views named like the raw tables."""
    return _read(_PRELUDE) + _read(f"{name}.sql")
