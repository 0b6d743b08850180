"""Reference SQL kept beside the queries.

Some queries ship a plain-SQL statement of what they return, written for an
embedded analytical database over the same tables (registered as views under
their table names). The tests run both and compare. Each statement lives in
``<name>.sql`` next to the module that implements the query.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = (
    "palaestra.operators",
    "palaestra.plans",
    "palaestra.streaming",
)


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
