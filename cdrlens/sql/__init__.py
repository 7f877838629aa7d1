"""Reference SQL (DuckDB dialect) stating what the relational queries return.

Each ``<query>.sql`` file is the body of one query. :func:`reference_sql`
prefixes it with the shared clean-records prelude, so every text is a
complete statement over the input tables registered as views under their
names. The test suite runs these texts in DuckDB and compares them with the
Spark queries. Pseudonyms in these texts use the demonstration key, which the
queries use when the session sets no ``cdrlens.pseudonym.key``.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "clean_records_prelude.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != PRELUDE
    )


def reference_sql(name: str) -> str:
    """Complete reference SQL text of query ``name``."""
    body = _read(f"{name}.sql")
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return _read(PRELUDE) + body
