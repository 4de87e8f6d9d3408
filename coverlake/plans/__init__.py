"""End-to-end jobs and queries over a folder of benefits feeds.

Every query is a function ``(spark, folder) -> DataFrame`` that reads the
feeds of ``folder`` with declared schemas and returns a lazy plan. Where a
query's result can be stated in SQL, a ``.sql`` file of the same name lies
beside the module; it runs in DuckDB over views named after the feeds and is
used by the tests as an independent statement of the result.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def duckdb_statement(name: str) -> str | None:
    """The DuckDB statement of query ``name``, or None when it has none. ``{{OTHER}}`` in it stands for another statement."""
    path = _HERE / "sql" / f"{name}.sql"
    return re.sub(r"\{\{(\w+)\}\}", lambda other: duckdb_statement(other[1]), path.read_text()) if path.exists() else None


def duckdb_statement_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
