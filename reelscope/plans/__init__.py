"""Reports as DataFrame-in / DataFrame-out functions, with reference SQL beside them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the report `name` returns, over views named like the tables."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
