"""Reference SQL (DuckDB dialect) stating what some report queries return.

Each file computes one query over views named after the tables; the test
suite runs them against the same Parquet tables and compares results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
