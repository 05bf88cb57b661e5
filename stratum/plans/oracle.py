"""Expected-result SQL for the batch jobs, written for DuckDB over the raw tables.

Each ``sql/<name>.sql`` file holds one SELECT named for what it computes. A first
line ``-- needs: a, b`` names the blocks it reads; ``statement(name)`` inlines those
blocks as common table expressions, in dependency order, so the result runs against
views named after the raw tables alone.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def block(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def needs(name: str) -> list[str]:
    for line in block(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in needs(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The self-contained SQL of ``name``, dependencies inlined as CTEs."""
    deps: list[str] = []
    _order(name, deps)
    body = block(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{block(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
