"""DuckDB statements that state what the jobs return, used to test them.

Each ``sql/<name>.sql`` file is one SELECT over the input tables (views
named after them: ``bar_loads``, ``watchlists`` ...) with every job's
default parameters.  A file may read other statements by name; its first
lines list them as ``-- uses: a, b``, and :func:`statement` puts them in
front as common table expressions.  Files that no job bears the name of
are shared building blocks only.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)
# Statements whose result is another job's, under a second name.
ALIASES = {"refresh_restart": "daily_refresh"}


@cache
def _texts() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def _uses(name: str) -> list[str]:
    found = _USES.search(_texts()[name])
    return [u.strip() for u in found.group(1).split(",")] if found else []


def _ordered_dependencies(name: str) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    return order


def _body(name: str) -> str:
    lines = [line for line in _texts()[name].splitlines() if not line.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(name: str) -> str:
    """The self-contained DuckDB statement of ``name``."""
    name = ALIASES.get(name, name)
    deps = _ordered_dependencies(name)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def names() -> list[str]:
    """Names of all statements, building blocks included."""
    return sorted(set(_texts()) | set(ALIASES))


def job_statements(job_names) -> dict[str, str]:
    """Statements for the given job names that have one."""
    available = set(_texts()) | set(ALIASES)
    return {n: statement(n) for n in job_names if n in available}
