"""SQL oracles for the jobs, used to test them against an independent engine.

Each ``<job>.sql`` file in this package states a job's result in plain SQL
over the input tables, registered as views under their table names. A file
may start with ``-- requires: a, b`` to use the results of other files as
common table expressions of the same names.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)
_REQUIRES = re.compile(r"^--\s*requires:\s*(.*)$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the jobs that have an SQL oracle."""
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def _requires(text: str) -> list[str]:
    m = _REQUIRES.search(text)
    if not m:
        return []
    return [x.strip() for x in m.group(1).split(",") if x.strip()]


def _body(text: str) -> str:
    return _REQUIRES.sub("", text).strip().rstrip(";")


def oracle_query(name: str) -> str:
    """Standalone SQL for job ``name`` with its dependencies inlined as CTEs."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _requires(_read(n)):
            visit(dep)
        order.append(n)

    visit(name)
    deps = order[:-1]
    body = _body(_read(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_read(d))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
