"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``plans/<job>.sql`` file states a job's result in plain SQL over the
input tables (registered as views under their table names). A file may use
another job's result as a subquery by writing ``{{other_job}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _raw() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"reference SQL includes itself: {' -> '.join(seen + (name,))}")
    body = raw[name]
    return _PLACEHOLDER.sub(lambda m: "(\n" + _expand(m.group(1), raw, seen + (name,)) + "\n)", body)


def load_reference_sql() -> dict[str, str]:
    """Job name to self-contained SQL text."""
    raw = _raw()
    return {name: _expand(name, raw) for name in raw}
