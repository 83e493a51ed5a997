"""Reference SQL kept beside the jobs it describes, for checking them with DuckDB.

Each ``<job>.sql`` file states, over the tables registered as views under their own
names, what that job returns.  Only jobs whose result SQL can state without the
stemmer have one.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.glob("*/*.sql"))}
