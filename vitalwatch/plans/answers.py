"""SQL statements of what the jobs return, one ``<job>.sql`` file per job beside the plans.

Each file states in plain SQL over the raw tables (registered as views under their table names)
what its job returns; tests run it on DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


ANSWER_SQL = _load()
