"""SQL twins of the jobs: the same results stated in plain SQL over the raw tables.

Each ``<job>.sql`` file states what the job of that name returns, written in
DuckDB's dialect over views named after the tables.  They serve as
independent statements of the results for testing.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
