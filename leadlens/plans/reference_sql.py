"""Reference SQL for the report jobs.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over views named
after the tables) what the job of the same name returns.  Tests run both and
compare; the SQL is a specification, never what the jobs execute.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("leadlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("leadlens.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
