"""SQL statements of what the jobs return, runnable by a SQL engine over the same
tables registered as views under their names. Tests run them with DuckDB and compare
the results with the Spark jobs."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
