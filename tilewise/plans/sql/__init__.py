"""DuckDB statements that state what some queries return, for testing.

Each file is named after the query it checks and reads the landed tables as
views of the same names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
