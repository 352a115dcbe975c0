"""DuckDB statements of what the batch queries return, used to check them.

Each ``<name>.sql`` file beside the operators holds the final query for one
job; ``model_base.sql`` holds the shared definitions (typed sales, goal
members, resolved postal keys, flat sales, fact rows) that the files build on.
They run over the input tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
BASE_FILE = "model_base.sql"


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    base = (SQL_DIR / BASE_FILE).read_text().strip().rstrip(",")
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    if body.upper().startswith("WITH "):
        return f"WITH {base},\n{body[5:]}"
    return f"WITH {base}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Statement per query name, for every query that has one."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.name != BASE_FILE}
