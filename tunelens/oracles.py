"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``operators/sql/<name>.sql`` file is a query over views named after the
raw tables (plays, tracks, users, lookups, responses). ``facts.sql`` holds the
shared typed tables and the play facts and is prefixed to every query. Tests
run these in DuckDB and compare with the Spark jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
PREFIX = "facts"

# Jobs whose SQL file carries a different name from the job.
SQL_FILE_OF = {"build_play_facts": "play_facts"}


def sql_text(name: str) -> str:
    """Full DuckDB SQL for one job: the shared definitions, then its query."""
    body = (SQL_DIR / f"{SQL_FILE_OF.get(name, name)}.sql").read_text()
    return (SQL_DIR / f"{PREFIX}.sql").read_text() + "\n" + body


def reference_sql() -> dict[str, str]:
    """Every job with reference SQL, by job name."""
    stems = {p.stem for p in SQL_DIR.glob("*.sql")} - {PREFIX}
    names = {stem for stem in stems if stem not in SQL_FILE_OF.values()}
    names |= {job for job, stem in SQL_FILE_OF.items() if stem in stems}
    return {name: sql_text(name) for name in sorted(names)}
