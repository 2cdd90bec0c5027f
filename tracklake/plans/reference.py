"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes, over views named after the lake
tables, what the job of the same name returns.  The text is written
independently of the Spark code, so comparing the two checks the job.
``{snapshots}`` in a file stands for the shared CTEs of ``_snapshots.sql``,
``{usage}`` for the usage tables and documents of ``_usage.sql`` and
``{layers}`` for the layers made from captured pages of ``_layers.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = ("snapshots", "usage", "layers")


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job *name*."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for name in SHARED:
        if f"{{{name}}}" in text:
            text = text.replace(f"{{{name}}}", (SQL_DIR / f"_{name}.sql").read_text())
    return text
