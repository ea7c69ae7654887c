"""Reference SQL for DuckDB stating what several jobs return.

Each `<name>.sql` file in the `sql` folder is the final SELECT of one job, written
against the feed tables registered as views under their own names. It continues
the WITH list of `warehouse_load.sql`, which states one load of the feeds into an
empty warehouse (conformed feeds, consolidated rows, members, fact, details,
report). The tests run these statements and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "warehouse_load"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != BASE)


def reference_sql(name: str) -> str:
    """The full statement for job `name`: the shared WITH list and its final SELECT."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    return base.rstrip() + "\n" + (SQL_DIR / f"{name}.sql").read_text()
