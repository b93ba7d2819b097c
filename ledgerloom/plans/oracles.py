"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the input tables, registered
as views under their table names, written independently of the Spark job
as a second statement of what it returns.  The tests run both and compare
the results as multisets.

``{<job>}`` in a file stands for the SQL of another job, and
``{phone_mart on <date>}`` for that of the phone mart built on another day.
"""

from __future__ import annotations

import datetime as _dt
import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _on_day(sql: str, day: str | None) -> str:
    """The SQL of a job that looks at 2024-04-01, for ``day`` instead."""
    if day is None:
        return sql
    following = _dt.date.fromisoformat(day) + _dt.timedelta(days=1)
    return sql.replace("2024-04-01", day).replace("2024-04-02", following.isoformat())


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    files = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
    insert = lambda found: _on_day(files[found[1]], found[2]) if found[1] in files else found[0]
    return {name: re.sub(r"\{(\w+)(?: on ([0-9-]+))?\}", insert, sql) for name, sql in files.items()}


ORACLE_SQL = reference_sql()
