"""Running reference SQL in DuckDB and comparing results as multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "account_changes", "account_snapshot", "counterparty", "dict_counterparty_type_cd",
    "counterparty_contact", "counterparty_x_uniq_counterparty", "bank_account", "counterparty_x_account",
    "dict_currency", "dict_status", "dict_balance_account", "dict_bank_branch",
)


def run_duckdb(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    """A comparable form: UTC naive times, rounded floats, exact decimals as text."""
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, _dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", f"{v:.6g}")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (bytes, bytearray)):
        return ("s", bytes(v).hex())
    if isinstance(v, list):
        return ("l", *map(norm, v))
    return ("s", v) if v is not None else ("null",)


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\nonly spark: {only_spark}\nonly sql: {only_sql}"
