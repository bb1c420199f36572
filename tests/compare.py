"""Result comparison helpers: run a SQL statement in DuckDB over the same Parquet tables and compare
row multisets with a Spark DataFrame, tolerating floating-point noise."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["plan_catalog", "account_snapshot", "snapshot_updates", "ticket_log", "usage_events", "monthly_billing"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e12 else float(f"{f:.9e}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9) -> None:
    cols, expected = duck_rows(sql, data_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(expected)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
