"""Order-insensitive comparison of a Spark result with the rows a DuckDB query expects."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("raw_syslog", "win_events", "probes", "alert_history", "win_arrivals")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, cols: list[str]):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"expected rows lack columns {missing}; have {names}")
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i]) for i in idx) for r in rows]


def _split(row):
    key = tuple(None if isinstance(v, float) else v for v in row)
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def same_rows(a: list, b: list, rel: float = 1e-6) -> bool:
    """Multisets equal, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    if Counter(a) == Counter(b):
        return True
    ga, gb = {}, {}
    for r in a:
        k, n = _split(r)
        ga.setdefault(k, []).append(n)
    for r in b:
        k, n = _split(r)
        gb.setdefault(k, []).append(n)
    if ga.keys() != gb.keys():
        return False
    for k in ga:
        xa, xb = sorted(ga[k]), sorted(gb[k])
        if len(xa) != len(xb):
            return False
        for ra, rb in zip(xa, xb):
            for u, v in zip(ra, rb):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False
    return True


def diff(df, con, sql: str, show: int = 5) -> str | None:
    """None when both give the same multiset of rows, else a short description."""
    cols, a = spark_rows(df)
    b = duck_rows(con, sql, cols)
    if same_rows(a, b):
        return None
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return (f"spark {len(a)} rows, expected {len(b)} rows; columns {cols}\n"
            f"  only in spark: {only_a}\n  only expected: {only_b}")
