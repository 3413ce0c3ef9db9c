"""Row-set comparison of Spark results with DuckDB results.

Rows are compared as multisets: decimals, dates and strings exactly, doubles to a relative
tolerance of 1e-9 (sums of doubles may differ in the last bits between engines).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("actuals", "budget", "fx", "cash", "questions")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff_rows(spark_rows, ref_rows, limit: int = 5):
    """Empty list when the multisets match, else a few example differences."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n  duckdb {y}")
            if len(problems) >= limit:
                break
    return problems
