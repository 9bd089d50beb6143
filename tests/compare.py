"""Result comparison helpers: DuckDB runs of the reference SQL and tolerant multiset equality."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ("osm_elements", "extract_docs", "node_changes", "regions")


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=lambda kv: str(kv[0])))
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, _norm(x)) for k, x in v.asDict().items()), key=lambda kv: str(kv[0])))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 6))
        if v is None:
            return ("0", "")
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__, v)

    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def normalise(rows, map_cols=()):
    out = []
    for r in rows:
        vals = list(r)
        for i in map_cols:
            if vals[i] is not None:
                vals[i] = tuple(sorted(dict(vals[i]).items()))
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _close(a, e, rel, abs_tol), f"row {i}: {a} != {e}"
