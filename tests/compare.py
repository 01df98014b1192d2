"""Comparison of a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_TABLES = ["event_records", "count_records", "risk_requests", "object_listing",
               "index_pages", "event_codes", "country_codes"]


def duck_rows(sql: str, root: str, tables=FEED_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((2, str(v)))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, int):
            out.append((1, v))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-9, abs_: float = 1e-6,
                ordered: bool = False):
    """Spark rows equal the DuckDB rows as multisets (or in order)."""
    names, expected = duck_rows(sql, root)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        ok = all(_close(a, b, rel, abs_) for a, b in zip(g, w))
        assert ok, f"row {i}: spark={g} duckdb={w}"
