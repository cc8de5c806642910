"""Comparing a Spark result with rows computed by DuckDB from the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "circuits", "constructors", "drivers", "races", "results", "lap_times", "pit_stops", "qualifying", "status",
)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, tables_dir: str, drop: tuple[str, ...] = ()) -> int:
    """The Spark frame and the SQL give the same multiset of rows over the same columns."""
    names, expected = duckdb_rows(sql, tables_dir)
    cols = [c for c in df.columns if c not in drop]
    assert [c for c in names if c not in drop] == cols, (names, cols)
    keep = [names.index(c) for c in cols]
    got = normalized(df.select(*cols).collect())
    want = normalized([tuple(r[i] for i in keep) for r in expected])
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
