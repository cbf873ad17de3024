"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["song_timbre", "census_records", "tv_shots", "tv_channels"]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    out = []
    for r in rows:
        fixed = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            fixed.append(v)
        out.append(tuple(fixed))
    return cols, out


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, folder: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Same columns, same row count, and rows equal up to ``rel`` relative error.

    Rows are sorted on values rounded to ``digits`` significant digits, then
    compared pairwise with the tolerance.
    """
    cols, expected = duck_rows(folder, sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    assert len(got) == len(expected)
    full_a = [tuple(_norm(v, 17) for v in r) for r in got]
    full_b = [tuple(_norm(v, 17) for v in r) for r in expected]
    a = sorted(full_a, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))
    b = sorted(full_b, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))
    for x, y in zip(a, b):
        assert _close(x, y, rel), (x, y)
