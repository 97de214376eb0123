"""Helpers to compare a Spark result with an expected-result query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck_views(folder: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        # Spark gives naive local times, DuckDB aware ones: compare both in UTC.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_row(a, b) -> bool:
    """Equal values; numbers may differ by what rounding to six places leaves open."""
    return all(x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6)
               for x, y in zip(a, b))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql, ignore=()):
    cols = [c for c in df.columns if c not in ignore]
    got = normalize(spark_rows(df.select(*cols)))
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want_raw = rel.fetchall()
    idx = [names.index(c) for c in cols]
    want = normalize([tuple(r[i] for i in idx) for r in want_raw])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert same_row(a, b), f"\nspark: {a}\nduck:  {b}"
