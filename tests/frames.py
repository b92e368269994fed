"""Comparing Spark results with DuckDB reference results in tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

STAGING_VIEWS = ("buyers", "sellers", "products", "category_translation", "purchases",
                 "order_items", "order_payments", "order_reviews", "geolocation", "seller_changes")


def duckdb_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``sf_dir`` registered as views."""
    con = duckdb.connect()
    for name in STAGING_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual_df, expected: tuple[list[str], list[tuple]], *,
                     ordered: bool = False, rel: float = 1e-9):
    """Compare a Spark DataFrame with DuckDB output: same columns, same rows."""
    cols, rows = expected
    assert actual_df.columns == cols, (actual_df.columns, cols)
    got = normalize([tuple(r) for r in actual_df.collect()], ordered)
    want = normalize(rows, ordered)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(close(x, y, rel) for x, y in zip(g, w)), (g, w)
