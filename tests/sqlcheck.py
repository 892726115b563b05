"""Compare a Spark result with DuckDB SQL over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "customers", "products", "sellers", "category_translation", "shop_orders",
    "order_items", "order_payments", "order_reviews", "geolocation",
)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, folder: str, sql: str, rel_tol: float = 1e-6):
    cols = df.columns
    got = sorted([tuple(_norm(r[c]) for c in cols) for r in df.collect()], key=_key)
    names, want = duck_rows(folder, sql)
    want = sorted(want, key=_key)
    assert names == cols
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
