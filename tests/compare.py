"""Bag comparison of a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["txn_input", "book_orders", "order_snapshots", "listing_pages", "search_terms",
          "search_responses", "landing_files", "pages"]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _coarse(x):
    if isinstance(x, float):
        return "nan" if math.isnan(x) else f"{x:.6g}"
    if isinstance(x, tuple):
        return tuple(_coarse(e) for e in x)
    return x


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(spark_df, sql_cols, sql_rows, ignore: tuple[str, ...] = ()):
    cols = [c for c in spark_df.columns if c not in ignore]
    assert cols == [c for c in sql_cols if c not in ignore], (cols, sql_cols)
    idx = [sql_cols.index(c) for c in cols]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()), key=_key)
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in sql_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _same(g, w), f"first difference: got {g}, expected {w}"
