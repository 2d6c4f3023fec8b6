"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "order_records",
    "order_feed_lines",
    "customer_directory",
    "product_catalog",
    "web_storefronts",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    return [tuple(r) for r in duck(tables_dir).execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return ("t", v.isoformat())
    if v is None:
        return ("n", "")
    return ("v", v)


def _key(row):
    return tuple((k, str(x)) for k, x in (_norm(v) for v in row))


def rows_equal(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
            if x.isoformat() != y.isoformat():
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_df.collect()]
    want = duck_rows(tables_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert rows_equal(g, w), f"{g} != {w}"
