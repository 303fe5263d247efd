"""Comparing a Spark result with a DuckDB result of the same question."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("stock_prices feed_lines books book_purchases robots robot_faults bicycles "
          "bicycle_failures software_patches code_commits servers server_patches").split()


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when both bags of rows agree (floats to ``rel``), else a short difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(map(_sortable, r)))
        want = sorted(want, key=lambda r: tuple(map(_sortable, r)))
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w):
            return f"row {i}: width {len(g)} != {len(w)}"
        for a, b in zip(g, w):
            if not _close(a, b, rel):
                return f"row {i}: {g} != {w}"
    return None


def _sortable(x):
    if x is None:
        return (0, "")
    if isinstance(x, bool):
        return (1, str(x))
    if isinstance(x, (int, float)):
        return (2, f"{float(x):+.6e}")
    return (3, str(x))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b
