"""Comparing Spark results with DuckDB results of SQL statements of the same result."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


class Result:
    """Rows of a DuckDB query in native Python types, with column names."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duck(sf_dir: str, sql: str) -> Result:
    """Run ``sql`` in DuckDB with every table of ``sf_dir`` registered under its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return Result(cols, cur.fetchall())
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    import datetime as dt
    rows = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=None)
            vals.append(v)
        rows.append(vals)
    return _rows(rows)


def duck_rows(result: Result) -> list[tuple]:
    return _rows(result.rows)


def _close(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, expected: Result) -> None:
    """Multiset equality with float tolerance; columns compared by position."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got, want = spark_rows(spark_df), duck_rows(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
