"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, places: int):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, sql: str, data_dir: str, places: int = 6, ordered_by=None):
    """Spark rows equal DuckDB rows, ignoring order (and checking order on ``ordered_by`` columns)."""
    cols, expected = duckdb_rows(sql, data_dir)
    got_rows = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in got_rows]
    a, b = normalized(got, places), normalized(expected, places)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:5]
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        got_order = [tuple(_norm(r[i], places) for i in idx) for r in got]
        exp_order = [tuple(_norm(r[i], places) for i in idx) for r in expected]
        assert got_order == exp_order
