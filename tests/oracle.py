"""Compare a Spark job with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sortable(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_matches(df, sql: str, base: str, digits: int = 6):
    """Same column names and the same multiset of rows (floats rounded to ``digits``)."""
    cols, expected = duck_rows(sql, base)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v, 15) for v in r) for r in df.collect()), key=lambda r: _sortable(_round(r, digits)))
    exp = sorted((tuple(_norm(v, 15) for v in r) for r in expected), key=lambda r: _sortable(_round(r, digits)))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e), f"\nspark : {g}\nduckdb: {e}"


def _round(v, digits):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, tuple):
        return tuple(_round(x, digits) for x in v)
    return v


def _close(a, b) -> bool:
    """Equal, with floats compared to a relative tolerance of 1e-9."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
