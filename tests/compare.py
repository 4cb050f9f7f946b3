"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, (int, Decimal)):
        return (2, Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (6, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, duck_con, sql: str, columns_only: bool = False):
    got_cols = df.columns
    rel = duck_con.sql(sql)
    want_cols = [c for c in rel.columns]
    assert got_cols == want_cols, (got_cols, want_cols)
    got = normalize(spark_rows(df))
    want = normalize(rel.fetchall())
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in spark: {sorted(g - w)[:5]}; only in sql: {sorted(w - g)[:5]}"
        )
