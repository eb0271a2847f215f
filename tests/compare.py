"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a, 0) == _norm(b, 0)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(r[i] for i in idx) for r in rows]


def assert_same_rows(df, con, sql, key=None, rel=1e-9):
    """The Spark rows equal the SQL rows as multisets, floats within `rel`."""
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key is None:
        key = cols
    kidx = [cols.index(k) for k in key]

    def sort_key(r):
        return tuple((x is None, str(_norm(x, 6))) for x in (r[i] for i in kidx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if a is None or b is None:
                assert a is None and b is None, f"{c}: {a!r} != {b!r} in {g} vs {w}"
            else:
                assert _close(a, b, rel), f"{c}: {a!r} != {b!r} in {g} vs {w}"
