"""Compare a Spark result with reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalize(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_con, sql: str, places: int = 6, ordered: bool = False):
    got_rows = [tuple(r) for r in spark_df.collect()]
    rel = duck_con.sql(sql)
    want_rows = rel.fetchall()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], \
        (spark_df.columns, rel.columns)
    if ordered:
        got = [tuple(_norm(v, places) for v in r) for r in got_rows]
        want = [tuple(_norm(v, places) for v in r) for r in want_rows]
    else:
        got, want = normalize(got_rows, places), normalize(want_rows, places)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
