"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

VOLATILE = ("etl_time",)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns, drop=VOLATILE):
    keep = [i for i, c in enumerate(columns) if c not in drop]
    return Counter(tuple(_norm(r[i]) for i in keep) for r in rows)


def assert_same(spark_df, duck_con, sql, drop=VOLATILE):
    """Assert the Spark DataFrame and the DuckDB query return the same multiset."""
    cols = spark_df.columns
    got = normalized(spark_df.collect(), cols, drop)
    res = duck_con.execute(sql)
    dcols = [d[0] for d in res.description]
    assert [c for c in dcols if c not in drop] == [c for c in cols if c not in drop], (dcols, cols)
    want = normalized(res.fetchall(), dcols, drop)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
