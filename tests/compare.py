"""Compare a Spark result with a DuckDB statement of it, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "landed_trips",
    "trip_archives",
    "weather_payloads",
    "info_feeds",
    "linked_info_feeds",
    "status_messages",
    "status_feeds",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records, digits):
    """Rows with values normalised (floats exact), ordered by a key in which
    floats are rounded to ``digits`` significant digits."""
    full = [tuple(_norm(v, 17) for v in r) for r in records]

    def key(r):
        rounded = [_norm(x, digits) if isinstance(x, float) else x for x in r]
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in rounded)

    return sorted(full, key=key)


def spark_rows(df, digits=12):
    return _rows([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql, digits=12):
    cur = con.execute(sql)
    return _rows(cur.fetchall(), digits), [d[0] for d in cur.description]


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(df, con, sql, digits=12, rel=1e-9):
    """Rows as multisets; floats are sorted on ``digits`` significant digits
    and compared with relative tolerance ``rel`` (sums may run in another
    order in each engine)."""
    got = spark_rows(df, digits)
    want, cols = duck_rows(con, sql, digits)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b)), (
            f"row {i} differs:\n spark  {a}\n duckdb {b}"
        )
