"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("daily", "daily_updates", "station_lines", "inventory_lines", "country_lines",
          "state_lines", "map_regions")


def duckdb_rows(root: str, sql: str):
    """Run ``sql`` over the folder's tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v) if isinstance(v, float) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    """A sort key that rounds floats to a few significant digits."""
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v) or v == 0:
            return (1, str(v))
        return (1, f"{v:.4g}")
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (0 if v is None else 3, "" if v is None else str(v))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _rounded(v):
    if isinstance(v, float) and v == v and v not in (float("inf"), float("-inf")) and v != 0:
        return float(f"{v:.12g}")
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def diff(spark_rows, duck_rows, rel: float = 1e-9, show: int = 5) -> str | None:
    """None when both are the same multiset of rows (floats within ``rel``), else a summary."""
    norm_a = [tuple(_norm(v) for v in r) for r in spark_rows]
    norm_b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(norm_a) == len(norm_b) and (
            Counter(tuple(map(_rounded, r)) for r in norm_a)
            == Counter(tuple(map(_rounded, r)) for r in norm_b)):
        return None
    return _tolerant_diff(norm_a, norm_b, rel, show)


def _tolerant_diff(norm_a, norm_b, rel: float, show: int) -> str | None:
    a = sorted(norm_a, key=lambda r: tuple(map(_coarse, r)))
    b = sorted(norm_b, key=lambda r: tuple(map(_coarse, r)))
    if len(a) != len(b):
        return f"spark rows {len(a)}, sql rows {len(b)}; spark head {a[:show]}; sql head {b[:show]}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if not bad:
        return None
    return f"{len(bad)} of {len(a)} rows differ; first: {bad[:show]}"
