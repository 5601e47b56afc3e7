"""Helpers shared by the tests: data folders, DuckDB reference runs and bag comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "arrivals", "airports", "city_census", "temperatures", "temperature_updates", "code_lists", "ports",
    "listen_log", "access_lines", "posts", "payments",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every source table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'") if _has_icu(con) else None
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _has_icu(con) -> bool:
    try:
        con.execute("SELECT current_setting('TimeZone')")
        return True
    except Exception:
        return False


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _row(r) -> tuple:
    if hasattr(r, "asDict"):
        r = tuple(r)
    return tuple(_norm(v) for v in r)


def assert_same_bag(spark_rows, duck_rows, rel_tol: float = 1e-6):
    """Compare two results as bags of rows; floats compare with a relative tolerance."""
    left = Counter(_row(r) for r in spark_rows)
    right = Counter(_row(r) for r in duck_rows)
    if left == right:
        return
    only_l = list((left - right).elements())
    only_r = list((right - left).elements())
    if len(only_l) == len(only_r) and only_l:
        matched = _match_with_tolerance(sorted(only_l, key=repr), sorted(only_r, key=repr), rel_tol)
        if matched:
            return
    raise AssertionError(
        f"results differ: {len(only_l)} rows only in Spark, {len(only_r)} only in DuckDB\n"
        f"spark-only sample: {only_l[:5]}\nduckdb-only sample: {only_r[:5]}"
    )


def _close(a, b, rel_tol) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-6)
    return a == b


def _match_with_tolerance(left, right, rel_tol) -> bool:
    remaining = list(right)
    for row in left:
        for i, cand in enumerate(remaining):
            if len(cand) == len(row) and all(_close(a, b, rel_tol) for a, b in zip(row, cand)):
                del remaining[i]
                break
        else:
            return False
    return not remaining
