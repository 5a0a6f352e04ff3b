"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return _norm(a) == _norm(b)


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    raw_left = sorted((tuple(r) for r in spark_rows), key=lambda r: _key(tuple(_norm(x) for x in r)))
    raw_right = sorted((tuple(r) for r in duck_rows), key=lambda r: _key(tuple(_norm(x) for x in r)))
    for a, b in zip(raw_left, raw_right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs duckdb {b}"
    return True, ""


def assert_same(df, con, sql: str) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = con.execute(sql).fetchall()
    ok, why = rows_equal(spark_rows, duck_rows)
    assert ok, why
