"""Compare a Spark result with a DuckDB result as multisets of rows.

Doubles compare with a relative and an absolute tolerance (summation order
differs between engines); NaN equals NaN; arrays compare element-wise after
both sides are put in the same canonical form.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "svm_lines",
    "sparse_samples",
    "feature_entries",
    "model_weights",
    "train_runs",
    "loss_log",
    "orders",
    "lineitem",
    "part",
    "customer",
    "events",
]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{v:.6g}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def _unordered(row):
    return tuple(
        tuple(sorted(v, key=lambda e: _sort_key(e if isinstance(e, tuple) else (e,))))
        if isinstance(v, tuple)
        else v
        for v in row
    )


def same_rows(spark_rows, duck, rel=1e-7, abs_=1e-9, unordered_arrays=False):
    """Return ``None`` when equal as multisets, else a short description.

    ``unordered_arrays`` compares array columns as multisets too.
    """
    left = [tuple(_canon(v) for v in r) for r in spark_rows]
    right = [tuple(_canon(v) for v in r) for r in duck]
    if unordered_arrays:
        left = [_unordered(r) for r in left]
        right = [_unordered(r) for r in right]
    left = sorted(left, key=_sort_key)
    right = sorted(right, key=_sort_key)
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b, rel, abs_):
            return f"first difference: {a} != {b}"
    return None


# Jobs whose array columns have no defined element order.
UNORDERED = {"pack_entries"}
