"""Bag comparison of a Spark DataFrame with the result of a SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "state_vectors", "flight_estimates", "flight_estimates_1s", "hash_records", "fund_responses", "staged_files", "state_lines",
    "search_requests",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _spark_prepared(df: DataFrame) -> DataFrame:
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def _norm(v, geo: bool = False):
    if v is None:
        return None
    if geo and isinstance(v, str):
        return tuple(float(p) for p in v.split(","))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)) and not hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=lambda kv: str(kv[0])))
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.9g}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        if math.isinf(a) or math.isinf(b):
            return False
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df: DataFrame, sort_arrays: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    prepared = _spark_prepared(df)
    cols = prepared.columns
    rows = [tuple(_norm(r[c], geo=(c == "geo")) for c in cols) for r in prepared.collect()]
    return cols, _sorted_arrays(cols, rows, sort_arrays)


def _sorted_arrays(cols, rows, sort_arrays):
    if not sort_arrays:
        return rows
    idx = [cols.index(c) for c in sort_arrays]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = tuple(sorted(r[i], key=lambda x: _sort_key((x,))))
        out.append(tuple(r))
    return out


def assert_same_bag(df: DataFrame, sql: str, data_dir: str, sort_arrays: tuple[str, ...] = (),
                    check_columns: bool = True) -> int:
    """Assert that ``df`` and the statement give the same rows (as a bag); returns the row count."""
    s_cols, s_rows = rows_of(df, sort_arrays)
    d_cols, d_raw = duckdb_rows(sql, data_dir)
    d_rows = _sorted_arrays(d_cols, [tuple(_norm(v, geo=(c == "geo")) for c, v in zip(d_cols, r)) for r in d_raw],
                            sort_arrays)
    if check_columns:
        assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        assert _close(a, b), f"rows differ:\n spark {a}\n sql   {b}"
    return len(s_rows)
