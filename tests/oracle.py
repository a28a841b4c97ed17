"""Run reference SQL in DuckDB over the input tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = ("corpus_lines", "stop_words", "points", "seed_centers", "labeled_points",
          "query_points", "sort_records", "number_lines")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(rows, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_same(df, data_dir: str, sql: str, digits: int = 9):
    """The Spark result equals the DuckDB result as a multiset of rows, with the same
    column names, floats compared to ``digits`` significant digits."""
    want, cols = duck(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of_spark(df, digits)
    exp = rows_of_duck(want, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    if got != exp:
        diff = [(a, b) for a, b in zip(got, exp) if a != b][:5]
        raise AssertionError(f"{len(diff)}+ rows differ, e.g. {diff}")
