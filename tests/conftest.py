"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from ledgerscore.session import build_session

TABLES = ["payments", "score_requests", "scorecard_requests", "coefficients", "bin_lookup",
          "model_runs", "model_scores", "loan_outcomes"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("ledgerscore-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x))
                 for x in row)


def assert_rows_match(spark_rows, cols, duck_rows, duck_cols, rel=1e-9, abs_tol=1e-9):
    """Same columns and the same multiset of rows, doubles compared with a tolerance."""
    assert list(cols) == list(duck_cols), (cols, duck_cols)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = sorted((tuple(_norm(v, 6) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v, 6) for v in r) for r in duck_rows), key=_key)
    full_a = sorted(spark_rows, key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    full_b = sorted(duck_rows, key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    for ra, rb in zip(full_a, full_b):
        for va, vb, c in zip(ra, rb, cols):
            assert _same(va, vb, rel, abs_tol), (c, va, vb, ra, rb)


def _same(va, vb, rel, abs_tol) -> bool:
    if isinstance(va, float) and isinstance(vb, float):
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(va, (list, tuple)) and isinstance(vb, (list, tuple)):
        return len(va) == len(vb) and all(_same(x, y, rel, abs_tol) for x, y in zip(va, vb))
    if hasattr(va, "asDict"):
        return _same(tuple(va), tuple(vb) if not isinstance(vb, dict) else tuple(vb.values()), rel, abs_tol)
    return va == vb


def compare_with_sql(df, sql, data_dir, rel=1e-9, abs_tol=1e-9):
    rows = [tuple(r) for r in df.collect()]
    duck_cols, duck_rows = duck(sql, data_dir)
    assert_rows_match(rows, df.columns, duck_rows, duck_cols, rel, abs_tol)
