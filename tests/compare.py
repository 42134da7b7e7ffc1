"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

from mandi.sources.tables import DATASET_TABLES, table_path


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in DATASET_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6e}" if v else "0"))
        else:
            out.append((0, repr(v)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9):
    expected_rel = con.sql(sql)
    exp_cols = list(expected_rel.columns)
    assert result.columns == exp_cols, f"columns {result.columns} != {exp_cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in result.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rel.fetchall()), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    for g, e in zip(got, exp):
        assert all(_same(a, b, rel) for a, b in zip(g, e)), f"row {g} != expected {e}"
