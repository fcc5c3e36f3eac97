"""Helpers to compare a Spark result with rows from DuckDB as multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["book_lines", "projection_rows", "adp_rows", "roster", "capture_pages", "league_rules"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_rows, sql_rows, label=""):
    got, want = multiset(spark_rows), multiset(sql_rows)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{label}: {sum(extra.values())} extra, {sum(missing.values())} missing; "
        f"extra e.g. {list(extra)[:2]}, missing e.g. {list(missing)[:2]}")


def plan(df) -> str:
    """The physical plan of ``df``, as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def physical_plan(df) -> str:
    """The plan that Spark would run for ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()
