"""Comparison helpers: run DuckDB statements over a store and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from railspark.sources.schemas import STORED_TABLES


def duck(root: str, sql: str):
    con = duckdb.connect()
    for name in STORED_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, expected_cols, expected_rows, ordered: bool = False):
    got_cols = spark_df.columns
    assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = rows_of(spark_df)
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)


def assert_matches_sql(spark_df, root: str, sql: str, ordered: bool = False):
    cols, rows = duck(root, sql)
    assert_same_rows(spark_df, cols, rows, ordered)
