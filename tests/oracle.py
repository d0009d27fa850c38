"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((str(k), norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return norm(value.asDict(), places)
    return value


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(v, places) for v in r) for r in con.execute(sql).fetchall()),
                  key=repr)


def assert_same(df, con, sql: str, places: int = 6) -> None:
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    cols_spark = len(df.columns)
    cols_duck = len(con.execute(sql).description)
    assert cols_spark == cols_duck, (df.columns, cols_duck)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
