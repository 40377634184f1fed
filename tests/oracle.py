"""Compare Spark results with reference SQL run by DuckDB over the same parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["l3_events", "l3_raw", "book_open", "instruments", "l1_published"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if type(v).__name__ == "Decimal":
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        return v if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    return v


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(getattr(r, c)) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(con, sql, cols):
    quoted = ", ".join(f'"{c}"' for c in cols)
    recs = con.execute(f"SELECT {quoted} FROM ({sql}) q").fetchall()
    return sorted((tuple(_norm(x) for x in rec) for rec in recs), key=repr)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def same_rows(a, b) -> bool:
    """Row lists equal up to float rounding, compared after sorting on a coarse key."""
    if len(a) != len(b):
        return False

    def key(r):
        return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in r))

    return all(all(_close(x, y) for x, y in zip(r, s)) for r, s in zip(sorted(a, key=key), sorted(b, key=key)))


def assert_same(spark_df, con, sql, cols):
    a = rows_of_spark(spark_df, cols)
    b = rows_of_duck(con, sql, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    if not same_rows(a, b):
        sa, sb = set(a), set(b)
        raise AssertionError(f"rows differ; spark only: {sorted(sa - sb, key=repr)[:3]}; reference only: {sorted(sb - sa, key=repr)[:3]}")
