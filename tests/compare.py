"""Row-set comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = [tuple(norm(dict(zip(names, r))[c]) for c in columns) for r in rel.fetchall()]
    return sorted(out, key=_key)


def same(a, b) -> bool:
    """Equal, or floats that rounding pushed to neighbouring sixth digits."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-6)


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    a = rows_of_spark(spark_df, columns)
    b = rows_of_duck(con, sql, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not all(map(same, x, y))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
