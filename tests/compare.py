"""Row-set comparison of a Spark result with reference SQL run in DuckDB.

Used by the tests: both sides are collected (test-sized data only), rounded
to a fixed number of decimals and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

from ledgerspark.tables import RAW_TABLES


def duckdb_rows(sql: str, root: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_df: DataFrame, sql: str, root: str, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in Spark's result, and rows only in the SQL result."""
    cols = spark_df.columns
    left = normalise([tuple(r) for r in spark_df.collect()], digits)
    right = normalise(duckdb_rows(sql, root, cols), digits)
    return left - right, right - left
