"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table below ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (int, Decimal)):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str,
                     rel: float = 1e-9) -> int:
    """Assert that the Spark result and the SQL give the same bag of rows (column order as
    in the Spark result; floats within ``rel``). Returns the row count."""
    spark_rows = [tuple(_norm(v) for v in r) for r in result.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    sql_rows = cur.fetchall()
    index = [names.index(c) for c in result.columns]
    sql_rows = [tuple(_norm(r[i]) for i in index) for r in sql_rows]
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    spark_rows.sort(key=_sort_key)
    sql_rows.sort(key=_sort_key)
    for a, b in zip(spark_rows, sql_rows):
        assert len(a) == len(b)
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
    return len(spark_rows)
