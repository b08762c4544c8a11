"""Compare a Spark result with a DuckDB result, value for value."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from stocklens.sources.tables import DECLARED_TYPES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in DECLARED_TYPES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return False


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, message) for the rows of ``spark_df`` against ``sql``."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    if names != spark_df.columns:
        return False, f"columns {spark_df.columns} != {names}"
    if len(got) != len(want):
        return False, f"{len(got)} rows != {len(want)} rows"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            return False, f"first difference: {g} != {w}"
    return True, ""
