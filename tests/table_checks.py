"""Compares query results with DuckDB SQL over the test tables in ``$TEST_DATA_DIR``."""

from __future__ import annotations

import math
import os
from decimal import Decimal


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("ledger_postings", "branch_directory", "landed_workbooks"):
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in t))


def assert_same_rows(spark_df, sql: str, sf_dir: str):
    """Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    got = rows_of(r for r in spark_df.collect())
    con = duck(sf_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
