"""Comparing DataFrames with SQL results and with each other."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each Parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return f"{v:.12g}"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def canonical(rows: Iterable[Iterable]) -> list[tuple]:
    """Rows as sorted tuples of text, floats to 12 digits since sums depend on the order of their terms, NULL sorting first."""
    out = [tuple(_cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is not None, x or "") for x in t))


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """``df`` has the same column names and the same bag of values as ``sql``."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = canonical(cur.fetchall())
    assert df.columns == names
    got = canonical(tuple(r) for r in df.collect())
    assert len(got) == len(expected)
    assert got == expected
    return len(got)
