"""Run a DuckDB statement over a table folder and compare rows with a
Spark DataFrame, as multisets of column-name-aligned values."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("run_reports", "export_reports", "run_attempts", "attack_metrics", "advisories", "archive_files",
          "sidecars", "package_requests", "registry_responses", "fetched_artifacts", "archive_store")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canonical(v):
    """A hashable, order-independent-where-needed form of a value."""
    if isinstance(v, Row):
        return tuple((k, canonical(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), canonical(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def as_multiset(cols, rows) -> list:
    out = [repr(tuple((c, canonical(r[i])) for i, c in enumerate(cols))) for r in rows]
    return sorted(out)


def compare(df, folder: str, sql: str) -> None:
    cols, rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    expected = as_multiset(df.columns, rows)
    got = as_multiset(df.columns, [tuple(r) for r in df.collect()])
    if got != expected:
        missing = [x for x in expected if x not in set(got)][:5]
        extra = [x for x in got if x not in set(expected)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}")
