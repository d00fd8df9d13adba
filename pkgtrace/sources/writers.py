"""Sinks: dataset snapshots, status reports and the run manifest.

Datasets are written as Parquet (types kept) and as CSV (lists as JSON text,
quotes doubled as in RFC 4180 so any CSV reader gets the JSON back).
Every snapshot has a folder of its own and is never changed.  It is computed
once: the CSV copy is made from the stored Parquet.  A ``_PUBLISHED`` marker
naming both goes last, so readers that wait for it never see half a snapshot.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgtrace.session import shared_dir
from pkgtrace.sources.versions import Versions


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text; binary as hex; other columns as is."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(field.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _write_marker(spark, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def _store_twice(df: DataFrame, out_dir: str, csv_name: str, order_by: str | None = None) -> DataFrame:
    """The rows as Parquet and, from there, as CSV, both in the order of a column if one is named; returns the stored rows."""
    (df.orderBy(order_by) if order_by else df).write.parquet(f"{out_dir}/parquet")
    stored = df.sparkSession.read.schema(df.schema).parquet(f"{out_dir}/parquet")
    stored = stored.orderBy(order_by) if order_by else stored
    csv_ready(stored).write.option("header", True).option("escape", '"').csv(f"{out_dir}/{csv_name}")
    return stored


def write_dataset(df: DataFrame, out_dir: str, **beside: DataFrame) -> dict:
    """Write ``out_dir/parquet``, ``out_dir/csv`` and the tables ``beside`` them, then the marker.

    Fails if ``out_dir`` holds a snapshot already.
    """
    _store_twice(df, out_dir, "csv")
    for name, table in beside.items():
        table.write.parquet(f"{out_dir}/{name}")
    payload = {"parquet": f"{out_dir}/parquet", "csv": f"{out_dir}/csv"}
    _write_marker(df.sparkSession, f"{out_dir}/_PUBLISHED", payload)
    return payload


def publish(df: DataFrame, purpose: str, **beside: DataFrame) -> DataFrame:
    """Write a snapshot to a new shared folder; returns the stored rows."""
    payload = write_dataset(df, shared_dir(df.sparkSession, purpose), **beside)
    return df.sparkSession.read.schema(df.schema).parquet(payload["parquet"])


def publish_status_report(df: DataFrame, status_col: str, purpose: str, order_by: str | None = None) -> DataFrame:
    """Write a status report to a new shared folder; returns the stored detail rows."""
    out_dir = shared_dir(df.sparkSession, purpose)
    write_status_report(df, status_col, out_dir, order_by=order_by)
    stored = df.sparkSession.read.schema(df.schema).parquet(f"{out_dir}/parquet")
    return stored.orderBy(order_by) if order_by else stored


def write_status_report(df: DataFrame, status_col: str, out_dir: str, total_key: str = "total",
                        order_by: str | None = None) -> dict:
    """The detail table as Parquet and as CSV (a header even when empty), and a
    JSON summary of counts per status, sorted by status."""
    stored = _store_twice(df, out_dir, "detail", order_by)
    counts = stored.groupBy(status_col).count().collect()
    by_status = {r[status_col]: r["count"] for r in sorted(counts, key=lambda r: str(r[status_col]))}
    summary = {total_key: int(sum(by_status.values())), "by_status": by_status}
    _write_marker(df.sparkSession, f"{out_dir}/summary", summary)
    return summary


def append_run_attempts(manifest_path: str, attempts: DataFrame, spark=None) -> None:
    """Append attempts to a manifest table, skipping ``attempt_seq`` values it
    already holds, so re-running a batch never duplicates rows.

    Several writers may append at the same time.  Each adds its rows as a new
    version of the table; one that finds the version taken leaves out what the
    other added and tries again.  Blank archive or return code stays ''.
    """
    spark = spark or attempts.sparkSession
    table = Versions(manifest_path)
    new = attempts.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c != "attempt_seq"
                            else F.col(c) for c in attempts.columns]).dropDuplicates(["attempt_seq"])
    compared: list[str] = []
    while True:
        number, state = table.latest()
        folders = state.get("folders", [])
        if others := [f for f in folders if f not in compared]:
            new = new.join(spark.read.parquet(*others).select("attempt_seq"), "attempt_seq", "left_anti").select(*attempts.columns)
        folder = table.new_folder()
        new.write.parquet(folder)
        new = spark.read.schema(new.schema).parquet(folder)
        if new.isEmpty() and folders or table.put(number + 1, {"folders": [*folders, folder]}):
            return
        compared = folders


def read_run_attempts(spark, manifest_path: str) -> DataFrame:
    """The manifest table that ``append_run_attempts`` keeps."""
    return spark.read.parquet(*Versions(manifest_path).latest()[1]["folders"])
