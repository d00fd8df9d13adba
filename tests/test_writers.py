"""Sinks: dataset snapshots, manifest appends and export pages."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from pkgtrace.sources.export import compact_export_pages, write_export_pages
from pkgtrace.sources import writers
from pkgtrace.sources.writers import append_run_attempts, read_run_attempts, write_dataset, write_status_report


def test_dataset_written_twice_then_published(spark):
    out = tempfile.mkdtemp(prefix="dataset-")
    df = spark.createDataFrame([("npm", ["a", 'b"c'], 1), ("pypi", None, 0)],
                               "Ecosystem string, Files array<string>, Label int")
    payload = write_dataset(df, out)
    assert os.path.exists(os.path.join(out, "_PUBLISHED"))
    back = spark.read.parquet(payload["parquet"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    csv = spark.read.option("header", True).option("escape", '"').csv(payload["csv"]).collect()
    files = {r.Ecosystem: r.Files for r in csv}
    assert json.loads(files["npm"]) == ["a", 'b"c'] and files["pypi"] is None


def test_manifest_append_is_idempotent(spark, small):
    attempts = spark.read.parquet(f"{small}/run_attempts.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="manifest-"), "manifest")
    first = attempts.filter("attempt_seq % 2 = 0")
    append_run_attempts(path, first)
    append_run_attempts(path, first)
    append_run_attempts(path, attempts)
    append_run_attempts(path, attempts.filter("attempt_seq < 10"))
    table = read_run_attempts(spark, path)
    assert table.count() == attempts.count()
    assert table.select("attempt_seq").distinct().count() == attempts.count()


def test_overlapping_appends_at_the_same_time(spark, small, monkeypatch):
    """A second writer finishes while the first is about to: each attempt stands once."""
    attempts = spark.read.parquet(f"{small}/run_attempts.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="manifest-"), "manifest")
    last = attempts.agg(F.max("attempt_seq")).first()[0]
    overtaken = []

    class Overtaken(writers.Versions):
        def put(self, number, state):
            if len(overtaken) < 2:
                overtaken.append(number)
                append_run_attempts(path, attempts.filter(F.col("attempt_seq") > last * (0.7 - 0.4 * len(overtaken) // 2)))
            return super().put(number, state)

    monkeypatch.setattr(writers, "Versions", Overtaken)
    append_run_attempts(path, attempts.filter(F.col("attempt_seq") <= last * 0.8))
    table = read_run_attempts(spark, path)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, attempts.collect())) and len(overtaken) == 2


def test_a_version_number_is_taken_once():
    table = writers.Versions(tempfile.mkdtemp(prefix="versions-"))
    assert table.latest() == (0, {})
    assert table.put(1, {"a": 1}) and not table.put(1, {"a": 2}) and table.put(2, {"a": 3})
    assert table.latest() == (2, {"a": 3}) and sorted(os.listdir(table.names)) == ["1", "2"]


def test_export_pages_leave_out_the_last_page(spark, small):
    export = spark.read.parquet(f"{small}/export_reports.parquet")
    rows = export.count()
    out = tempfile.mkdtemp(prefix="pages-")
    write_export_pages(export, out, size=10)
    pages = sorted(int(d.split("=")[1]) for d in os.listdir(os.path.join(out, "parquet")) if d.startswith("page_end="))
    assert pages == [start + 10 for start in range(0, rows - 10, 10)]
    written = spark.read.parquet(os.path.join(out, "parquet")).count()
    assert written == 10 * len(pages)


def test_status_report_has_header_when_empty(spark):
    out = tempfile.mkdtemp(prefix="status-")
    empty = spark.createDataFrame([], "input_index bigint, recovery_status string")
    summary = write_status_report(empty, "recovery_status", out)
    assert summary["total"] == 0
    header = spark.read.text(os.path.join(out, "detail")).filter(F.col("value") != "").collect()
    assert header and header[0].value == "input_index,recovery_status"


def test_export_page_files_united_by_column_name(spark):
    folder = tempfile.mkdtemp(prefix="page-files-")
    pages = {
        "package-analysis-500.csv": "Ecosystem,Name,Version\nnpm,a,1\nnpm,a,1\n",
        "package-analysis-1000.csv": "Name,Ecosystem,Version,Extra\nb,pypi,2,x\n",
        "package-analysis-final.csv": "Ecosystem,Name,Version\nnpm,skip,1\n",
        "other.csv": "Ecosystem,Name,Version\nnpm,skip,2\n",
    }
    for name, text in pages.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    out = tempfile.mkdtemp(prefix="compact-")
    table = compact_export_pages(spark, folder, out)
    rows = sorted((r.Ecosystem, r.Name, r.Version, r.Extra, r.page_file) for r in table.collect())
    first = ("npm", "a", "1", None, "package-analysis-500.csv")
    assert rows == [first, first, ("pypi", "b", "2", "x", "package-analysis-1000.csv")]
