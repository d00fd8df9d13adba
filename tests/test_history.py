"""The dataset over time against builds from cut tables; dossiers against counts in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.jobs import core, extra
from pkgtrace.plans.dataset import build_labelled_dataset
from pkgtrace.plans.history import dataset_growth

TABLES = ("run_reports", "run_attempts", "export_reports", "attack_metrics")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_growth_equals_builds_from_the_rows_known_by_then(spark, request, folder):
    root = request.getfixturevalue(folder)
    reports, attempts, export, metrics = (spark.read.parquet(f"{root}/{t}.parquet") for t in TABLES)
    got = {r.month: tuple(r)[1:] for r in dataset_growth(reports, attempts, export).collect()}
    months = sorted(got)
    for month in {months[len(months) // 3], months[2 * len(months) // 3], months[-1]}:
        known = build_labelled_dataset(
            reports.filter(F.date_format(F.timestamp_seconds("mtime"), "yyyy-MM") <= month), attempts,
            export.filter(F.date_format("created_ts", "yyyy-MM") <= month), metrics)
        counts = Counter((r.Label, r.Analysis_Status == "completed") for r in known.select("Label", "Analysis_Status").collect())
        assert got[month] == (counts[0, False], counts[1, False] + counts[1, True], counts[1, True])
    malicious = [got[m][1] for m in months]
    assert malicious == sorted(malicious)


def test_a_later_report_replaces_the_trace_and_turns_benign_rows(spark):
    """Made-up rows: a package is exported as harmless, then completes a run, then fails in a later round."""
    day = 86400
    phase = "struct<Status:string,Files:array<string>,Sockets:array<string>,Commands:array<string>,DNS:array<string>>"
    package = ("npm", "p", "1")

    def report(number, round_name, priority, time, status):
        phases = {p: (status, None, None, None, None) for p in ("import", "install")}
        return number, round_name, priority, f"{number}.json", time, package, phases, None
    reports = spark.createDataFrame(
        [report(1, "a", 0, 32 * day, "completed"), report(2, "b", 1, 60 * day - 1 + day, "error_analysis"),
         report(3, "a", 0, 95 * day, "completed")],
        "report_id long, round string, priority int, file_name string, mtime long, "
        f"package struct<Ecosystem:string,Name:string,Version:string>, analysis map<string,{phase}>, raw_text string")
    attempts = spark.createDataFrame(
        [(i, r, "2023-01-01T00:00:00", "NPM", "P ", "1", "backstabbers", "/p.tgz", "0", "false") for i, r in enumerate("ab")],
        "attempt_seq long, round string, timestamp_utc string, ecosystem string, name string, version string, source string, "
        "local_archive string, returncode string, timed_out string")
    export = spark.sql("""SELECT named_struct('Ecosystem', 'npm', 'Name', name, 'Version', '1') AS package,
                          timestamp_ntz'1970-01-05' AS created_ts FROM VALUES ('p'), ('p'), ('q') AS t(name)""")
    rows = sorted(map(tuple, dataset_growth(reports, attempts, export).collect()))
    assert rows == [("1970-01", 3, 0, 0), ("1970-02", 1, 1, 1), ("1970-03", 1, 1, 0), ("1970-04", 1, 1, 0)]


def test_dossiers_count_every_table(spark, odd):
    rows = extra.package_dossiers(spark, odd).collect()
    got = {tuple(r)[:3]: r for r in rows}
    assert len(got) == len(rows) and all(name and version for _, name, version in got)

    def count(table, *columns):
        keys = with_key(spark.read.parquet(f"{odd}/{table}.parquet"), *columns).select(*KEY_COLUMNS).collect()
        return Counter(tuple(k) for k in keys if k.k_name and k.k_version)
    plain = ("ecosystem", "name", "version")
    nested = [F.col(f"package.{f}") for f in ("Ecosystem", "Name", "Version")]
    for column, expected in (("attempts", count("run_attempts", *plain)), ("released_rows", count("released_dataset", *plain)),
                             ("export_rows", count("export_reports", *nested))):
        assert {k: r[column] for k, r in got.items() if r[column]} == dict(expected)
    labels = core.labelled_dataset(spark, odd, keep_keys=True).filter("k_name != '' AND k_version != ''")
    expected = {(tuple(r)[:3], *tuple(r)[3:]) for r in labels.select(*KEY_COLUMNS, "Label", "Analysis_Status", "Sub_Label").collect()}
    assert {(k, r.label, r.status, r.attack_type) for k, r in got.items() if r.label is not None} == expected
    assert all(any(tuple(r)[3:9]) for r in rows)
