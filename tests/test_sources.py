"""File readers on small files written by the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pkgtrace.sources.files import read_advisories, read_attack_metrics, read_run_manifest
from pkgtrace.sources.reports import (ingest_round_reports, read_report_files, read_report_json,
                                      summarize_report_files)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_manifest_requires_columns_and_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="manifest-")
    good = _write(folder, "runs.csv", "ecosystem,name,version,source,local_archive,timed_out,returncode\n"
                                      "npm,a,1,backstabbers,/x/a.tgz,True,0\nnpm,b,2,registry,,,\n")
    rows = read_run_manifest(spark, good, "r1").orderBy("attempt_seq").collect()
    assert [(r.attempt_seq, r.round, r.timestamp_utc, r.timed_out, r.returncode) for r in rows] == [
        (1, "r1", "", "True", "0"), (2, "r1", "", "", "")]
    bad = _write(folder, "bad.csv", "ecosystem,name,version\nnpm,a,1\n")
    with pytest.raises(ValueError):
        read_run_manifest(spark, bad, "r1")


def test_attack_metrics_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="metrics-")
    path = _write(folder, "m.csv", "pkg_type,name,version,attack_type\nnpm,a,,typo\npypi,b,1,\n")
    rows = read_attack_metrics(spark, path).orderBy("metric_seq").collect()
    assert [(r.metric_seq, r.pkg_type, r.version, r.attack_type, r.hide) for r in rows] == [
        (1, "npm", "", "typo", ""), (2, "pypi", "1", "", "")]


def test_advisories_skip_or_fail_on_bad_files(spark):
    folder = tempfile.mkdtemp(prefix="osv-")
    record = {"id": "MAL-1", "modified": "2024-01-01T00:00:00Z",
              "affected": [{"package": {"ecosystem": "npm", "name": "x"}, "versions": ["1.0"]}],
              "references": [{"type": "WEB", "url": "https://example.test/a"}]}
    _write(folder, "a/MAL-1.json", json.dumps(record, indent=2))
    _write(folder, "b/MAL-2.json", '{"id": "MAL-2", "affected": [')  # made-up truncated file
    rows = read_advisories(spark, folder).collect()
    assert [r.advisory_id for r in rows] == ["MAL-1"]
    assert rows[0].affected[0].versions == ["1.0"]
    with pytest.raises(Exception):
        read_advisories(spark, folder, skip_bad=False).collect()


def test_every_report_file_is_accounted_for(spark):
    folder = tempfile.mkdtemp(prefix="report files-")
    # Made-up result files, some of them damaged on purpose.
    texts = {"good.json": '{"Package":{"Name":"a"},"Analysis":{"import":{"Files":[{"Path":"/x"},"y"],"DNS":3},"install":"no"}}',
             "empty.json": "", "cut.json": '{"Package":{"Name"', "two.json": '{"Package":{}} {}', "list.json": "[1]",
             "deep/text.json": '{"Package":"a"}'}
    for name, text in texts.items():
        _write(folder, name, text)
    files = read_report_files(spark, folder)
    got = {r.file_name: tuple(r)[1:] for r in summarize_report_files(files).collect()}
    bad = (None, None, None, None)
    assert got == {"good.json": ("read", None, "a", None, 2), "empty.json": ("empty", *bad), "cut.json": ("bad_json", *bad),
                   "two.json": ("bad_json", *bad), "list.json": ("package_not_object", *bad),
                   "text.json": ("package_not_object", *bad)}
    good, quarantine = ingest_round_reports(read_report_json(spark, folder, "r", 0, recursive=True))
    assert [r.analysis["import"].Files for r in good.collect()] == [['{"Path":"/x"}', "y"]]
    assert {r.file_name: r.reason for r in quarantine.collect()} == {
        "empty.json": "unparsable", "cut.json": "unparsable", "two.json": "unparsable",
        "list.json": "package_not_object", "text.json": "package_not_object"}
    with pytest.raises(ValueError, match="cut.json"):
        read_report_files(spark, folder, strict=True)
