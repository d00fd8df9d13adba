"""Dataset statistics and status reports on made-up rows with answers written by hand."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pkgtrace.jobs import core, extra
from pkgtrace.operators import stats
from pkgtrace.operators.reports import FEATURE_COLUMNS
from pkgtrace.plans.analytics import dataset_consistency

ROWS = [("npm", "a", "1", 0, "", "not_applicable", True, 1), ("npm", "a", "1", 1, "typo", "completed", True, 0),
        ("npm", "a", "1", 1, None, "completed", False, 0), ("pypi", "b", "", 1, "", "error", True, 2),
        (None, "c", "2", 0, "", "completed", True, 0)]


@pytest.fixture(scope="module")
def dataset(spark):
    rows = spark.createDataFrame(ROWS, "Ecosystem string, Name string, Version string, Label int, Sub_Label string, "
                                       "Analysis_Status string, Trace_Valid boolean, n int")
    events = {c: F.array_repeat(F.lit("{}"), F.col("n")) for c in FEATURE_COLUMNS[:1]}
    none = {c: F.lit(None).cast("array<string>") for c in FEATURE_COLUMNS[1:]}
    return rows.withColumns({**events, **none}).drop("n")


def test_label_distribution(dataset):
    assert {(r.dimension, r.value): r.row_count for r in stats.label_distribution(dataset).collect()} == {
        ("total", ""): 5, ("Ecosystem", "npm"): 3, ("Ecosystem", "pypi"): 1, ("Label", "0"): 2, ("Label", "1"): 3,
        ("Sub_Label", ""): 3, ("Sub_Label", "typo"): 1}
    assert [tuple(r) for r in stats.label_distribution(dataset.limit(0)).collect()] == [("total", "", 0)]


def test_snapshot_composition(dataset):
    assert {r.measure: (r["count"], r.share) for r in stats.snapshot_composition(dataset).collect()} == {
        "total": (5, None), "benign": (2, None), "malicious": (3, None), "malicious_share": (None, 0.6),
        "status:completed": (2, None), "status:error": (1, None)}
    assert {r.measure: (r["count"], r.share) for r in stats.snapshot_composition(dataset.limit(0)).collect()} == {
        "total": (0, None), "benign": (0, None), "malicious": (0, None), "malicious_share": (None, None)}


def test_consistency_counts_each_violation(dataset):
    assert {r.check: r.violations for r in dataset_consistency(dataset).collect()} == {
        "key_in_both_labels": 1, "malicious_key_repeated": 1, "benign_not_applicable": 1, "invalid_without_lists": 1}
    assert {r.violations for r in dataset_consistency(dataset.limit(0)).collect()} == {0}


@pytest.mark.parametrize("statistic", [core.label_distribution, core.snapshot_composition, extra.dataset_consistency])
def test_statistics_read_the_dataset_once(spark, small, statistic):
    def scans(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("file_name#")

    assert 0 < scans(statistic(spark, small)) <= scans(core.labelled_dataset(spark, small, keep_keys=True))


def test_archive_digests(spark, odd):
    listing = spark.read.parquet(f"{odd}/archive_files.parquet").filter("content IS NOT NULL").collect()
    expected = {r.file_id: (*(hashlib.new(kind, r.content).hexdigest() for kind in ("md5", "sha1", "sha256", "sha512")),
                            len(r.content)) for r in listing}
    assert {r.file_id: tuple(r)[1:] for r in core.archive_digests(spark, odd).collect()} == expected


def test_status_reports_add_up(spark, odd):
    """Summaries and coverage against the rows of the reports they sum up, which are in the order of the requests."""
    audit = core.audit_archive_recovery(spark, odd).collect()
    assert [r.input_index for r in audit] == list(range(1, len(audit) + 1))
    statuses = Counter(r.recovery_status for r in audit)
    assert {r.status: r["count"] for r in core.audit_status_summary(spark, odd).collect()} == {None: len(audit), **statuses}
    coverage = core.archive_coverage(spark, odd).collect()
    assert Counter({(r.ecosystem, r.recovery_status): r["rows"] for r in coverage}) == Counter(
        (r.ecosystem, r.recovery_status) for r in audit)
    candidates = [(r.ecosystem, r.name, r.version) for r in core.recovery_candidates(spark, odd).orderBy("candidate_index").collect()]
    verified = core.verify_recovered_artifacts(spark, odd).collect()
    assert [(r.ecosystem, r.name, r.version) for r in verified] == candidates
    assert {r.status: r["count"] for r in core.recovery_status_summary(spark, odd).collect()} == {
        None: len(verified), **Counter(r.status for r in verified)}
