"""Approximate, graph and model jobs checked against brute force on
collected rows of the small tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS
from pkgtrace.jobs import core, extra
from pkgtrace.operators import models
from pkgtrace.operators.approx import package_keys
from pkgtrace.operators.reports import FEATURE_COLUMNS


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_distinct_estimate_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.k_ecosystem: r for r in extra.approx_distinct_packages(spark, root).collect()}
    t = core._t(spark, root)
    exact = package_keys(t.run_reports, t.export_reports).groupBy("k_ecosystem").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(*KEY_COLUMNS).alias("distinct"))
    for r in exact.collect():
        assert got[r.k_ecosystem].exact_rows == r.rows
        assert abs(got[r.k_ecosystem].estimate - r.distinct) <= 0.05 * r.distinct


def test_record_quantiles_rank_bound(spark, odd):
    got = extra.approx_record_quantiles(spark, odd).collect()
    reports = spark.read.parquet(f"{odd}/run_reports.parquet").filter("package IS NOT NULL")
    sizes = {}
    for r in reports.collect():
        a = r.analysis or {}
        n = sum(len(a[p].Files or []) for p in ("import", "install") if p in a and a[p] is not None)
        sizes.setdefault(r.round, []).append(n)
    assert {(r.round, r.q) for r in got} == {(k, q) for k in sizes for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(sizes[r.round])
        n = len(values)
        below = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        target = r.q * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n


def test_archive_components_match_union_find(spark, small):
    got = {r.file_id: (r.component, r.size) for r in extra.shared_archive_components(spark, small).collect()}
    listing = spark.read.parquet(f"{small}/archive_files.parquet")
    nodes = listing.filter("content IS NOT NULL AND length(content) > 0").select(
        "file_id", F.sha2("content", 256).alias("sha")).collect()
    manifests = {r.file_id: (r.k_ecosystem, r.k_name, r.k_version)
                 for r in extra.archives.embedded_manifests(listing).collect() if r.k_ecosystem is not None}
    edges = [(n.file_id, ("sha", n.sha)) for n in nodes]
    edges += [(fid, ("key", key)) for fid, key in manifests.items() if fid in {n.file_id for n in nodes}]
    find = _union_find([(("f", a), ("h", b)) for a, b in edges])
    groups = {}
    for n in nodes:
        groups.setdefault(find(("f", n.file_id)), []).append(n.file_id)
    expected = {fid: (min(members), len(members)) for members in groups.values() for fid in members}
    assert got == expected


def test_trace_classifier_scores_held_out_keys(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = extra.malicious_trace_classifier(spark, root)
    rows = scored.collect()
    assert rows
    assert all(0.0 <= r.malicious_probability <= 1.0 for r in rows)
    assert {r.Label for r in rows} == {0, 1} and models.held_out_auc(scored) >= 0.9


def test_attack_types_are_told_by_their_commands(spark):
    """Made-up traces: each attack type runs commands of its own."""
    types = {"dropper": "curl payload", "spyware": "cat passwords", "miner": "xmrig pool"}
    rows = [("npm", f"p{i}", "1", 1, kind, [f'{{"Command":["sh","-c","{types[kind]} {i % 7}"]}}'])
            for i in range(300) for kind in [list(types)[i % 3]]]
    dataset = spark.createDataFrame(rows, "Ecosystem string, Name string, Version string, Label int, Sub_Label string, "
                                          "install_Commands array<string>")
    others = {c: F.lit(None).cast("array<string>") for c in FEATURE_COLUMNS if c != "install_Commands"}
    scored = models.attack_type_classifier(dataset.withColumns(others))
    assert scored.count() > 30 and models.held_out_accuracy(scored, "Sub_Label", "predicted_Sub_Label") >= 0.95
