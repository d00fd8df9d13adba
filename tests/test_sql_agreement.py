"""Every job with a DuckDB statement returns the statement's rows, on the
small tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from pkgtrace.jobs import core, duckdb_sql, extra
from tests.sql_compare import compare

CASES = {
    "normalize_coordinates": (core.normalize_coordinates, duckdb_sql.NORMALIZE_COORDINATES),
    "read_coordinates": (core.read_coordinates, duckdb_sql.READ_COORDINATES),
    "result_prefixes": (core.result_prefixes, duckdb_sql.RESULT_PREFIXES),
    "trace_quality": (core.trace_quality, duckdb_sql.TRACE_QUALITY),
    "flatten_reports": (core.flatten_reports, duckdb_sql.FLATTEN_REPORTS),
    "latest_local_attempts": (core.latest_local_attempts, duckdb_sql.LATEST_LOCAL_ATTEMPTS),
    "timeout_rates": (core.timeout_rates, duckdb_sql.TIMEOUT_RATES),
    "epoch_seconds": (core.epoch_seconds, duckdb_sql.EPOCH_SECONDS),
    "manifest_anomalies": (core.manifest_anomalies, duckdb_sql.MANIFEST_ANOMALIES),
    "ingest_run_manifest": (core.ingest_run_manifest, duckdb_sql.INGEST_RUN_MANIFEST),
    "best_report_per_key": (core.best_report_per_key, duckdb_sql.BEST_REPORT_PER_KEY),
    "sub_labels": (core.sub_labels, duckdb_sql.SUB_LABELS),
    "build_labelled_dataset": (core.build_labelled_dataset, duckdb_sql.BUILD_LABELLED_DATASET),
    "snapshot_composition": (core.snapshot_composition, duckdb_sql.SNAPSHOT_COMPOSITION),
    "label_distribution": (core.label_distribution, duckdb_sql.LABEL_DISTRIBUTION),
    "ecosystems_per_label": (core.ecosystems_per_label, duckdb_sql.ECOSYSTEMS_PER_LABEL),
    "package_counts": (core.package_counts, duckdb_sql.PACKAGE_COUNTS),
    "event_volume": (core.event_volume, duckdb_sql.EVENT_VOLUME),
    "sub_label_coverage": (core.sub_label_coverage, duckdb_sql.SUB_LABEL_COVERAGE),
    "commands_by_attack_type": (core.commands_by_attack_type, duckdb_sql.COMMANDS_BY_ATTACK_TYPE),
    "event_profile_by_label": (core.event_profile_by_label, duckdb_sql.EVENT_PROFILE_BY_LABEL),
    "dataset_consistency": (extra.dataset_consistency, duckdb_sql.DATASET_CONSISTENCY),
    "benign_overlap": (extra.benign_overlap, duckdb_sql.BENIGN_OVERLAP),
    "attack_profile": (core.attack_profile, duckdb_sql.ATTACK_PROFILE),
    "export_repeats": (extra.export_repeats, duckdb_sql.EXPORT_REPEATS),
    "advisory_catalogue": (core.advisory_catalogue, duckdb_sql.ADVISORY_CATALOGUE),
    "label_export_by_catalogue": (core.label_export_by_catalogue, duckdb_sql.LABEL_EXPORT_BY_CATALOGUE),
    "filename_catalogue": (core.filename_catalogue, duckdb_sql.FILENAME_CATALOGUE),
    "scan_archives": (core.scan_archives, duckdb_sql.SCAN_ARCHIVES),
    "export_pages": (extra.export_pages, duckdb_sql.EXPORT_PAGES),
    "advisory_reference_index": (core.advisory_reference_index, duckdb_sql.ADVISORY_REFERENCE_INDEX),
    "repeated_report_files": (extra.repeated_report_files, duckdb_sql.REPEATED_REPORT_FILES),
}


MORE = {
    "completed_flags": (core.completed_flags, duckdb_sql.COMPLETED_FLAGS),
    "archive_path_index": (core.archive_path_index, duckdb_sql.ARCHIVE_PATH_INDEX),
    "resolve_archives": (core.resolve_archives, duckdb_sql.RESOLVE_ARCHIVES),
    "plan_sandbox_runs": (core.plan_sandbox_runs, duckdb_sql.PLAN_SANDBOX_RUNS),
    "sub_labels_by_prefix": (core.sub_labels_by_prefix, duckdb_sql.SUB_LABELS_BY_PREFIX),
    "build_legacy_dataset": (core.build_legacy_dataset, duckdb_sql.BUILD_LEGACY_DATASET),
    "legacy_current_diff": (extra.legacy_current_diff, duckdb_sql.LEGACY_CURRENT_DIFF),
    "advisory_trace_status": (extra.advisory_trace_status, duckdb_sql.ADVISORY_TRACE_STATUS),
    "round_comparison": (extra.round_comparison, duckdb_sql.ROUND_COMPARISON),
    "number_attempts": (core.number_attempts, duckdb_sql.NUMBER_ATTEMPTS),
    "explode_events": (core.explode_events, duckdb_sql.EXPLODE_EVENTS),
    "inspect_reports": (core.inspect_reports, duckdb_sql.INSPECT_REPORTS),
    "ingest_round_reports": (extra.ingest_round_reports, duckdb_sql.INGEST_ROUND_REPORTS),
    "append_run_attempts": (extra.append_run_attempts, duckdb_sql.APPEND_RUN_ATTEMPTS),
    "run_summary": (core.run_summary, duckdb_sql.RUN_SUMMARY),
    "analysis_backlog": (core.analysis_backlog, duckdb_sql.ANALYSIS_BACKLOG),
    "metadata_urls": (core.metadata_urls, duckdb_sql.METADATA_URLS),
    "top_contacted_hosts": (extra.top_contacted_hosts, duckdb_sql.TOP_CONTACTED_HOSTS),
    "metadata_leads": (core.metadata_leads, duckdb_sql.METADATA_LEADS),
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted([*CASES, *MORE]))
def test_job_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = {**CASES, **MORE}[name]
    compare(job(spark, root), root, sql)
