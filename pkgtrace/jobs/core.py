"""Jobs over a folder of input tables: each takes ``(spark, root)`` and
returns the result DataFrame without running it.

These are the entry points a scheduler calls; the operators they compose
live in ``pkgtrace.operators`` and ``pkgtrace.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.functions.leads import with_metadata_leads
from pkgtrace.functions.paths import result_prefix
from pkgtrace.operators import admission, archives, attempts, catalogue, reports, stats
from pkgtrace.operators.advisories import advisory_reference_index as _reference_index
from pkgtrace.operators.completion import completed_flags as _completed_flags
from pkgtrace.operators.labels import sub_labels_by_prefix as _sub_labels_by_prefix
from pkgtrace.operators.labels import with_sub_labels
from pkgtrace.plans import audit as audit_plan
from pkgtrace.plans import dataset as dataset_plan
from pkgtrace.plans import planning, recovery
from pkgtrace.session import cut_lineage
from pkgtrace.sources.coordinates import read_coordinates as _read_coordinates
from pkgtrace.sources.tables import Tables
from pkgtrace.sources.writers import publish, publish_status_report

# Hosts of the package mirrors the saved artifact table was fetched from.
MIRROR_HOSTS = ("npm.pkgmirror.test", "files.pkgmirror.test", "gems.pkgmirror.test", "crates.pkgmirror.test")


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- coordinates and keys ---------------------------------------------------

def read_coordinates(spark, root) -> DataFrame:
    return _read_coordinates(_t(spark, root).package_requests).orderBy("request_seq")


def normalize_coordinates(spark, root) -> DataFrame:
    req = _t(spark, root).package_requests
    return with_key(req, "ecosystem", "name", "version").select("request_seq", *KEY_COLUMNS)


def result_prefixes(spark, root) -> DataFrame:
    c = read_coordinates(spark, root)
    return c.select("request_seq", result_prefix(F.col("ecosystem"), F.col("name"), F.col("version")).alias("prefix"))


def metadata_urls(spark, root) -> DataFrame:
    return audit_plan.metadata_urls(read_coordinates(spark, root))


# --- reports ----------------------------------------------------------------

def flatten_reports(spark, root) -> DataFrame:
    return reports.flatten_reports(_t(spark, root).run_reports)


def trace_quality(spark, root) -> DataFrame:
    return reports.trace_quality(_t(spark, root).run_reports)


def inspect_reports(spark, root) -> DataFrame:
    return reports.inspect_reports(_t(spark, root).run_reports)


# --- manifest ---------------------------------------------------------------

def latest_local_attempts(spark, root) -> DataFrame:
    return attempts.latest_local_attempts(_t(spark, root).run_attempts)


def number_attempts(spark, root) -> DataFrame:
    return attempts.number_attempts(_t(spark, root).run_attempts)


def manifest_anomalies(spark, root) -> DataFrame:
    return attempts.manifest_anomalies(_t(spark, root).run_attempts)


def epoch_seconds(spark, root) -> DataFrame:
    return attempts.epoch_seconds(_t(spark, root).run_attempts)


def ingest_run_manifest(spark, root) -> DataFrame:
    return publish(attempts.ingest_run_manifest(_t(spark, root).run_attempts), "typed-manifest")


def timeout_rates(spark, root) -> DataFrame:
    latest = attempts.latest_local_attempts(_t(spark, root).run_attempts)
    return latest.groupBy("round", "k_ecosystem").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("timed_out").alias("timed_out"),
    ).withColumn("share", F.col("timed_out").cast("double") / F.col("attempts"))


# --- dataset ----------------------------------------------------------------

def best_report_per_key(spark, root) -> DataFrame:
    t = _t(spark, root)
    return admission.best_report_per_key(t.run_reports, t.run_attempts).select(
        *KEY_COLUMNS, "report_id", "round", "score")


def sub_labels(spark, root) -> DataFrame:
    t = _t(spark, root)
    keys = admission.best_report_per_key(t.run_reports, t.run_attempts).select(*KEY_COLUMNS)
    return with_sub_labels(keys, t.attack_metrics).select(*KEY_COLUMNS, "Sub_Label")


def labelled_dataset(spark, root, keep_keys: bool = False) -> DataFrame:
    t = _t(spark, root)
    return dataset_plan.build_labelled_dataset(t.run_reports, t.run_attempts, t.export_reports, t.attack_metrics,
                                               keep_keys=keep_keys)


def build_labelled_dataset(spark, root) -> DataFrame:
    """The current dataset, published as a new snapshot."""
    return publish(labelled_dataset(spark, root), "labelled-dataset")


def filename_catalogue(spark, root) -> DataFrame:
    return publish(catalogue.filename_catalogue(_t(spark, root).archive_files), "filename-catalogue")


def advisory_catalogue(spark, root) -> DataFrame:
    """The catalogue, published beside the advisories that name no package."""
    advisories = _t(spark, root).advisories
    return publish(catalogue.advisory_catalogue(advisories), "advisory-catalogue",
                   without_affected=catalogue.advisories_without_affected(advisories))


def legacy_dataset(spark, root) -> DataFrame:
    t = _t(spark, root)
    cat = catalogue.filename_catalogue(t.archive_files)
    return dataset_plan.build_legacy_dataset(t.export_reports, t.run_reports, cat, t.attack_metrics)


def build_legacy_dataset(spark, root) -> DataFrame:
    """The legacy dataset, published beside a list of the report files that did not parse."""
    return publish(legacy_dataset(spark, root), "legacy-dataset",
                   unparsable=dataset_plan.unparsable_reports(_t(spark, root).run_reports))


def sub_labels_by_prefix(spark, root) -> DataFrame:
    t = _t(spark, root)
    return _sub_labels_by_prefix(admission.candidate_reports(t.run_reports), t.attack_metrics)


def label_export_by_catalogue(spark, root) -> DataFrame:
    from pkgtrace.operators.labels import label_by_catalogue
    t = _t(spark, root)
    cat = catalogue.advisory_catalogue(t.advisories)
    rows = t.export_reports.select("row_number", F.col("package.Ecosystem").alias("Ecosystem"),
                                   F.col("package.Name").alias("Name"), F.col("package.Version").alias("Version"))
    labelled = label_by_catalogue(rows, cat, "Ecosystem", "Name", "Version")
    return publish(labelled.select("row_number", "Ecosystem", "Name", "Version", "Label"), "labelled-export")


# --- statistics -------------------------------------------------------------

def label_distribution(spark, root) -> DataFrame:
    return stats.label_distribution(labelled_dataset(spark, root))


def attack_profile(spark, root) -> DataFrame:
    return stats.attack_profile(_t(spark, root).attack_metrics)


def ecosystems_per_label(spark, root) -> DataFrame:
    return stats.ecosystems_per_label(labelled_dataset(spark, root))


def package_counts(spark, root) -> DataFrame:
    return stats.package_counts(labelled_dataset(spark, root))


def snapshot_composition(spark, root) -> DataFrame:
    return stats.snapshot_composition(labelled_dataset(spark, root))


def event_volume(spark, root) -> DataFrame:
    return stats.event_volume(labelled_dataset(spark, root))


def explode_events(spark, root) -> DataFrame:
    return reports.explode_events(labelled_dataset(spark, root))


def sub_label_coverage(spark, root) -> DataFrame:
    return stats.sub_label_coverage(labelled_dataset(spark, root))


def commands_by_attack_type(spark, root) -> DataFrame:
    return stats.commands_by_attack_type(labelled_dataset(spark, root))


def event_profile_by_label(spark, root) -> DataFrame:
    return stats.event_profile_by_label(labelled_dataset(spark, root, keep_keys=True))


# --- archives and planning --------------------------------------------------

def scan_archives(spark, root) -> DataFrame:
    return archives.scan_archives(_t(spark, root).archive_files)


def archive_path_index(spark, root) -> DataFrame:
    t = _t(spark, root)
    return archives.archive_path_index(t.archive_files, t.sidecars)


def resolve_archives(spark, root) -> DataFrame:
    t = _t(spark, root)
    return archives.resolve_archives(_read_coordinates(t.package_requests), t.archive_files, t.sidecars)


def completed_flags(spark, root) -> DataFrame:
    t = _t(spark, root)
    return _completed_flags(_read_coordinates(t.package_requests), t.run_reports)


def worklist(spark, root) -> DataFrame:
    t = _t(spark, root)
    return planning.plan_sandbox_runs(_read_coordinates(t.package_requests), t.archive_files, t.sidecars,
                                      t.run_reports)


def plan_sandbox_runs(spark, root) -> DataFrame:
    """The worklist, published for the sandbox hosts."""
    return publish(worklist(spark, root), "worklist")


def run_summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return planning.run_summary(worklist(spark, root), t.run_attempts, t.run_reports)


def advisory_reference_index(spark, root) -> DataFrame:
    return _reference_index(_t(spark, root).advisories)


def analysis_backlog(spark, root) -> DataFrame:
    t = _t(spark, root)
    return planning.analysis_backlog(_reference_index(t.advisories), t.run_reports, t.archive_files, t.sidecars)


def embedded_manifests(spark, root) -> DataFrame:
    return archives.embedded_manifests(_t(spark, root).archive_files)


def archive_content_index(spark, root) -> DataFrame:
    return archives.archive_content_index(_t(spark, root).archive_files)


def archive_digests(spark, root) -> DataFrame:
    return archives.archive_digests(_t(spark, root).archive_files)


# --- audit and recovery -----------------------------------------------------

def audit(spark, root, start: int = 1, limit: int | None = None) -> DataFrame:
    t = _t(spark, root)
    return audit_plan.audit_archive_recovery(
        _read_coordinates(t.package_requests), archives.archive_content_index(t.archive_files),
        _reference_index(t.advisories), t.registry_responses, start=start, limit=limit)


def audit_archive_recovery(spark, root) -> DataFrame:
    """The audit table, stored with a JSON summary of its statuses."""
    return publish_status_report(audit(spark, root), "recovery_status", "recovery-audit", order_by="input_index")


def audit_status_summary(spark, root) -> DataFrame:
    return audit_plan.status_summary(audit_archive_recovery(spark, root), "recovery_status")


def archive_coverage(spark, root) -> DataFrame:
    return audit_plan.archive_coverage(audit(spark, root))


def recovery_candidates(spark, root) -> DataFrame:
    return audit_plan.recovery_candidates(audit(spark, root))


def metadata_leads(spark, root) -> DataFrame:
    resp = with_key(_t(spark, root).registry_responses, "ecosystem", "name", "version")
    return with_metadata_leads(resp.select("response_id", "k_ecosystem", "status", "body"),
                               "k_ecosystem", "status", "body").select(
        "response_id", "repository_url", "artifact_url", "published_integrity")


def artifact_url_policy(spark, root) -> DataFrame:
    return recovery.artifact_url_policy(_t(spark, root).registry_responses, MIRROR_HOSTS)


def artifact_integrity(spark, root) -> DataFrame:
    t = _t(spark, root)
    return recovery.artifact_integrity(t.registry_responses, t.fetched_artifacts, MIRROR_HOSTS)


def _stored_candidates(spark, root) -> DataFrame:
    """Recovery candidates, stored once: verification reads them instead of
    re-running the audit above them."""
    return cut_lineage(recovery_candidates(spark, root))


def store_paths(spark, root) -> DataFrame:
    t = _t(spark, root)
    return recovery.store_paths(_stored_candidates(spark, root), t.registry_responses)


def verify_recovered_artifacts(spark, root) -> DataFrame:
    """One status per recovery candidate, published in candidate order with a summary."""
    t = _t(spark, root)
    verified = recovery.verify_recovered_artifacts(_stored_candidates(spark, root), t.registry_responses, t.fetched_artifacts,
                                                   t.archive_store, MIRROR_HOSTS, with_index=True)
    report = publish_status_report(verified, "status", "recovered-artifacts", order_by="candidate_index")
    return report.select(*recovery.RECOVERY_COLUMNS)


def store_conflicts(spark, root) -> DataFrame:
    t = _t(spark, root)
    return recovery.accepted_store_states(_stored_candidates(spark, root), t.registry_responses,
                                          t.fetched_artifacts, t.archive_store, MIRROR_HOSTS)


def recovery_status_summary(spark, root) -> DataFrame:
    return audit_plan.status_summary(verify_recovered_artifacts(spark, root), "status")
