"""Jobs over a folder of input tables (continued): ingestion, export paging,
cross-checks, sizing statistics, clusters, classifiers and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.jobs.core import _t, labelled_dataset, legacy_dataset
from pkgtrace.operators import addresses, admission, approx, archives, attempts, behaviours, catalogue, events, graph, models, payloads
from pkgtrace.operators.advisories import advisory_reference_index
from pkgtrace.operators.reports import FEATURE_COLUMNS, feature_columns
from pkgtrace.plans import analytics, history, releases
from pkgtrace.plans.dataset import BENIGN_SOURCE
from pkgtrace.session import cut_lineage, shared_dir
from pkgtrace.sources import export as export_source
from pkgtrace.sources.reports import ingest_round_reports as _ingest
from pkgtrace.sources.reports import write_ingested
from pkgtrace.sources.writers import append_run_attempts as _append
from pkgtrace.sources.writers import publish, read_run_attempts
from pkgtrace.streaming import admission as stream_admission
from pkgtrace.streaming.incremental import refresh_dataset_incremental as _refresh
from pkgtrace.streaming.recalls import stream_benign_recalls as _stream_recalls
from pkgtrace.streaming.tables import table_stream


# --- ingestion and export ---------------------------------------------------

def ingest_round_reports(spark, root) -> DataFrame:
    """Good reports stored by round, the others in quarantine beside them; returns the stored good ones."""
    good, quarantine = _ingest(_t(spark, root).run_reports)
    folder = shared_dir(spark, "round-reports")
    write_ingested(good, quarantine, folder)
    return spark.read.schema(good.schema).parquet(f"{folder}/reports").select(*good.columns)


def export_pages(spark, root) -> DataFrame:
    """The export written page by page; returns which row went to which page."""
    pages = export_source.write_export_pages(_t(spark, root).export_reports, shared_dir(spark, "export-pages"))
    return pages.select("row_number", "page_end")


def export_repeats(spark, root) -> DataFrame:
    return export_source.export_repeats(_t(spark, root).export_reports)


def append_run_attempts(spark, root) -> DataFrame:
    """Append the run manifest to a fresh manifest table twice over; the
    second pass adds nothing, and the table is returned in seq order."""
    target = shared_dir(spark, "manifest") + "/analysis_runs"
    batch = _t(spark, root).run_attempts
    _append(target, batch)
    _append(target, batch)
    return read_run_attempts(spark, target).select(*batch.columns).orderBy("attempt_seq")


# --- cross-checks -----------------------------------------------------------

def legacy_current_diff(spark, root) -> DataFrame:
    return analytics.legacy_current_diff(labelled_dataset(spark, root, keep_keys=True), legacy_dataset(spark, root))


def dataset_consistency(spark, root) -> DataFrame:
    return analytics.dataset_consistency(labelled_dataset(spark, root, keep_keys=True))


def advisory_trace_status(spark, root) -> DataFrame:
    cat = catalogue.advisory_catalogue(_t(spark, root).advisories)
    return analytics.advisory_trace_status(cat, labelled_dataset(spark, root, keep_keys=True))


def benign_overlap(spark, root) -> DataFrame:
    t = _t(spark, root)
    keys = admission.best_report_per_key(t.run_reports, t.run_attempts)
    return analytics.benign_overlap(t.export_reports, keys)


def round_comparison(spark, root) -> DataFrame:
    t = _t(spark, root)
    return analytics.round_comparison(t.run_reports, t.run_attempts)


def repeated_report_files(spark, root) -> DataFrame:
    return analytics.repeated_report_files(_t(spark, root).run_reports)


# --- releases ---------------------------------------------------------------

def attack_type_by_ecosystem(spark, root) -> DataFrame:
    return releases.attack_type_by_ecosystem(labelled_dataset(spark, root))


def snapshot_diff(spark, root) -> DataFrame:
    """Changes since the last release, stored with the number of keys per change."""
    old = with_key(_t(spark, root).released_dataset, "ecosystem", "name", "version")
    diff = cut_lineage(releases.snapshot_diff(old, labelled_dataset(spark, root, keep_keys=True)))
    return publish(diff, "release-changes", per_change=diff.groupBy("change").count())


def reconcile_runs(spark, root) -> DataFrame:
    t = _t(spark, root)
    return releases.reconcile_runs(t.run_attempts, t.run_reports)


def known_malware_funnel(spark, root) -> DataFrame:
    t = _t(spark, root)
    return releases.known_malware_funnel(
        advisory_reference_index(t.advisories), archives.archive_content_index(t.archive_files),
        attempts.latest_local_attempts(t.run_attempts), admission.best_report_per_key(t.run_reports, t.run_attempts))


def suspect_versions(spark, root) -> DataFrame:
    return releases.suspect_versions(labelled_dataset(spark, root, keep_keys=True))


def malicious_indicators(spark, root) -> DataFrame:
    """Indicators of malicious packages, published as a file."""
    return publish(releases.malicious_indicators(labelled_dataset(spark, root, keep_keys=True)), "indicators")


def archive_payloads(spark, root) -> DataFrame:
    """Files inside all archives by content, published beside the archives that could not be read."""
    t = _t(spark, root)
    read = payloads.read_payloads(t.archive_files, t.fetched_artifacts)
    return publish(payloads.archive_payloads(read), "archive-payloads", unreadable=payloads.unreadable_archives(read))


# --- history and behaviour --------------------------------------------------

def dataset_growth(spark, root) -> DataFrame:
    """Size of the dataset at the end of each month."""
    t = _t(spark, root)
    return history.dataset_growth(t.run_reports, t.run_attempts, t.export_reports)


def package_dossiers(spark, root) -> DataFrame:
    """All that is known of each package version, published as a file."""
    t = _t(spark, root)
    good, _ = _ingest(t.run_reports)
    return publish(history.package_dossiers(
        t.advisories, archives.archive_content_index(t.archive_files), t.run_attempts, good, t.export_reports,
        t.released_dataset, labelled_dataset(spark, root, keep_keys=True)), "dossiers")


def unkept_behaviour(spark, root) -> DataFrame:
    t = _t(spark, root)
    return behaviours.unkept_behaviour(t.run_reports, t.run_attempts)


def trace_families(spark, root) -> DataFrame:
    return behaviours.trace_families(labelled_dataset(spark, root, keep_keys=True))


def retro_hunt(spark, root, new_round: str = "recovered_local", old_round: str = "bkc_local") -> DataFrame:
    """Addresses of the newest round in the traces of the round before and of the benign export."""
    t = _t(spark, root)
    good, _ = _ingest(t.run_reports)

    def traces(rows: DataFrame, source, trace_id: str) -> DataFrame:
        lists = [c.alias(name) for name, c in feature_columns(rows).items()]
        keyed = with_key(rows.select(source.alias("source"), F.col(trace_id).alias("trace_id"), "package", *lists),
                         F.col("package.Ecosystem"), F.col("package.Name"), F.col("package.Version"))
        return keyed.select("source", "trace_id", *KEY_COLUMNS, *FEATURE_COLUMNS)

    reports = traces(good, F.col("round"), "report_id")
    older = reports.filter(F.col("source") == old_round).unionByName(
        traces(t.export_reports, F.lit(BENIGN_SOURCE), "row_number"))
    return addresses.find_addresses(addresses.socket_addresses(reports.filter(F.col("source") == new_round)), older)


# --- sizing statistics ------------------------------------------------------

def approx_distinct_packages(spark, root) -> DataFrame:
    t = _t(spark, root)
    return approx.approx_distinct_packages(t.run_reports, t.export_reports)


def approx_record_quantiles(spark, root) -> DataFrame:
    return approx.approx_record_quantiles(_t(spark, root).run_reports)


def frequent_file_paths(spark, root) -> DataFrame:
    return events.frequent_file_paths(labelled_dataset(spark, root))


def top_contacted_hosts(spark, root) -> DataFrame:
    return events.top_contacted_hosts(labelled_dataset(spark, root, keep_keys=True))


# --- clusters ---------------------------------------------------------------

def shared_archive_components(spark, root) -> DataFrame:
    """Archive files linked by equal content or an equal embedded key."""
    listing = _t(spark, root).archive_files
    nodes = listing.filter(F.col("content").isNotNull() & (F.length("content") > 0))
    by_digest = nodes.select(F.col("file_id").alias("node"),
                             F.concat(F.lit("sha:"), F.sha2("content", 256)).alias("hub"))
    manifests = archives.embedded_manifests(nodes).filter(F.col("k_ecosystem").isNotNull())
    by_key = manifests.select(F.col("file_id").alias("node"),
                              F.concat(F.lit("key:"), F.concat_ws("|", *KEY_COLUMNS)).alias("hub"))
    comps = graph.components_via_hubs(by_digest.unionByName(by_key))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("file_id"), "component",
                                                 F.col("size").cast("bigint").alias("size"))


def host_package_components(spark, root) -> DataFrame:
    """Malicious keys linked through the hosts they contact."""
    edges = events.host_edges(labelled_dataset(spark, root, keep_keys=True))
    edges = edges.withColumn("node", F.concat_ws("|", *KEY_COLUMNS))
    comps = graph.components_via_hubs(edges.select("node", F.col("host").alias("hub")))
    per_comp = (edges.join(comps, "node").groupBy("component")
                .agg(F.count_distinct("node").alias("keys"), F.count_distinct("host").alias("hosts")))
    node_keys = edges.select("node", *KEY_COLUMNS).distinct()
    return (node_keys.join(comps, "node").join(per_comp, "component")
            .select(*KEY_COLUMNS, "component", F.col("keys").cast("bigint"), F.col("hosts").cast("bigint")))


# --- classifiers ------------------------------------------------------------

def malicious_trace_classifier(spark, root) -> DataFrame:
    return models.malicious_trace_classifier(labelled_dataset(spark, root, keep_keys=True))


def attack_type_classifier(spark, root) -> DataFrame:
    return models.attack_type_classifier(labelled_dataset(spark, root, keep_keys=True))


# --- streaming --------------------------------------------------------------

def _streams(spark: SparkSession, root: str, *names):
    t = _t(spark, root)
    return [table_stream(spark, t.path(n)) for n in names]


def stream_latest_attempts(spark, root) -> DataFrame:
    (attempts,) = _streams(spark, root, "run_attempts")
    work = shared_dir(spark, "latest-attempts")
    return stream_admission.stream_latest_attempts(spark, attempts, f"{work}/out", f"{work}/checkpoint")


def stream_round_admission(spark, root) -> DataFrame:
    reports, attempts = _streams(spark, root, "run_reports", "run_attempts")
    work = shared_dir(spark, "round-admission")
    return stream_admission.stream_round_admission(spark, reports, attempts, f"{work}/out", f"{work}/checkpoint")


def stream_status_counts(spark, root) -> DataFrame:
    (reports,) = _streams(spark, root, "run_reports")
    work = shared_dir(spark, "status-counts")
    return stream_admission.stream_status_counts(spark, reports, f"{work}/out", f"{work}/checkpoint")


def stream_benign_recalls(spark, root) -> DataFrame:
    (advisories,) = _streams(spark, root, "advisories")
    work = shared_dir(spark, "benign-recalls")
    return _stream_recalls(spark, advisories, _t(spark, root).released_dataset, f"{work}/out", f"{work}/checkpoint")


def refresh_dataset_incremental(spark, root) -> DataFrame:
    t = _t(spark, root)
    reports, attempts = _streams(spark, root, "run_reports", "run_attempts")
    work = shared_dir(spark, "dataset-refresh")
    return _refresh(spark, reports, attempts, t.export_reports, t.attack_metrics, f"{work}/out",
                    f"{work}/checkpoint")
