"""The labelled datasets.

``build_labelled_dataset`` is the current 18-column build: the best admitted
local-round report per key as malicious, plus the benign export rows whose key
was not admitted.  ``build_legacy_dataset`` is the older 13-column build that
labels the export against an archive-name catalogue and keeps every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.operators.admission import best_report_per_key, candidate_reports
from pkgtrace.operators.labels import label_by_catalogue, sub_labels_by_prefix, with_sub_labels
from pkgtrace.operators.reports import FEATURE_COLUMNS, feature_columns, package_columns

BASE_COLUMNS = ("Ecosystem", "Version", "Name", *FEATURE_COLUMNS, "Label", "Sub_Label")
QUALITY_COLUMNS = ("Simulation_Source", "Analysis_Status", "Trace_Valid", "Timed_Out", "Local_Archive")
DATASET_COLUMNS = (*BASE_COLUMNS, *QUALITY_COLUMNS)
BENIGN_SOURCE = "bigquery_benign"


def malicious_rows(reports: DataFrame, manifest: DataFrame, metrics: DataFrame,
                   winners: DataFrame | None = None) -> DataFrame:
    """One dataset row per admitted key.

    The winners (``best_report_per_key``, computed here unless given) are
    chosen on a narrow table; the event lists of the winning reports are then
    fetched by ``report_id`` (unique, so that join is never skewed).
    """
    if winners is None:
        winners = best_report_per_key(reports, manifest)
    winners = with_sub_labels(winners, metrics)
    wide = candidate_reports(reports)
    wide = wide.select("report_id", F.col("package.Name").alias("_raw_name"),
                       F.col("package.Version").alias("_raw_version"),
                       *[c.alias(n) for n, c in feature_columns(wide).items()])
    rows = winners.join(wide, "report_id", "inner")
    return rows.select(
        F.col("k_ecosystem").alias("Ecosystem"),
        F.coalesce(F.col("_raw_version"), F.lit("")).alias("Version"),
        F.coalesce(F.col("_raw_name"), F.lit("")).alias("Name"),
        *FEATURE_COLUMNS,
        F.lit(1).alias("Label"), "Sub_Label",
        F.col("round").alias("Simulation_Source"), "Analysis_Status", "Trace_Valid",
        F.col("timed_out").alias("Timed_Out"), F.col("local_archive").alias("Local_Archive"),
        *KEY_COLUMNS,
    )


def benign_rows(export: DataFrame) -> DataFrame:
    """Every export row (repeats kept) as a benign dataset row with its key."""
    pkg = package_columns(null_as_empty=False)
    rows = export.select(pkg["Ecosystem"].alias("Ecosystem"), pkg["Version"].alias("Version"),
                         pkg["Name"].alias("Name"),
                         *[c.alias(n) for n, c in feature_columns(export).items()])
    rows = rows.select(
        "Ecosystem", "Version", "Name", *FEATURE_COLUMNS,
        F.lit(0).alias("Label"), F.lit("").alias("Sub_Label"), F.lit(BENIGN_SOURCE).alias("Simulation_Source"),
        F.lit("not_applicable").alias("Analysis_Status"), F.lit(True).alias("Trace_Valid"),
        F.lit(False).alias("Timed_Out"), F.lit("").alias("Local_Archive"),
    )
    return with_key(rows, "Ecosystem", "Name", "Version")


def build_labelled_dataset(reports: DataFrame, manifest: DataFrame, export: DataFrame, metrics: DataFrame,
                           keep_keys: bool = False) -> DataFrame:
    """The current dataset: malicious winners plus benign rows of other keys.

    The benign side is an anti-join against one row per malicious key; a hot
    key on the export side is split by adaptive skew-join handling, and the
    key table is broadcast at runtime whenever it proves small.
    """
    required = ("ecosystem", "name", "version", "source", "local_archive", "timed_out")
    missing = [c for c in required if c not in manifest.columns]
    if missing:
        raise ValueError(f"run manifest lacks required columns: {', '.join(missing)}")
    winners = best_report_per_key(reports, manifest)
    mal = malicious_rows(reports, manifest, metrics, winners)
    # The anti-join takes its keys from the narrow winners table, which the
    # malicious side shares (its shuffle is reused), not from the wide rows.
    ben = benign_rows(export).join(winners.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_anti")
    out = ben.unionByName(mal)
    cols = [*DATASET_COLUMNS, *KEY_COLUMNS] if keep_keys else list(DATASET_COLUMNS)
    return out.select(*cols)


def legacy_report_rows(reports: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every parsed ``.json`` report, all rounds, labelled malicious with the
    prefix-matched attack type."""
    cands = candidate_reports(reports)
    labels = sub_labels_by_prefix(cands, metrics)
    pkg = package_columns()
    rows = cands.select("report_id", pkg["Ecosystem"].alias("Ecosystem"), pkg["Version"].alias("Version"),
                        pkg["Name"].alias("Name"), *[c.alias(n) for n, c in feature_columns(cands).items()])
    return (rows.join(labels, "report_id", "left")
            .select("Ecosystem", "Version", "Name", *FEATURE_COLUMNS, F.lit(1).alias("Label"), "Sub_Label"))


def legacy_export_rows(export: DataFrame, catalogue: DataFrame) -> DataFrame:
    pkg = package_columns(null_as_empty=False)
    rows = export.select(pkg["Ecosystem"].alias("Ecosystem"), pkg["Version"].alias("Version"),
                         pkg["Name"].alias("Name"), *[c.alias(n) for n, c in feature_columns(export).items()])
    labelled = label_by_catalogue(rows, catalogue, "Ecosystem", "Name", "Version")
    return labelled.select("Ecosystem", "Version", "Name", *FEATURE_COLUMNS, "Label",
                           F.lit(None).cast("string").alias("Sub_Label"))


def build_legacy_dataset(export: DataFrame, reports: DataFrame, catalogue: DataFrame, metrics: DataFrame) -> DataFrame:
    """The 13-column legacy dataset: export rows labelled by raw catalogue
    match, plus every parsed report as malicious (no admission, no dedup)."""
    return legacy_export_rows(export, catalogue).unionByName(legacy_report_rows(reports, metrics))


def unparsable_reports(reports: DataFrame) -> DataFrame:
    """Result files the legacy build must reject and report: bad JSON."""
    return reports.filter(F.col("raw_text").isNotNull()).select("report_id", "round", "file_name")
