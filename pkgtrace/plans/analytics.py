"""Cross-checks and comparisons over the dataset builds and their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.operators.admission import admitted_round_winners, graded_candidates
from pkgtrace.operators.reports import FEATURE_COLUMNS


def _keyed(dataset: DataFrame) -> DataFrame:
    if "k_ecosystem" in dataset.columns:
        return dataset
    return with_key(dataset, "Ecosystem", "Name", "Version")


def legacy_current_diff(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per key present in either build: row counts and whether some row of
    each build is malicious (false when absent)."""
    def per_key(df, prefix):
        return _keyed(df).groupBy(*KEY_COLUMNS).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.max((F.col("Label") == 1).cast("int")).alias(f"_{prefix}_mal"))
    out = per_key(current, "current").join(per_key(legacy, "legacy"), list(KEY_COLUMNS), "full_outer")
    return out.select(*KEY_COLUMNS,
                      F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint").alias("current_rows"),
                      F.coalesce(F.col("legacy_rows"), F.lit(0)).cast("bigint").alias("legacy_rows"),
                      F.coalesce(F.col("_current_mal") == 1, F.lit(False)).alias("current_malicious"),
                      F.coalesce(F.col("_legacy_mal") == 1, F.lit(False)).alias("legacy_malicious"))


def dataset_consistency(dataset: DataFrame) -> DataFrame:
    """Violation counts of the invariants a correct build keeps (all 0)."""
    keyed = _keyed(dataset)
    empty_lists = None
    for c in FEATURE_COLUMNS:
        e = F.coalesce(F.size(F.col(c)), F.lit(0)) == 0
        empty_lists = e if empty_lists is None else (empty_lists & e)
    per_key = keyed.groupBy(*KEY_COLUMNS).agg(
        F.count_if(F.col("Label") == 0).alias("_benign"), F.count_if(F.col("Label") == 1).alias("_mal"),
        F.count_if((F.col("Label") == 0) & (F.col("Analysis_Status") != "not_applicable")).alias("_status"),
        F.count_if((F.col("Label") == 1) & F.col("Trace_Valid") & empty_lists).alias("_lists"))
    checks = {"key_in_both_labels": F.count_if((F.col("_benign") > 0) & (F.col("_mal") > 0)),
              "malicious_key_repeated": F.count_if(F.col("_mal") > 1),
              "benign_not_applicable": F.sum("_status"), "invalid_without_lists": F.sum("_lists")}
    counts = per_key.agg(*[violations.alias(check) for check, violations in checks.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), F.coalesce(check, F.lit(0)).cast("bigint").alias("violations"))
        for check in checks])))


def advisory_trace_status(catalogue: DataFrame, dataset: DataFrame) -> DataFrame:
    """Per advisory catalogue row: whether its key has a malicious dataset
    row, and that row's status and source.  An empty version never matches."""
    cat = with_key(catalogue, "ecosystem", "name", "version")
    mal = (_keyed(dataset).filter(F.col("Label") == 1)
           .groupBy(*KEY_COLUMNS).agg(F.min(F.struct("Analysis_Status", "Simulation_Source")).alias("_m")))
    joined = cat.join(mal, list(KEY_COLUMNS), "left")
    hit = F.col("_m").isNotNull() & (F.col("k_version") != "")
    return joined.select("advisory_id", hit.alias("in_dataset"),
                         F.when(hit, F.col("_m.Analysis_Status")).alias("Analysis_Status"),
                         F.when(hit, F.col("_m.Simulation_Source")).alias("Simulation_Source"))


def benign_overlap(export: DataFrame, malicious_keys: DataFrame) -> DataFrame:
    """Keys both in the export and among admitted malicious keys, with the
    number of export rows the dataset drops for each.

    Export rows are counted per key first (combined map-side), so the join
    sees one row per key on each side.
    """
    counts = (with_key(export.select(F.col("package.Ecosystem").alias("_e"), F.col("package.Name").alias("_n"),
                                     F.col("package.Version").alias("_v")), "_e", "_n", "_v")
              .groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("export_rows")))
    return counts.join(malicious_keys.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "inner")


def round_comparison(reports: DataFrame, manifest: DataFrame) -> DataFrame:
    """For keys admitted in both rounds: each round's best trace, the round
    the dataset keeps (higher priority) and whether it has the lower score."""
    winners = admitted_round_winners(reports, manifest)
    per_key = winners.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rounds"),
        F.min(F.struct("priority", "round", "score", "Analysis_Status", "populated")).alias("_lo"),
        F.max(F.struct("priority", "round", "score", "Analysis_Status", "populated")).alias("_hi"))
    both = per_key.filter((F.col("_rounds") >= 2) & (F.col("_lo.priority") == 0) & (F.col("_hi.priority") == 1))
    return both.select(*KEY_COLUMNS,
                       F.col("_lo.Analysis_Status").alias("status_0"), F.col("_lo.populated").alias("populated_0"),
                       F.col("_hi.Analysis_Status").alias("status_1"), F.col("_hi.populated").alias("populated_1"),
                       F.col("_hi.round").alias("kept_round"),
                       (F.col("_hi.score") < F.col("_lo.score")).alias("worse_kept"))


def repeated_report_files(reports: DataFrame) -> DataFrame:
    """Coordinates with several result files in one round, the span of their
    file times and how many are completed traces."""
    graded = graded_candidates(reports)
    grouped = graded.groupBy("round", *KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"), F.min("mtime").alias("first_mtime"), F.max("mtime").alias("last_mtime"),
        F.count_if(F.col("Analysis_Status") == "completed").alias("completed_files"))
    return grouped.filter(F.col("files") > 1)


__all__ = ["legacy_current_diff", "dataset_consistency", "advisory_trace_status", "benign_overlap",
           "round_comparison", "repeated_report_files", "candidate_reports"]
