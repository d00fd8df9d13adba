"""Admission of local-round reports and the choice of one report per key.

A report is a candidate when its file name ends in ``.json`` and it parsed
with an object package.  It is admitted when its embedded key has a local
attempt in the same round.  Per round the best candidate has the highest
score, ties going to the smallest file name; across rounds the round of
higher priority always wins, even with a worse trace.

Plan shape, chosen for skewed keys: ranking runs on a narrow projection, the
per-(round, key) best is a map-side-combined ``min`` of a struct, so a key
holding a third of all reports still reduces to one row per task before any
shuffle; admission then joins one row per (round, key) on each side, and the
cross-round choice is a second small aggregate.  Wide rows (the event lists)
are fetched only for the winners, by ``report_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.operators.attempts import latest_local_attempts
from pkgtrace.operators.reports import quality_columns


def candidate_reports(reports: DataFrame) -> DataFrame:
    """Result files that parsed with an object package and end in ``.json``."""
    return reports.filter(F.col("file_name").endswith(".json") & F.col("package").isNotNull()
                          & F.col("raw_text").isNull())


def graded_candidates(reports: DataFrame) -> DataFrame:
    """Narrow per-report ranking table: ids, round, key and trace grade."""
    cands = candidate_reports(reports)
    q = quality_columns(cands)
    narrow = cands.select(
        "report_id", "round", "priority", "file_name", "mtime",
        F.col("package.Ecosystem").alias("_eco"), F.col("package.Name").alias("_name"),
        F.col("package.Version").alias("_version"),
        q["Analysis_Status"].alias("Analysis_Status"), q["populated"].alias("populated"),
        q["Trace_Valid"].alias("Trace_Valid"), q["score"].alias("score"),
    )
    return with_key(narrow, "_eco", "_name", "_version").drop("_eco", "_name", "_version")


def round_winners(graded: DataFrame) -> DataFrame:
    """Best candidate per (round, key): highest score, then smallest file name
    (then smallest report id, so the choice is total)."""
    best = F.min(F.struct(
        (-F.col("score")).alias("neg_score"), F.col("file_name"), F.col("report_id"),
        F.col("priority"), F.col("score"), F.col("Analysis_Status"), F.col("populated"), F.col("Trace_Valid"),
    )).alias("w")
    return (graded.groupBy("round", *KEY_COLUMNS).agg(best)
            .select("round", *KEY_COLUMNS, "w.report_id", "w.file_name", "w.priority", "w.score",
                    "w.Analysis_Status", "w.populated", "w.Trace_Valid"))


def admitted_round_winners(reports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per-round winners whose key has a latest local attempt in that round,
    with the attempt's ``timed_out`` and ``local_archive``."""
    winners = round_winners(graded_candidates(reports))
    latest = latest_local_attempts(manifest).select("round", *KEY_COLUMNS, "timed_out", "local_archive")
    return winners.join(latest, ["round", *KEY_COLUMNS], "inner")


def best_admitted(admitted: DataFrame) -> DataFrame:
    """One row per key: the admitted round winner of highest priority."""
    cols = [c for c in admitted.columns if c not in KEY_COLUMNS]
    best = F.max(F.struct(F.col("priority").alias("_p"), *[F.col(c) for c in cols])).alias("b")
    return admitted.groupBy(*KEY_COLUMNS).agg(best).select(*KEY_COLUMNS, *[F.col(f"b.{c}").alias(c) for c in cols])


def best_report_per_key(reports: DataFrame, manifest: DataFrame) -> DataFrame:
    """The one admitted report representing each key after merging rounds."""
    return best_admitted(admitted_round_winners(reports, manifest))
