"""Continuous versions of the manifest and admission jobs.

Each is a Structured Streaming aggregation keyed by (round, key) with no
watermark: state is kept for every key (a late manifest row must still be
able to win, so nothing may be dropped), and the aggregates are the same
order-insensitive ``max``/``min`` of structs as the batch jobs.  Whatever the
arrival order and batch sizes, the drained result equals the batch result.
The checkpoint holds source offsets and state, so a restart neither loses
nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgtrace.functions.keys import KEY_COLUMNS, strip_text, with_key
from pkgtrace.operators.admission import best_admitted, candidate_reports
from pkgtrace.operators.attempts import local_attempts, timed_out_flag
from pkgtrace.operators.reports import quality_columns
from pkgtrace.sources.reports import quarantine_reason
from pkgtrace.streaming.tables import read_changelog, run_to_end, start_update_query

ROUND_KEY = ("round", *KEY_COLUMNS)


def latest_attempt_aggregate(attempts: DataFrame) -> DataFrame:
    local = with_key(local_attempts(attempts), "ecosystem", "name", "version")
    return local.groupBy(*ROUND_KEY).agg(F.max(F.struct(
        F.coalesce(F.col("timestamp_utc"), F.lit("")).alias("timestamp_utc"),
        F.col("attempt_seq"), F.col("timed_out").alias("timed_out_text"),
        F.col("local_archive"))).alias("best"))


def stream_latest_attempts(spark: SparkSession, attempts: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Drain ``attempts`` (a stream) into the latest local attempt per
    (round, key) and return the resulting table."""
    q = start_update_query(latest_attempt_aggregate(attempts), f"{out_dir}/latest", checkpoint)
    run_to_end(q)
    latest = read_changelog(spark, f"{out_dir}/latest", ROUND_KEY)
    return latest.select(*ROUND_KEY, "best.attempt_seq", "best.timestamp_utc",
                         timed_out_flag(F.col("best.timed_out_text")).alias("timed_out"),
                         strip_text(F.col("best.local_archive")).alias("local_archive"))


REPORT_BEST = T.StructType([
    T.StructField("neg_score", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("report_id", T.LongType()), T.StructField("priority", T.IntegerType()),
    T.StructField("score", T.LongType()),
])


def admission_aggregate(reports: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per (round, key): the best candidate report so far and whether a local
    attempt exists.  Reports and attempts may arrive in any order."""
    cands = candidate_reports(reports)
    q = quality_columns(cands)
    rep = with_key(cands.select("round", "report_id", "priority", "file_name", q["score"].alias("score"),
                                F.col("package.Ecosystem").alias("_e"), F.col("package.Name").alias("_n"),
                                F.col("package.Version").alias("_v")), "_e", "_n", "_v")
    rep = rep.select(*ROUND_KEY, F.struct((-F.col("score")).alias("neg_score"), "file_name", "report_id",
                                          "priority", "score").alias("r"),
                     F.lit(0).alias("a"))
    att = with_key(local_attempts(attempts), "ecosystem", "name", "version").select(
        *ROUND_KEY, F.lit(None).cast(REPORT_BEST).alias("r"), F.lit(1).alias("a"))
    return rep.unionByName(att).groupBy(*ROUND_KEY).agg(F.min("r").alias("best"), F.max("a").alias("admitted"))


def stream_round_admission(spark: SparkSession, reports: DataFrame, attempts: DataFrame, out_dir: str,
                           checkpoint: str) -> DataFrame:
    """Drain both streams and return the winners table (one row per admitted
    key: the best report of the highest-priority admitting round)."""
    q = start_update_query(admission_aggregate(reports, attempts), f"{out_dir}/rounds", checkpoint)
    run_to_end(q)
    rounds = read_changelog(spark, f"{out_dir}/rounds", ROUND_KEY)
    admitted = rounds.filter((F.col("admitted") == 1) & F.col("best").isNotNull()).select(
        *ROUND_KEY, F.col("best.priority").alias("priority"), F.col("best.report_id").alias("report_id"),
        F.col("best.score").alias("score"))
    return best_admitted(admitted).select(*KEY_COLUMNS, "report_id", "round", "score")


def status_aggregate(reports: DataFrame) -> DataFrame:
    good = reports.withColumn("_reason", quarantine_reason()).filter(F.col("_reason").isNull())
    q = quality_columns(good)
    graded = good.select("round", q["Analysis_Status"].alias("Analysis_Status"), q["Trace_Valid"].alias("valid"))
    return graded.groupBy("round", "Analysis_Status").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("valid").alias("valid"))


def stream_status_counts(spark: SparkSession, reports: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Live counts per (round, status) and a running quarantine.

    Two queries share the source: the counts (stateful, update mode) and the
    quarantine (append mode into a Parquet file sink, exactly once through
    its own commit log).
    """
    counts = start_update_query(status_aggregate(reports), f"{out_dir}/counts", f"{checkpoint}/counts")
    bad = (reports.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())
           .select("report_id", "round", "file_name", "reason"))
    quarantine = (bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
                  .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    run_to_end(counts, quarantine)
    return read_changelog(spark, f"{out_dir}/counts", ["round", "Analysis_Status"]).select(
        "round", "Analysis_Status", F.col("reports").cast("bigint"), F.col("valid").cast("bigint"))
