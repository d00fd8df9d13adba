"""Cheap sizing statistics with bounded error.

Both use Spark's mergeable sketches, so every task summarizes its share and
only small sketches are shuffled: HyperLogLog++ for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import with_key
from pkgtrace.operators.reports import PHASES, analysis_type, phase

# Relative standard deviation of the distinct-count sketch; 0.01 keeps the
# estimate within a few percent with overwhelming probability.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def package_keys(reports: DataFrame, export: DataFrame) -> DataFrame:
    """Normalized keys of every report with a package and every export row."""
    rep = reports.filter(F.col("package").isNotNull()).select("package")
    exp = export.select("package")
    pooled = rep.unionByName(exp).select(F.col("package.Ecosystem").alias("_e"), F.col("package.Name").alias("_n"),
                                         F.col("package.Version").alias("_v"))
    return with_key(pooled, "_e", "_n", "_v")


def approx_distinct_packages(reports: DataFrame, export: DataFrame) -> DataFrame:
    """Per ecosystem: input rows, and the estimated number of distinct keys."""
    keys = package_keys(reports, export)
    key_text = F.concat_ws("\u0000", "k_ecosystem", "k_name", "k_version")
    return keys.groupBy("k_ecosystem").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(key_text, DISTINCT_RSD).cast("double").alias("estimate"))


def approx_record_quantiles(reports: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Per round and quantile: an approximate quantile of file-event records
    (import plus install Files sizes) per report."""
    dtype = analysis_type(reports)
    a = F.col("analysis")
    records = sum(F.coalesce(F.size(phase(a, dtype, p).getField("Files")), F.lit(0)) for p in PHASES)
    rows = reports.filter(F.col("package").isNotNull()).select("round", records.alias("records"))
    q = rows.groupBy("round").agg(
        F.percentile_approx("records", list(quantiles), QUANTILE_ACCURACY).alias("_values"))
    return q.select("round", F.explode(F.arrays_zip(
        F.array(*[F.lit(float(x)) for x in quantiles]).alias("q"), F.col("_values").alias("v"))).alias("_z")) \
        .select("round", F.col("_z.q").alias("q"), F.col("_z.v").cast("double").alias("value"))
