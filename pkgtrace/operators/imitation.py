"""Malicious package names that are one slip of the keyboard away from another package's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _forms(name: Column) -> Column:
    """Hashes of the name and of the name without each one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def one_slip(a: Column, b: Column) -> Column:
    """Whether one character was added, removed or replaced, or two neighbours were swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    is_swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & (F.levenshtein(a, b) == 2)
    return (F.levenshtein(a, b) == 1) | F.when(is_swap, swapped).otherwise(False)


def imitated_names(malicious: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of a malicious name and a listed one of the same ecosystem, one slip apart.

    ``malicious`` has ``k_ecosystem, k_name, advisory_id`` and ``names`` has
    ``k_ecosystem, k_name``, both normalized.  Malicious and empty names are no
    one's to imitate.  Names one slip apart are equal once each has lost at
    most one character, so candidates come from a join on these shorter forms.
    """
    package = ["k_ecosystem", "k_name"]
    bad = malicious.filter("k_name != ''").groupBy(*package).agg(F.count_distinct("advisory_id").alias("advisories"))
    listed = names.filter("k_name != ''").select(*package).distinct().join(bad, package, "left_anti")
    bad = bad.select("*", F.explode(_forms(F.col("k_name"))).alias("form"))
    listed = listed.select("k_ecosystem", F.col("k_name").alias("imitated"), F.explode(_forms(F.col("k_name"))).alias("form"))
    pairs = bad.join(listed, ["k_ecosystem", "form"]).select(*package, "imitated", "advisories").distinct()
    return pairs.filter(one_slip(F.col("k_name"), F.col("imitated")))
