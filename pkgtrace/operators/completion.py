"""Has a coordinate already been analysed?

A request counts as done when some result file is named
``<prefix>.json`` or ``<prefix>.<anything>.json`` for its result prefix, embeds
a package whose normalized ecosystem and name equal the request's (and whose
raw version equals the request's, unless that is empty), and has at least one
phase of any name with Status exactly ``completed``.

The prefix test is turned into an equi-join: every way of cutting a result
file name at a dot gives one candidate prefix (a handful per file).  Both
sides are first reduced to distinct coordinates, so a package with thousands
of reports and requests meets itself once, never pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import normalize_ecosystem, normalize_name
from pkgtrace.functions.paths import result_prefix


def completed_report_prefixes(reports: DataFrame) -> DataFrame:
    """Distinct (candidate prefix, embedded key, raw version) of result files
    that have a completed phase."""
    a = F.col("analysis")
    has_completed = F.exists(F.map_values(a), lambda ph: ph.getField("Status") == "completed")
    files = (reports.filter(F.col("package").isNotNull() & F.col("raw_text").isNull()
                            & F.col("file_name").endswith(".json") & F.coalesce(has_completed, F.lit(False)))
             .select("file_name", F.col("package.Ecosystem").alias("_eco"), F.col("package.Name").alias("_name"),
                     F.coalesce(F.col("package.Version"), F.lit("")).alias("_raw_version")))
    stem = F.expr("substr(file_name, 1, length(file_name) - 5)")
    with_stem = files.withColumn("_stem", stem)
    # Cut points: every '.' in the stem, plus the end of the stem itself.
    cuts = F.filter(F.sequence(F.lit(1), F.length(F.col("_stem")) + 1),
                    lambda i: (i == F.length(F.col("_stem")) + 1) | (F.substr(F.col("_stem"), i, F.lit(1)) == "."))
    exploded = with_stem.select(F.explode(cuts).alias("_cut"), "_stem", "_eco", "_name", "_raw_version")
    prefixes = exploded.select(F.substr(F.col("_stem"), F.lit(1), F.col("_cut") - 1).alias("prefix"),
                               "_eco", "_name", "_raw_version")
    eco = normalize_ecosystem(F.col("_eco"))
    return prefixes.select("prefix", eco.alias("r_eco"), "_name", "_raw_version") \
        .withColumn("r_name", normalize_name(F.col("r_eco"), F.col("_name"))) \
        .select("prefix", "r_eco", "r_name", "_raw_version").distinct()


def completed_coordinates(coords: DataFrame, reports: DataFrame) -> DataFrame:
    """``completed`` for each distinct (ecosystem, name, version) of ``coords``
    (ecosystem normalized, name and version stripped)."""
    distinct = coords.select("ecosystem", "name", "version").distinct()
    distinct = distinct.withColumns({
        "prefix": result_prefix(F.col("ecosystem"), F.col("name"), F.col("version")),
        "q_eco": normalize_ecosystem(F.col("ecosystem")),
    }).withColumn("q_name", normalize_name(F.col("q_eco"), F.col("name")))
    done = completed_report_prefixes(reports)
    cond = ((distinct["prefix"] == done["prefix"]) & (distinct["q_eco"] == done["r_eco"])
            & (distinct["q_name"] == done["r_name"])
            & ((distinct["version"] == "") | (distinct["version"] == done["_raw_version"])))
    hits = distinct.join(done, cond, "left_semi").select("ecosystem", "name", "version") \
        .withColumn("completed", F.lit(True))
    return distinct.select("ecosystem", "name", "version").join(hits, ["ecosystem", "name", "version"], "left") \
        .withColumn("completed", F.coalesce(F.col("completed"), F.lit(False)))


def completed_flags(coords: DataFrame, reports: DataFrame, seq_col: str = "request_seq") -> DataFrame:
    """One row per request: ``completed`` as defined above."""
    flags = completed_coordinates(coords, reports)
    return coords.join(flags, ["ecosystem", "name", "version"], "left").select(
        seq_col, F.coalesce(F.col("completed"), F.lit(False)).alias("completed"))
