"""Dataset statistics.

Every statistic is one aggregation pass with map-side combining; list sizes
are read with ``size`` and never exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.operators.reports import FEATURES, PHASES

ATTACK_ATTRIBUTES = ("pkg_type", "location", "function", "attack_type", "trigger_mechanism", "hide")


def list_size(c: str):
    return F.coalesce(F.size(F.col(c)), F.lit(0))


def feature_total(feature: str):
    """Import plus install size of one event type, null lists counting 0."""
    return sum(list_size(f"{p}_{feature}") for p in PHASES)


def record_total():
    return sum(list_size(f"{p}_{f}") for p in PHASES for f in FEATURES)


def label_distribution(dataset: DataFrame) -> DataFrame:
    """Row total, then row counts per value of Ecosystem, Label and Sub_Label
    (nulls dropped, '' counted, values compared as written).

    All counts add up the rows per combination of the three, so the dataset is
    read once.
    """
    combined = dataset.groupBy("Ecosystem", "Label", "Sub_Label").agg(F.count(F.lit(1)).alias("row_count"))

    def counted(dimension: str, value):
        return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"), "row_count")

    rows = combined.select(F.inline(F.array(
        counted("total", F.lit("")), *[counted(c, F.col(c)) for c in ("Ecosystem", "Label", "Sub_Label")])))
    none = dataset.sparkSession.createDataFrame([("total", "", 0)], "dimension string, value string, row_count bigint")
    return (rows.filter(F.col("value").isNotNull()).unionByName(none)
            .groupBy("dimension", "value").agg(F.sum("row_count").alias("row_count")))


def attack_profile(metrics: DataFrame) -> DataFrame:
    """Row counts per value of each taxonomy column, blank cells left out."""
    stacked = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTACK_ATTRIBUTES
    ])).alias("a")).select("a.*").filter(F.col("value").isNotNull() & (F.col("value") != ""))
    return stacked.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("row_count"))


def ecosystems_per_label(dataset: DataFrame) -> DataFrame:
    """Exact number of distinct non-null Ecosystem values per Label."""
    return dataset.groupBy("Label").agg(F.count_distinct("Ecosystem").alias("ecosystem_count"))


def package_counts(dataset: DataFrame) -> DataFrame:
    """Row counts by (Sub_Label, Ecosystem) and by (Label, Ecosystem) in one
    pass with grouping sets; groups with a null key value are dropped."""
    grouped = (dataset.groupingSets([["Sub_Label", "Ecosystem"], ["Label", "Ecosystem"]],
                                    "Sub_Label", "Label", "Ecosystem")
               .agg(F.count(F.lit(1)).alias("Package_Count"), F.grouping_id().alias("_gid")))
    # grouping_id bits follow (Sub_Label, Label, Ecosystem): 2 means Label is
    # aggregated away (the sub_label set), 4 means Sub_Label is.
    by_sub = grouped.filter((F.col("_gid") == 2) & F.col("Sub_Label").isNotNull() & F.col("Ecosystem").isNotNull())
    by_label = grouped.filter((F.col("_gid") == 4) & F.col("Label").isNotNull() & F.col("Ecosystem").isNotNull())
    cols = ["grouping", "Sub_Label", "Label", "Ecosystem", "Package_Count"]
    return (by_sub.withColumn("grouping", F.lit("sub_label")).select(*cols)
            .unionByName(by_label.withColumn("grouping", F.lit("label")).select(*cols)))


def snapshot_composition(dataset: DataFrame) -> DataFrame:
    """Totals, benign and malicious counts, malicious share, and malicious
    reports per analysis status.

    All add up the rows per label and status, so the dataset is read once.
    """
    combined = dataset.groupBy("Label", "Analysis_Status").agg(F.count(F.lit(1)).alias("n"))
    benign, malicious = (F.when(F.col("Label") == label, F.col("n")).otherwise(F.lit(0)) for label in (0, 1))

    def counted(measure, count):
        return F.struct(measure.alias("measure"), count.cast("bigint").alias("count"), malicious.cast("bigint").alias("part"))

    status = F.when(F.col("Label") == 1, F.concat(F.lit("status:"), F.col("Analysis_Status")))
    rows = combined.select(F.inline(F.array(
        counted(F.lit("total"), F.col("n")), counted(F.lit("benign"), benign), counted(F.lit("malicious"), malicious),
        counted(F.lit("malicious_share"), F.col("n")), counted(status, F.col("n")))))
    fixed = [(measure, 0, 0) for measure in ("total", "benign", "malicious", "malicious_share")]
    none = dataset.sparkSession.createDataFrame(fixed, "measure string, count bigint, part bigint")
    summed = (rows.filter(F.col("measure").isNotNull()).unionByName(none)
              .groupBy("measure").agg(F.sum("count").alias("count"), F.sum("part").alias("part")))
    is_share = F.col("measure") == "malicious_share"
    return summed.select("measure", F.when(~is_share, F.col("count")).alias("count"),
                         F.when(is_share, F.try_divide(F.col("part").cast("double"), F.col("count"))).alias("share"))


def event_volume(dataset: DataFrame) -> DataFrame:
    """Over malicious rows: reports, records, mean and exact median records
    per report, and the mean per event type."""
    mal = dataset.filter(F.col("Label") == 1).select(
        record_total().alias("_records"), *[feature_total(f).alias(f"_{f}") for f in FEATURES])
    agg = mal.agg(
        F.count(F.lit(1)).cast("double").alias("reports"),
        F.sum("_records").cast("double").alias("records"),
        F.avg("_records").alias("mean_per_report"),
        F.median("_records").cast("double").alias("median_per_report"),
        *[F.avg(f"_{f}").alias(f"mean_{f}") for f in FEATURES],
    )
    names = ["reports", "records", "mean_per_report", "median_per_report", *[f"mean_{f}" for f in FEATURES]]
    n = F.col("reports")
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 F.when(n > 0, F.col(m).cast("double")).alias("value")) for m in names
    ])).alias("v")).select("v.*")


def sub_label_coverage(dataset: DataFrame) -> DataFrame:
    mal = dataset.filter(F.col("Label") == 1)
    return mal.groupBy("Ecosystem").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Sub_Label") != "").alias("labelled"),
    ).withColumn("share", F.col("labelled").cast("double") / F.col("rows"))


def commands_by_attack_type(dataset: DataFrame) -> DataFrame:
    mal = dataset.filter(F.col("Label") == 1)
    return mal.groupBy("Sub_Label").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(list_size("install_Commands") > 0).alias("with_install_commands"),
    ).withColumn("share", F.col("with_install_commands").cast("double") / F.col("reports"))


def event_profile_by_label(dataset: DataFrame) -> DataFrame:
    """Mean records of each event type per report, by Label and normalized
    ecosystem (the dataset must carry ``k_ecosystem``)."""
    return dataset.groupBy("Label", "k_ecosystem").agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.avg(feature_total(f)).alias(f"mean_{f.lower()}") for f in FEATURES])
