"""Label operators: attack types (sub-labels) and catalogue labels.

All of them keep the row count of their input: they are left joins against a
table reduced to one row per join key first, so a repeated metrics or
catalogue row can never multiply report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key


def metric_labels(metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attack type per exact key and per version-less (ecosystem, name).

    A metrics row whose stripped version is '' is version-less.  The row with
    the greatest ``metric_seq`` wins; a null attack type reads as ''.
    """
    keyed = with_key(metrics, "pkg_type", "name", "version")
    last = F.max_by(F.coalesce(F.col("attack_type"), F.lit("")), F.col("metric_seq"))
    exact = (keyed.filter(F.col("k_version") != "").groupBy(*KEY_COLUMNS)
             .agg(last.alias("exact_label")))
    by_name = (keyed.filter(F.col("k_version") == "").groupBy("k_ecosystem", "k_name")
               .agg(last.alias("name_label")))
    return exact, by_name


def with_sub_labels(keys: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add ``Sub_Label`` to a table carrying ``k_ecosystem, k_name, k_version``:
    the exact-key attack type, else the version-less one, else ''.  An exact
    row with a blank type gives '' and blocks the fallback."""
    exact, by_name = metric_labels(metrics)
    out = (keys.join(exact, list(KEY_COLUMNS), "left")
           .join(by_name, ["k_ecosystem", "k_name"], "left"))
    label = F.when(F.col("exact_label").isNotNull(), F.col("exact_label")) \
        .otherwise(F.coalesce(F.col("name_label"), F.lit("")))
    return out.withColumn("Sub_Label", label).drop("exact_label", "name_label")


def sub_labels_by_prefix(reports: DataFrame, metrics: DataFrame, id_col: str = "report_id") -> DataFrame:
    """Legacy attack types: a metrics row matches a report when the report's
    lower-cased raw ecosystem starts with the lower-cased ``pkg_type``, the raw
    names are equal and, if the metrics version is set, the raw versions are
    equal.  The matching row with the greatest ``metric_seq`` wins; its null
    or blank type gives null; no match gives ''.

    The join is an equi-join on the raw name with the prefix and version tests
    as a residual predicate; metrics are first reduced to the last row per
    (name, pkg_type, version), which is all the rule can ever pick.
    """
    rep = reports.select(F.col(id_col).alias("_rid"),
                         F.lower(F.coalesce(F.col("package.Ecosystem"), F.lit(""))).alias("_eco"),
                         F.coalesce(F.col("package.Name"), F.lit("")).alias("_name"),
                         F.coalesce(F.col("package.Version"), F.lit("")).alias("_ver"))
    met = (metrics.select("metric_seq", F.col("name").alias("_m_name"),
                          F.lower(F.coalesce(F.col("pkg_type"), F.lit(""))).alias("_m_type"),
                          F.coalesce(F.col("version"), F.lit("")).alias("_m_ver"), "attack_type")
           .groupBy("_m_name", "_m_type", "_m_ver")
           .agg(F.max(F.struct("metric_seq", "attack_type")).alias("_last")))
    cond = ((rep["_name"] == met["_m_name"]) & rep["_eco"].startswith(met["_m_type"])
            & ((met["_m_ver"] == "") | (met["_m_ver"] == rep["_ver"])))
    matched = (rep.join(met, cond, "left")
               .groupBy("_rid")
               .agg(F.max("_last").alias("_win")))
    t = F.col("_win.attack_type")
    label = (F.when(F.col("_win").isNull(), F.lit(""))
             .when(t.isNull() | (t == ""), F.lit(None).cast("string"))
             .otherwise(t))
    return matched.select(F.col("_rid").alias(id_col), label.alias("Sub_Label"))


def label_by_catalogue(rows: DataFrame, catalogue: DataFrame, eco: str, name: str, version: str) -> DataFrame:
    """Add ``Label``: 1 when the raw, case-sensitive triple is in the catalogue.

    A left join against the distinct catalogue triples, so repeats never
    multiply rows.  Null fields are compared as ''.
    """
    cat = (catalogue.select(F.coalesce(F.col("ecosystem"), F.lit("")).alias("_c_eco"),
                            F.coalesce(F.col("name"), F.lit("")).alias("_c_name"),
                            F.coalesce(F.col("version"), F.lit("")).alias("_c_ver"))
           .distinct().withColumn("_hit", F.lit(1)))
    joined = rows.join(
        cat,
        (F.coalesce(F.col(eco), F.lit("")) == cat["_c_eco"]) & (F.coalesce(F.col(name), F.lit("")) == cat["_c_name"])
        & (F.coalesce(F.col(version), F.lit("")) == cat["_c_ver"]),
        "left",
    )
    return joined.withColumn("Label", F.coalesce(F.col("_hit"), F.lit(0)).cast("int")) \
        .drop("_c_eco", "_c_name", "_c_ver", "_hit")
