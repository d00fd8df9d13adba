"""The dataset over time, and all that is known of each package version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.operators.admission import graded_candidates
from pkgtrace.operators.advisories import advisory_keys
from pkgtrace.operators.attempts import latest_local_attempts
from pkgtrace.session import stored

KEY = list(KEY_COLUMNS)
GROWTH = ("benign", "malicious", "completed")


def _month(day: Column) -> Column:
    return F.substring(day.cast("string"), 1, 7)


def _report_month() -> Column:
    """UTC month of a file time, whatever the session's time zone."""
    return _month(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("mtime") / 86400).cast("int")))


def winners_by_month(reports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per key and month with new reports: the report that represents the key from then on.

    Each round's best report of a month is carried to the key's later months,
    where the choice is made again.  A key has at most one row per round and
    month before that, however many reports it has.
    """
    graded = graded_candidates(reports).withColumn("month", _report_month())
    admitted = latest_local_attempts(manifest).select("round", *KEY)
    graded = graded.join(admitted, ["round", *KEY], "left_semi")
    order = ["neg_score", "file_name", "report_id", "priority", "Analysis_Status"]
    best = F.min(F.struct(*order)).alias("best")
    monthly = graded.withColumn("neg_score", -F.col("score")).groupBy("round", *KEY, "month").agg(best)
    monthly = monthly.withColumn("months", F.collect_set("month").over(Window.partitionBy(*KEY)))
    later = F.filter("months", lambda m: m >= F.col("month"))
    carried = monthly.select("round", *KEY, "best.*", F.explode(later).alias("month"))
    in_round = carried.groupBy("round", *KEY, "month").agg(best)
    chosen = F.max(F.struct("best.priority", "round", "best.report_id", "best.Analysis_Status")).alias("chosen")
    return in_round.groupBy(*KEY, "month").agg(chosen).select(*KEY, "month", "chosen.report_id", "chosen.Analysis_Status")


def dataset_growth(reports: DataFrame, manifest: DataFrame, export: DataFrame) -> DataFrame:
    """Rows of the labelled dataset at the end of each month, had it been built from the rows known by then.

    Nothing is built month by month: every key adds what it changes in the
    months where it changes something, and the changes are summed up.
    """
    winners = stored(winners_by_month(reports, manifest), "winners-by-month")
    in_order = Window.partitionBy(*KEY).orderBy("month")
    done = (F.col("Analysis_Status") == "completed").cast("int")
    changes = winners.select("month", F.lit(0).alias("benign"), (F.row_number().over(in_order) == 1).cast("int").alias("malicious"),
                             (done - F.lag(done, 1, 0).over(in_order)).alias("completed"))
    package = [F.col(f"package.{field}") for field in ("Ecosystem", "Name", "Version")]
    rows = with_key(export.withColumn("month", _month(F.to_date("created_ts"))), *package).groupBy(*KEY, "month").agg(
        F.count(F.lit(1)).alias("n"))
    turned = winners.groupBy(*KEY).agg(F.min("month").alias("turned"))
    rows = rows.join(turned, KEY, "left").filter("turned IS NULL OR turned > month")
    moves = F.array(F.struct("month", F.col("n").alias("benign")), F.struct(F.col("turned").alias("month"), (-F.col("n")).alias("benign")))
    benign = rows.select(F.inline(moves)).filter("month IS NOT NULL").select(
        "month", "benign", F.lit(0).alias("malicious"), F.lit(0).alias("completed"))
    months = reports.select(_report_month().alias("month")).unionByName(
        export.select(_month(F.to_date("created_ts")).alias("month"))).distinct()
    nothing = months.select("month", *[F.lit(0).alias(c) for c in GROWTH])
    per_month = changes.unionByName(benign).unionByName(nothing).groupBy("month").agg(*[F.sum(c).alias(c) for c in GROWTH])
    so_far = Window.orderBy("month")  # one row per month is left
    return per_month.select("month", *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in GROWTH])


def package_dossiers(advisories: DataFrame, archive_index: DataFrame, attempts: DataFrame, reports: DataFrame,
                     export: DataFrame, released: DataFrame, dataset: DataFrame) -> DataFrame:
    """One row per package version: how often each table knows it, and its labels.

    ``reports`` are usable reports; ``archive_index`` and ``dataset`` have the
    key columns.  All tables are stacked and summed up in one aggregate, so a
    package of any size is combined before the shuffle.
    """
    package = [F.col(f"package.{field}") for field in ("Ecosystem", "Name", "Version")]
    one = F.lit(1).cast("bigint")
    counted = {
        "advisories": advisory_keys(advisories).withColumn("advisories", one),
        "archives": archive_index.withColumn("archives", F.col("archive_matches")),
        "attempts": with_key(attempts, "ecosystem", "name", "version").withColumn("attempts", one),
        "reports": with_key(reports, *package).withColumn("reports", one),
        "export_rows": with_key(export, *package).withColumn("export_rows", one),
        "released_rows": with_key(released, "ecosystem", "name", "version").withColumn("released_rows", one),
    }
    labels = {"label": "Label", "status": "Analysis_Status", "attack_type": "Sub_Label"}
    parts = [rows.select(*KEY, name, *(["label"] if name == "released_rows" else [])) for name, rows in counted.items()]
    parts[-1] = parts[-1].withColumnRenamed("label", "released_label")
    parts.append(dataset.select(*KEY, *[F.col(c).alias(name) for name, c in labels.items()]))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.filter("k_name != '' AND k_version != ''").groupBy(*KEY).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in counted],
        *[F.max(name).alias(name) for name in (*labels, "released_label")])
