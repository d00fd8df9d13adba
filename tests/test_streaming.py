"""Streaming jobs end where the batch jobs are, whatever the split of the
input into files, the batch sizes and a stop-and-restart in the middle."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pkgtrace.jobs import core
from pkgtrace.operators.admission import best_report_per_key
from pkgtrace.operators.attempts import latest_local_attempts
from pkgtrace.sources.reports import ingest_round_reports
from pkgtrace.operators.reports import trace_quality
from pkgtrace.plans.dataset import build_labelled_dataset
from pkgtrace.streaming import admission as stream_admission
from pkgtrace.streaming import incremental
from pkgtrace.streaming.incremental import DatasetRefresher, refresh_dataset_incremental, tagged_stream
from pkgtrace.streaming.recalls import stream_benign_recalls
from pkgtrace.streaming.tables import table_stream
from tests.sql_compare import as_multiset


def _split(spark, df, seq_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``folder``, later rows first, so
    reports and their attempts arrive out of order."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.agg(F.min(seq_col), F.max(seq_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in reversed(range(parts)):
        chunk = df.filter((F.col(seq_col) >= lo + i * step) & (F.col(seq_col) < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{parts - i:03d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _staged(spark, table, seq_col, parts=3):
    """A landing folder that first receives some files and later the rest."""
    scratch = tempfile.mkdtemp(prefix="stream-src-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = _split(spark, table, seq_col, parts, os.path.join(scratch, "staged"))

    def deliver(n):
        for p in paths[:n]:
            for f in os.listdir(p):
                if f.endswith(".parquet") and not os.path.exists(os.path.join(landing, f"{os.path.basename(p)}-{f}")):
                    os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))
    return landing, deliver


def _rows(df, cols):
    return as_multiset(cols, [tuple(r) for r in df.select(*cols).collect()])


def test_latest_attempts_stream_equals_batch(spark, small):
    attempts = spark.read.parquet(f"{small}/run_attempts.parquet")
    landing, deliver = _staged(spark, attempts, "attempt_seq")
    work = tempfile.mkdtemp(prefix="stream-work-")
    deliver(1)
    stream_admission.stream_latest_attempts(spark, table_stream(spark, landing, 1), f"{work}/out", f"{work}/ck")
    deliver(3)
    got = stream_admission.stream_latest_attempts(spark, table_stream(spark, landing, 1), f"{work}/out",
                                                  f"{work}/ck")
    expected = latest_local_attempts(attempts)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_round_admission_stream_equals_batch(spark, small):
    reports = spark.read.parquet(f"{small}/run_reports.parquet")
    attempts = spark.read.parquet(f"{small}/run_attempts.parquet")
    rep_landing, rep_deliver = _staged(spark, reports, "report_id")
    att_landing, att_deliver = _staged(spark, attempts, "attempt_seq")
    work = tempfile.mkdtemp(prefix="stream-work-")
    rep_deliver(2)
    att_deliver(1)
    stream_admission.stream_round_admission(spark, table_stream(spark, rep_landing, 1),
                                            table_stream(spark, att_landing, 1), f"{work}/out", f"{work}/ck")
    rep_deliver(3)
    att_deliver(3)
    got = stream_admission.stream_round_admission(spark, table_stream(spark, rep_landing, 1),
                                                  table_stream(spark, att_landing, 1), f"{work}/out", f"{work}/ck")
    cols = ["k_ecosystem", "k_name", "k_version", "report_id", "round", "score"]
    assert _rows(got, cols) == _rows(best_report_per_key(reports, attempts), cols)


def test_status_counts_stream_equals_batch(spark, odd):
    reports = spark.read.parquet(f"{odd}/run_reports.parquet")
    landing, deliver = _staged(spark, reports, "report_id")
    work = tempfile.mkdtemp(prefix="stream-work-")
    deliver(3)
    got = stream_admission.stream_status_counts(spark, table_stream(spark, landing, 1), f"{work}/out",
                                                f"{work}/ck")
    good, _ = ingest_round_reports(reports)
    graded = trace_quality(good).join(good.select("report_id", "round"), "report_id")
    expected = graded.groupBy("round", "Analysis_Status").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("Trace_Valid").alias("valid"))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_a_batch_rewrites_the_buckets_of_its_keys_only(spark, small):
    tables = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("run_reports", "run_attempts", "export_reports", "attack_metrics")]
    reports, attempts, export, metrics = tables
    refresher = DatasetRefresher(spark, tempfile.mkdtemp(prefix="dataset-"), export, metrics, buckets=8)
    refresher(tagged_stream(reports, attempts), 0)
    number, before = refresher.table.latest()
    one = reports.filter("package IS NOT NULL").limit(1)
    refresher(tagged_stream(one, attempts.limit(0)), 1)
    _, after = refresher.table.latest()
    assert sum(before["dataset"][b] != after["dataset"][b] for b in after["dataset"]) == 1
    rows = refresher.dataset().count()
    refresher(tagged_stream(reports, attempts), 1)  # the same batch again after a stop
    assert refresher.table.latest() == (number + 1, after) and refresher.dataset().count() == rows


def test_a_batch_is_read_once(spark, small):
    tables = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("run_reports", "run_attempts", "export_reports", "attack_metrics")]
    reports, attempts, export, metrics = tables
    batch, seen = tagged_stream(reports, attempts), spark.sparkContext.accumulator(0)

    def counted(arrow_batches):
        for rows in arrow_batches:
            seen.add(rows.num_rows)
            yield rows

    refresher = DatasetRefresher(spark, tempfile.mkdtemp(prefix="dataset-"), export, metrics, buckets=8)
    refresher(batch.mapInArrow(counted, batch.schema), 0)
    assert seen.value == reports.count() + attempts.count()


def test_null_and_repeated_rows_refresh_as_in_a_full_build(spark, small):
    tables = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("run_reports", "run_attempts", "export_reports", "attack_metrics")]
    reports, attempts, export, metrics = tables

    def odd(rows, seq, column):
        nulls = rows.filter(F.col(seq) % 3 == 0).withColumn(column, F.lit(None).cast(rows.schema[column].dataType))
        return rows.filter(F.col(seq) % 3 > 0).unionByName(nulls).unionByName(rows.filter(F.col(seq) % 3 == 1))

    reports = odd(reports, "report_id", "package").withColumn(
        "package", F.when(F.col("report_id") % 5 > 0, F.col("package")).otherwise(F.col("package").withField("Version", F.lit(None))))
    attempts, export = odd(attempts, "attempt_seq", "version"), odd(export, "row_number", "package")
    refresher = DatasetRefresher(spark, tempfile.mkdtemp(prefix="dataset-"), export, metrics, buckets=8)
    refresher(tagged_stream(reports.limit(0), attempts), 0)
    refresher(tagged_stream(reports, attempts.limit(0)), 1)
    refresher(tagged_stream(reports.limit(0), attempts.limit(0)), 2)
    expected = build_labelled_dataset(reports, attempts, export, metrics)
    assert expected.filter("Label = 1").count()
    assert _rows(refresher.dataset(), expected.columns) == _rows(expected, expected.columns)


def test_incremental_refresh_equals_full_build(spark, small, monkeypatch):
    monkeypatch.setattr(incremental, "FOLDERS_PER_BUCKET", 2)
    reports = spark.read.parquet(f"{small}/run_reports.parquet")
    attempts = spark.read.parquet(f"{small}/run_attempts.parquet")
    export = spark.read.parquet(f"{small}/export_reports.parquet")
    metrics = spark.read.parquet(f"{small}/attack_metrics.parquet")
    rep_landing, rep_deliver = _staged(spark, reports, "report_id")
    att_landing, att_deliver = _staged(spark, attempts, "attempt_seq")
    work = tempfile.mkdtemp(prefix="stream-work-")
    for n in (1, 2, 3, 3):
        rep_deliver(n)
        att_deliver(4 - n if n < 3 else 3)
        got = refresh_dataset_incremental(spark, table_stream(spark, rep_landing, 1),
                                          table_stream(spark, att_landing, 1), export, metrics,
                                          f"{work}/out", f"{work}/ck")
    expected = core.build_labelled_dataset(spark, small)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
