"""Keeping the labelled dataset current as result files and attempts arrive.

The dataset is a stored table in buckets of keys; reports and attempts seen so
far lie beside it in the same buckets.  One streaming query reads new reports
and attempts together and, for each micro-batch:

1. adds the batch's rows to the buckets of their keys;
2. recomputes the malicious row of each key in the batch, from the reports and
   attempts in its bucket;
3. rewrites the dataset's buckets that hold these keys, leaving out benign rows
   whose key is malicious now;
4. names the new folders, and the batch, in the table's next version.

Readers see a batch's changes all at once.  A batch that comes again after a
stop is known by its number and left alone.  A batch with a single key reads
and rewrites one bucket, whatever the size of the table.  Admission only ever
grows, so a benign row once dropped stays dropped, and after the last batch the
table equals the batch build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.operators.admission import best_report_per_key
from pkgtrace.plans.dataset import DATASET_COLUMNS, benign_rows, malicious_rows
from pkgtrace.session import cut_lineage, stored
from pkgtrace.sources.folders import list_folder
from pkgtrace.sources.versions import Versions
from pkgtrace.streaming.tables import run_to_end

KEY_BUCKETS = 256
# A bucket's reports or attempts in more folders than this are put together.
FOLDERS_PER_BUCKET = 40
BUCKET = "key_bucket"
KIND = "row_kind"
# The stored tables and the kind of row in each.
KINDS = {"reports": "report", "attempts": "attempt"}


def tagged_stream(reports: DataFrame, attempts: DataFrame) -> DataFrame:
    """Reports and attempts as one stream: ``kind`` plus one struct each."""
    rep_struct = F.struct(*[F.col(c) for c in reports.columns])
    att_struct = F.struct(*[F.col(c) for c in attempts.columns])
    rep = reports.select(F.lit("report").alias("kind"), rep_struct.alias("report"),
                         F.lit(None).cast(att_struct_type(attempts)).alias("attempt"))
    att = attempts.select(F.lit("attempt").alias("kind"), F.lit(None).cast(rep_struct_type(reports)).alias("report"),
                          att_struct.alias("attempt"))
    return rep.unionByName(att)


def rep_struct_type(reports: DataFrame):
    return reports.select(F.struct(*reports.columns).alias("s")).schema["s"].dataType


def att_struct_type(attempts: DataFrame):
    return attempts.select(F.struct(*attempts.columns).alias("s")).schema["s"].dataType


def keyed_rows(batch: DataFrame) -> DataFrame:
    """The rows of a tagged batch with their keys: the columns of reports and of attempts side by side.

    Both kinds stay in one table, so that one pass over the batch can store
    them.  A column that both have, such as the round, is there once.
    """
    fields = {kind: batch.schema[kind].dataType.names for kind in KINDS.values()}
    columns = [F.coalesce(*[F.col(kind)[name] for kind in fields if name in fields[kind]]).alias(name)
               for name in dict.fromkeys([*fields["report"], *fields["attempt"]])]
    keyed = with_key(batch, *[F.coalesce(F.col("report.package")[name], F.col("attempt")[name.lower()])
                              for name in ("Ecosystem", "Name", "Version")])
    return keyed.select(F.col("kind").alias(KIND), *columns, *KEY_COLUMNS)


def bucket_folders(folder: str) -> dict[str, list[str]]:
    """The folder of each bucket in a folder of stored rows."""
    names = [entry.name for entry in list_folder(folder) if entry.name.startswith(f"{BUCKET}=")]
    return {name.partition("=")[2]: [f"{folder}/{name}"] for name in names}


class DatasetRefresher:
    """``foreachBatch`` handler that keeps the dataset under ``out_dir``.

    ``buckets`` counts for a new table; an existing one keeps its number.
    """

    def __init__(self, spark: SparkSession, out_dir: str, export: DataFrame, metrics: DataFrame, buckets: int = KEY_BUCKETS):
        self.spark, self.metrics = spark, metrics
        self.table = Versions(out_dir)
        benign = benign_rows(export).select(*DATASET_COLUMNS, *KEY_COLUMNS)
        self.schema = benign.schema
        number, state = self.table.latest()
        self.buckets = state.get("buckets", buckets)
        if not number:
            self.table.put(1, {"batch": -1, "buckets": buckets, "reports": {}, "attempts": {},
                               "dataset": bucket_folders(self._write(benign))})

    def _write(self, rows: DataFrame, *outer: str) -> str:
        """Store keyed rows by the ``outer`` columns and by bucket; returns the folder."""
        folder = self.table.new_folder()
        bucket = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(self.buckets)).cast("int")
        # Rebalancing splits a bucket that holds a hot key over several tasks.
        rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(*outer, BUCKET).parquet(folder)
        return folder

    def _read(self, folders: dict[str, list[str]], schema, buckets=None) -> DataFrame:
        paths = [path for bucket, found in folders.items() if buckets is None or bucket in buckets for path in found]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        number, state = self.table.latest()
        if state["batch"] >= epoch_id:
            return
        rows = keyed_rows(batch)
        folder = self._write(rows, KIND)
        added = {table: bucket_folders(f"{folder}/{KIND}={kind}") for table, kind in KINDS.items()}
        schemas = {table: rows.select(*batch.schema[kind].dataType.names, *KEY_COLUMNS).schema for table, kind in KINDS.items()}
        for table, buckets in added.items():
            for bucket, folders in buckets.items():
                state[table].setdefault(bucket, []).extend(folders)
            full = {bucket for bucket in buckets if len(state[table][bucket]) > FOLDERS_PER_BUCKET}
            if full:
                state[table] |= bucket_folders(self._write(self._read(state[table], schemas[table], full)))
        changed = {bucket for buckets in added.values() for bucket in buckets}
        if changed:
            # Keys, winners and replaced rows are narrow.  They are stored, so that each is computed once and joins
            # know its size: few are sent to the wide rows, which then need no shuffle.
            keys = stored(self.spark.read.schema(rows.schema).parquet(folder).select(*KEY_COLUMNS).distinct(), "changed-keys")
            known = {table: self._read(state[table], schema, changed).join(keys, list(KEY_COLUMNS), "left_semi").drop(*KEY_COLUMNS)
                     for table, schema in schemas.items()}
            winners = stored(best_report_per_key(known["reports"], known["attempts"]), "changed-winners")
            malicious = cut_lineage(malicious_rows(known["reports"], known["attempts"], self.metrics, winners))
            # Benign rows give way to malicious ones of their key, malicious rows to what the key has now.
            replaced = stored(malicious.select(F.lit(0).alias("Label"), *KEY_COLUMNS).unionByName(
                keys.select(F.lit(1).alias("Label"), *KEY_COLUMNS)), "replaced-rows")
            kept = self._read(state["dataset"], self.schema, changed).join(replaced, ["Label", *KEY_COLUMNS], "left_anti")
            state["dataset"] |= {bucket: [] for bucket in changed} | bucket_folders(self._write(
                kept.unionByName(malicious).select(*self.schema.names)))
        if not self.table.put(number + 1, state | {"batch": epoch_id}):
            raise RuntimeError(f"another job writes {self.table.folder}")

    def dataset(self) -> DataFrame:
        """The dataset as of the last finished batch."""
        return self._read(self.table.latest()[1]["dataset"], self.schema).select(*DATASET_COLUMNS)


def refresh_dataset_incremental(spark: SparkSession, reports: DataFrame, attempts: DataFrame, export: DataFrame,
                                metrics: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Drain the report and attempt streams into the dataset under
    ``out_dir`` and return the current dataset."""
    refresher = DatasetRefresher(spark, out_dir, export, metrics)
    q = (tagged_stream(reports, attempts).writeStream.foreachBatch(refresher)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    return refresher.dataset()
