"""Streaming plumbing shared by the streaming jobs.

Sources are Parquet folders read with Structured Streaming's file source.
Results go to a *changelog* folder: every micro-batch writes the rows it
changed under ``epoch=<batch id>``, overwriting that folder if the batch is
replayed after a restart, so each batch lands exactly once.  The current
table is the latest row per key across epochs (merge on read); ``compact``
rewrites it as a single epoch when the log grows long.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream.  A table stored as one file is read from
    its folder with a file-name filter, since stream sources take folders."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def changelog_writer(out_dir: str):
    """``foreachBatch`` function writing each batch under its epoch."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")
    return write


def read_changelog(spark: SparkSession, out_dir: str, key_cols, schema: T.StructType | None = None) -> DataFrame:
    """Latest row per key across all epochs of a changelog folder."""
    key_cols = list(key_cols)
    try:
        df = spark.read.parquet(out_dir)
    except Exception as exc:
        if schema is not None and ("PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return spark.createDataFrame([], schema)
        raise
    value_cols = [c for c in df.columns if c not in key_cols and c != "epoch"]
    latest = df.groupBy(*key_cols).agg(F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v"))
    return latest.select(*key_cols, "_v.*")


def run_to_end(*queries) -> None:
    """Wait for ``availableNow`` queries to drain their sources."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def start_update_query(df: DataFrame, out_dir: str, checkpoint: str):
    """Run a streaming aggregation in update mode into a changelog."""
    return (df.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
