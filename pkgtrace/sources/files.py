"""Readers for the raw files the jobs start from.

Each reader declares what it reads (schema or all-text CSV), checks the
columns later jobs rely on, and gives rows their file order where the jobs
need it.  File order is a distributed ordinal over (file path, position in
file): CSV files are read whole (``multiLine`` files are never split), so the
position within a file is stable.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pkgtrace.operators.ordinal import group_ordinal
from pkgtrace.sources.folders import list_files, map_files, open_filesystem
from pkgtrace.sources.reports import EVENT_LISTS, PACKAGE

MANIFEST_COLUMNS = ("ecosystem", "name", "version", "source", "local_archive", "timed_out")
MANIFEST_OPTIONAL = ("timestamp_utc", "returncode")
METRICS_COLUMNS = ("pkg_type", "name", "version", "attack_type", "location", "function", "trigger_mechanism", "hide")

# OSV records: only the fields the catalogue and the audit read.
OSV_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("affected", T.ArrayType(T.StructType([
        T.StructField("package", T.StructType([T.StructField("ecosystem", T.StringType()),
                                               T.StructField("name", T.StringType())])),
        T.StructField("versions", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("references", T.ArrayType(T.StructType([T.StructField("type", T.StringType()),
                                                          T.StructField("url", T.StringType())]))),
    T.StructField("_corrupt_record", T.StringType()),
])


def _text_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("inferSchema", False).option("encoding", "UTF-8").csv(path))
    return raw.toDF(*[c.lstrip("﻿") for c in raw.columns])


def _in_file_order(df: DataFrame, seq_col: str) -> DataFrame:
    df = df.withColumns({"_file": F.col("_metadata.file_path"), "_pos": F.monotonically_increasing_id()})
    ordered = group_ordinal(df, [], ["_file", "_pos"], seq_col)
    return ordered.withColumn(seq_col, F.col(seq_col).cast("bigint")).drop("_file", "_pos")


def read_run_manifest(spark: SparkSession, path: str, round_name: str) -> DataFrame:
    """A round's run manifest (CSV) as text columns in file order.

    A missing required column is an error; ``timestamp_utc`` and
    ``returncode`` may be absent and read as ''.  Blank cells read as ''.
    """
    raw = _text_csv(spark, path)
    missing = [c for c in MANIFEST_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks manifest columns: {', '.join(missing)}")
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in raw.columns else F.lit("").alias(c)
            for c in (*MANIFEST_OPTIONAL, *MANIFEST_COLUMNS)]
    df = _in_file_order(raw.select(*cols), "attempt_seq")
    return df.select("attempt_seq", F.lit(round_name).alias("round"), "timestamp_utc", "ecosystem", "name",
                     "version", "source", "local_archive", "returncode", "timed_out")


def read_attack_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The attack taxonomy (CSV) as text, missing cells as '', in file order
    (``metric_seq``), so "the last matching row" is well defined."""
    raw = _text_csv(spark, path)
    missing = [c for c in ("pkg_type", "name") if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(missing)}")
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in raw.columns else F.lit("").alias(c)
            for c in METRICS_COLUMNS]
    return _in_file_order(raw.select(*cols), "metric_seq").select("metric_seq", *METRICS_COLUMNS)


def read_advisories(spark: SparkSession, root: str, skip_bad: bool = True) -> DataFrame:
    """OSV malware records, one JSON document per file, searched recursively.

    With ``skip_bad`` (the audit's behaviour) files that do not parse are
    dropped; without it (the catalogue builder's) the read fails on them.
    """
    reader = (spark.read.schema(OSV_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.json"))
    if skip_bad:
        df = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").json(root)
        df = df.filter(F.col("_corrupt_record").isNull() & F.col("id").isNotNull())
    else:
        df = reader.option("mode", "FAILFAST").json(root)
    return df.select(F.col("id").alias("advisory_id"), "modified",
                     F.coalesce(F.col("affected"), F.array().cast(OSV_SCHEMA["affected"].dataType)).alias("affected"),
                     F.coalesce(F.col("references"), F.array().cast(OSV_SCHEMA["references"].dataType))
                     .alias("references"))


PHASES = ("import", "install")
EXPORTED_ROWS_AT_ONCE = 256
_EVENTS = T.StructType([T.StructField(f, T.ArrayType(T.StringType())) for f in EVENT_LISTS])
EXPORTED_REPORT = T.StructType([
    T.StructField("RowNumber", T.LongType()),
    T.StructField("Package", PACKAGE),
    T.StructField("Analysis", T.StructType([T.StructField(phase, _EVENTS) for phase in PHASES])),
])


def conform(values: pa.Array | None, kind: pa.DataType, length: int) -> pa.Array:
    """``values`` as ``kind``, with the fields of structs taken by name; null where they are missing or have no type."""
    if values is None or pa.types.is_null(values.type):
        return pa.nulls(length, kind)
    if not pa.types.is_struct(kind):
        return values.cast(kind)
    present = {f.name for f in values.type} if pa.types.is_struct(values.type) else set()
    parts = [conform(values.field(f.name) if f.name in present else None, f.type, length) for f in kind]
    return pa.StructArray.from_arrays(parts, fields=list(kind), mask=values.is_null())


def read_exported_reports(spark: SparkSession, root: str) -> DataFrame:
    """Exported reports as flat rows, from every Parquet file under ``root``, at any depth.

    Files may differ in their columns, phases and fields, in the order of
    these, and in their types where all values are empty.  Each task takes what
    is wanted by the schema in the file's own footer.  Missing package texts
    are '' and missing event lists null.  Files without rows and empty files
    add nothing; a damaged one is an error that names it.
    """
    wanted = to_arrow_schema(EXPORTED_REPORT)

    def read(path: str) -> Iterator[pa.RecordBatch]:
        files, inner = open_filesystem(path)
        try:
            with files.open_input_file(inner) as stream, pq.ParquetFile(stream) as reports:
                columns = [c for c in reports.schema_arrow.names if c in wanted.names]
                for batch in reports.iter_batches(EXPORTED_ROWS_AT_ONCE, columns=columns):
                    found = dict(zip(batch.schema.names, batch.columns))
                    yield pa.RecordBatch.from_arrays(
                        [conform(found.get(f.name), f.type, len(batch)) for f in wanted], schema=wanted)
        except (pa.ArrowException, OSError) as error:
            raise ValueError(f"{path} is damaged: {error}") from error

    files = list_files(spark, root).filter((F.col("length") > 0) & F.col("path").endswith(".parquet"))
    return map_files(files, read, EXPORTED_REPORT, "path").select(
        F.col("RowNumber").alias("row_number"),
        *[F.coalesce(f"Package.{part}", F.lit("")).alias(part) for part in PACKAGE.names],
        *[F.col(f"Analysis.{phase}.{events}").alias(f"{phase}_{events}") for phase in PHASES for events in EVENT_LISTS])
