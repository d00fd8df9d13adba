"""Sandbox result files: ingestion and quarantine, and reading them from JSON.

Result files arrive one report per file.  Good files (named ``*.json``,
parsed, with an object ``Package``) become typed report rows; every other
file goes to a quarantine table with the first reason that applies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgtrace.session import cut_lineage, shared_dir
from pkgtrace.sources.folders import list_files, open_filesystem, read_files

EVENT_LISTS = ("Files", "Sockets", "Commands", "DNS")
PHASE = T.StructType([
    T.StructField("Status", T.StringType()),
    *[T.StructField(f, T.ArrayType(T.StringType())) for f in EVENT_LISTS],
])
PACKAGE = T.StructType([T.StructField(f, T.StringType()) for f in ("Ecosystem", "Name", "Version")])
# A result file as written by the sandbox: phases keyed by name, event items
# kept as JSON text.
REPORT_FILE_SCHEMA = T.StructType([
    T.StructField("Package", PACKAGE),
    T.StructField("Analysis", T.MapType(T.StringType(), PHASE)),
])

NAMED_IN_ERROR = 100
GOOD_COLUMNS = ("report_id", "round", "priority", "file_name", "mtime", "package", "analysis")


def quarantine_reason():
    """First reason a result file cannot be used, null for a good file."""
    return (F.when(~F.col("file_name").endswith(".json"), F.lit("not_json_name"))
            .when(F.col("raw_text").isNotNull(), F.lit("unparsable"))
            .when(F.col("package").isNull(), F.lit("package_not_object")))


def ingest_round_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good reports, quarantine).  Together they hold each input row once."""
    tagged = reports.withColumn("reason", quarantine_reason())
    good = tagged.filter(F.col("reason").isNull()).select(*GOOD_COLUMNS)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("report_id", "round", "file_name", "reason")
    return good, quarantine


def write_ingested(good: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Good reports as Parquet partitioned by round; quarantine beside them."""
    good.write.partitionBy("round").parquet(f"{out_dir}/reports")
    quarantine.write.parquet(f"{out_dir}/quarantine")


def _text(value) -> str | None:
    """A JSON value as text: strings as they are, others as compact JSON."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text.encode("utf-8", "replace").decode()


def parse_report(content: bytes) -> dict:
    """``outcome``, ``package`` and ``analysis`` of one result file.

    A phase or list of the wrong type is null and hides nothing else.
    """
    if not content:
        return {"outcome": "empty"}
    try:
        report = json.loads(content.decode())
    except (ValueError, RecursionError):
        return {"outcome": "bad_json"}
    package = report.get("Package") if isinstance(report, dict) else None
    if not isinstance(package, dict):
        return {"outcome": "package_not_object"}
    analysis = report.get("Analysis")
    phases = None
    if isinstance(analysis, dict):
        phases = [(_text(name), None if not isinstance(phase, dict) else {
            "Status": _text(phase.get("Status")),
            **{f: [_text(x) for x in phase[f]] if isinstance(phase.get(f), list) else None for f in EVENT_LISTS},
        }) for name, phase in analysis.items()]
    return {"outcome": "read", "package": {f: _text(package.get(f)) for f in PACKAGE.names}, "analysis": phases}


def read_report_files(spark: SparkSession, root: str, strict: bool = False, recursive: bool = True) -> DataFrame:
    """One row per file under ``root``: ``path``, ``file_name``, ``mtime``,
    ``outcome``, ``package``, ``analysis`` and the text of files that did not parse.

    ``outcome`` is ``empty``, ``bad_json``, ``package_not_object`` or ``read``.
    With ``strict``, files that are neither read nor empty are an error.  It
    names the first of them and the folder where all their names are stored.
    """
    fields = T.StructType([T.StructField("path", T.StringType()), T.StructField("file_name", T.StringType()),
                           T.StructField("mtime", T.LongType()), T.StructField("outcome", T.StringType()),
                           T.StructField("package", PACKAGE), T.StructField("analysis", REPORT_FILE_SCHEMA["Analysis"].dataType),
                           T.StructField("raw_text", T.StringType())])

    def read(path: str, mtime: int) -> Iterator[tuple]:
        files, inner = open_filesystem(path)
        with files.open_input_stream(inner, compression=None) as stream:
            content = stream.read()
        report = parse_report(content)
        text = content.decode("utf-8", "replace") if report["outcome"] in ("empty", "bad_json") else None
        yield path, path.rpartition("/")[2], mtime, *(report.get(f) for f in ("outcome", "package", "analysis")), text

    rows = read_files(list_files(spark, root, recursive), read, fields, "path", "mtime")
    if strict:
        rows = cut_lineage(rows)
        bad = rows.filter(~F.col("outcome").isin("read", "empty")).select("path", "outcome")
        first = bad.orderBy("path").take(NAMED_IN_ERROR)
        if first:
            names = shared_dir(spark, "bad-report-files")
            bad.write.option("header", True).csv(names)
            raise ValueError(f"bad report files, all listed in {names}: " + ", ".join(f"{r.path} ({r.outcome})" for r in first))
    return rows


def summarize_report_files(files: DataFrame) -> DataFrame:
    """``file_name``, ``outcome``, the package's texts and ``records``, the event items of all phases."""
    def items(phase):
        return sum((F.coalesce(F.array_size(phase[f]), F.lit(0)) for f in EVENT_LISTS), F.lit(0))

    phases = F.coalesce(F.map_values("analysis"), F.array().cast(T.ArrayType(PHASE)))
    records = F.aggregate(phases, F.lit(0).cast("long"), lambda n, phase: n + items(phase))
    return files.select("file_name", "outcome", "package.*", F.when(F.col("outcome") == "read", records).alias("records"))


def read_report_json(spark: SparkSession, root: str, round_name: str, priority: int,
                     recursive: bool = False, strict: bool = False) -> DataFrame:
    """One round's result files as rows for ingestion, one per file.

    A file that does not parse keeps its text in ``raw_text`` and has null
    package and analysis, so ingestion can quarantine it.
    """
    return read_report_files(spark, root, strict, recursive).select(
        F.xxhash64("path").alias("report_id"), F.lit(round_name).alias("round"),
        F.lit(priority).cast("int").alias("priority"), "file_name", "mtime", "package", "analysis", "raw_text")
