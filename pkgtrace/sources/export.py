"""The benign warehouse export: fixed-size pages, and repeated rows.

The export is delivered in pages named by their end offset.  The original
paging call takes offsets ``range(start, stop - size, size)``, so the last
page is never written; ``export_pages`` keeps that rule.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgtrace.operators.ordinal import group_ordinal
from pkgtrace.sources.folders import list_files, open_filesystem, read_files
from pkgtrace.sources.writers import csv_ready, write_dataset

ORDER_COLUMNS = ("row_number", "created_ts")


def paged_rows(export: DataFrame, start: int = 0, stop: int | None = None, size: int = 500,
               order_cols=ORDER_COLUMNS) -> DataFrame:
    """Export rows the paging call writes, with a ``page_end`` column.

    Row ``i`` (0-based in ``order_cols`` order, repeats kept) belongs to the
    page ending at ``start + size * (floor((i - start) / size) + 1)``; it is
    written if that page's start lies in ``range(start, stop - size, size)``.
    ``stop`` defaults to the row count.  The position is a distributed
    ordinal, so no single task orders the export.
    """
    if size < 1:
        raise ValueError("size must be positive")
    if start < 0:
        raise ValueError("start must not be negative")
    if stop is None:
        stop = export.count()
    page_starts = range(start, stop - size, size)
    ranked = group_ordinal(export, [], list(order_cols), "_pos")
    if not page_starts:
        return ranked.filter(F.lit(False)).withColumn("page_end", F.lit(None).cast("bigint")).drop("_pos")
    first_start, last_start = page_starts[0], page_starts[-1]
    i = F.col("_pos") - 1
    page_start = F.lit(start) + F.floor((i - start) / size) * size
    return (ranked.filter((i >= start) & (page_start >= first_start) & (page_start <= last_start))
            .withColumn("page_end", (page_start + size).cast("bigint")).drop("_pos"))


def export_pages(export: DataFrame, start: int = 0, stop: int | None = None, size: int = 500) -> DataFrame:
    """``row_number`` and ``page_end`` of every written export row."""
    return paged_rows(export, start, stop, size).select("row_number", "page_end")


def write_export_pages(export: DataFrame, out_dir: str, start: int = 0, stop: int | None = None,
                       size: int = 500) -> DataFrame:
    """One CSV and one Parquet file per page, in ``page_end=<offset>`` folders
    under ``out_dir/csv`` and ``out_dir/parquet``; returns the stored rows."""
    pages = paged_rows(export, start, stop, size).repartition("page_end")
    pages.write.partitionBy("page_end").parquet(f"{out_dir}/parquet")
    stored = export.sparkSession.read.schema(pages.schema).parquet(f"{out_dir}/parquet")
    csv_ready(stored).repartition("page_end").write.partitionBy("page_end").option("header", True) \
        .option("escape", '"').csv(f"{out_dir}/csv")
    return stored


def export_repeats(export: DataFrame) -> DataFrame:
    """Row numbers delivered more than once: their copies and the sorted
    distinct chunks they appear under.  Nothing is removed."""
    return (export.groupBy("row_number").agg(F.count(F.lit(1)).alias("copies"),
                                             F.sort_array(F.collect_set("chunk")).alias("chunks"))
            .filter(F.col("copies") > 1))


# Exported page files: digits stand between the last dash and the suffix.
PAGE_FILE = r"^package-analysis-(.*-)?[0-9]+\.csv$"


def _page_rows(path: str) -> Iterator[list[str]]:
    """The header and the rows of one CSV page; quoted cells may hold line breaks of any length."""
    files, inner = open_filesystem(path)
    csv.field_size_limit(sys.maxsize)
    with files.open_input_stream(inner, compression=None) as stream:
        rows = csv.reader(io.TextIOWrapper(io.BufferedReader(stream), "utf-8-sig", newline=""), strict=True)
        try:
            yield from filter(None, rows)
        except (csv.Error, UnicodeDecodeError) as error:
            raise ValueError(f"{path}, line {rows.line_num}: {error}") from error


def read_export_page_files(spark, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All exported CSV pages in ``folder`` as one table of text columns and ``page_file``, repeated rows kept.

    Pages may order their columns differently or lack some.  The task that
    reads a page places its cells by that page's own header, so any number of
    different headers costs one read.  A column missing from a page is null
    there, and so are empty cells; all other text stays as it is.  ``columns``
    names the wanted ones; without it the headers are read first, and all
    names found are returned in order.  A row longer than its header is an
    error.
    """
    pages = list_files(spark, folder, recursive=False).filter(F.col("relative_path").rlike(PAGE_FILE))
    if columns is None:
        names = read_files(pages, lambda path: [(name,) for name in next(_page_rows(path), [])], "name string", "path")
        columns = sorted(r["name"] for r in names.distinct().collect())

    def read(path: str, name: str) -> Iterator[tuple]:
        rows = _page_rows(path)
        header = next(rows, [])
        place = [header.index(c) if c in header else None for c in columns]
        for number, row in enumerate(rows, 1):
            if len(row) > len(header):
                raise ValueError(f"{path}: row {number} has {len(row)} cells under {len(header)} columns")
            yield *(row[i] or None if i is not None and i < len(row) else None for i in place), name

    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, "page_file")])
    return read_files(pages, read, schema, "path", "relative_path")


def compact_export_pages(spark, folder: str, out_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All exported pages of ``folder`` stored as one table under ``out_dir``, as Parquet and as CSV; returns the stored rows."""
    table = read_export_page_files(spark, folder, columns)
    return spark.read.schema(table.schema).parquet(write_dataset(table, out_dir)["parquet"])
