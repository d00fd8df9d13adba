"""Folder trees listed and read by tasks.

``walk`` spreads the listing of large trees over the cluster: every task lists
some folders and hands back those it has not reached, which go to the next
round of tasks.  Names stay in the tasks and in stored tables; the driver only
learns whether folders are left.  Hidden and empty files are listed like any
other, and links are listed but not followed.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pkgtrace.session import cut_lineage

FOLDERS_PER_TASK = 500
ROWS_PER_BATCH = 5_000
# Rows read from files may be large: sandbox reports have megabytes of events.
READ_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class Entry:
    """What a folder holds under one name; ``length`` and ``mtime`` are null for folders and links."""
    name: str
    is_folder: bool = False
    is_symlink: bool = False
    length: int | None = None
    mtime: int | None = None


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file" or "/" in scheme:
        return fs.LocalFileSystem(), "/" + (path if not colon or "/" in scheme else rest).lstrip("/")
    return fs.FileSystem.from_uri(path)


def list_folder(path: str) -> Iterator[Entry]:
    """The entries of one folder.  A path that is missing or no folder has none."""
    files, inner = open_filesystem(path)
    if isinstance(files, fs.LocalFileSystem):  # Arrow follows links and does not tell
        try:
            found = os.scandir(inner)
        except (FileNotFoundError, NotADirectoryError):
            return
        with found:
            for item in found:
                if item.is_symlink():
                    yield Entry(item.name, is_symlink=True)
                elif item.is_dir():
                    yield Entry(item.name, is_folder=True)
                else:
                    status = item.stat()
                    yield Entry(item.name, length=status.st_size, mtime=int(status.st_mtime))
        return
    if files.get_file_info(inner).type != fs.FileType.Directory:
        return
    for info in files.get_file_info(fs.FileSelector(inner)):
        if info.type == fs.FileType.Directory:
            yield Entry(info.base_name, is_folder=True)
        else:
            yield Entry(info.base_name, length=info.size, mtime=int(info.mtime.timestamp()) if info.mtime else None)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = ROWS_PER_BATCH) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of ``size`` rows."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def walk(spark: SparkSession, roots: dict[int, str], visit: Callable[[str, str, list[Entry]], Iterable[tuple]],
         schema: str, recursive: bool = True) -> DataFrame:
    """``root`` and the columns of ``schema``, for every row that ``visit`` returns for a folder of a tree.

    ``visit`` gets the root's path, the folder's path below it ('' for the root
    itself) and its entries.  A missing root has no folders.
    """
    columns = T.StructType.fromDDL(schema)
    listed = T.StructType([T.StructField("root", T.IntegerType()), T.StructField("unlisted", T.StringType()), *columns])
    arrow, none = to_arrow_schema(listed), (None,) * len(columns)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        folders = deque(pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for _ in range(FOLDERS_PER_TASK):
            if not folders:
                return
            root, folder = folders.popleft()
            entries = list(list_folder(f"{roots[root]}/{folder}" if folder else roots[root]))
            yield from ((root, None, *row) for row in visit(roots[root], folder, entries))
            if recursive:
                folders.extend((root, f"{folder}/{e.name}".lstrip("/")) for e in entries if e.is_folder)
        yield from ((root, folder, *none) for root, folder in folders)

    tasks = 4 * spark.sparkContext.defaultParallelism
    pending = spark.createDataFrame([(root, "") for root in roots], "root int, unlisted string")
    done = spark.createDataFrame([], listed)
    while not pending.isEmpty():
        round_ = cut_lineage(pending.repartition(tasks).mapInArrow(lambda b: in_batches(rows(b), arrow), listed))
        done = done.unionByName(round_.filter("unlisted IS NULL"))
        pending = round_.filter("unlisted IS NOT NULL").select("root", "unlisted")
    return done.drop("unlisted")


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """``path``, ``relative_path``, ``length`` and ``mtime`` (epoch seconds) of the files under ``folder``, not of links."""
    def visit(root: str, inner: str, entries: list[Entry]) -> Iterator[tuple]:
        for entry in entries:
            if not entry.is_folder and not entry.is_symlink:
                relative = f"{inner}/{entry.name}".lstrip("/")
                yield f"{root}/{relative}", relative, entry.length, entry.mtime

    return walk(spark, {0: folder.rstrip("/")}, visit, "path string, relative_path string, length long, mtime long",
                recursive).drop("root")


def map_files(files: DataFrame, read: Callable[..., Iterable[pa.RecordBatch]], schema: T.StructType, *columns: str) -> DataFrame:
    """The batches that ``read`` returns for each row of ``files``, given ``columns``.

    Files are dealt out in random order, so that large ones that lie side by
    side go to different tasks.
    """
    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                yield from read(*row)

    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    return files.select(*columns).repartition(tasks, F.xxhash64(columns[0])).mapInArrow(batches, schema)


def read_files(files: DataFrame, read: Callable[..., Iterable[tuple]], schema: str | T.StructType, *columns: str) -> DataFrame:
    """Like ``map_files``, for a ``read`` that returns rows."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(fields)
    return map_files(files, lambda *row: in_batches(read(*row), arrow, READ_ROWS_PER_BATCH), fields, *columns)


def map_rows(rows: DataFrame, read: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """The rows that ``read`` returns for each row of ``rows``, in the task that has it."""
    fields = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from read(*(column[i].as_py() for column in batch.columns))

    return rows.mapInArrow(lambda b: in_batches(mapped(b), arrow, READ_ROWS_PER_BATCH), fields)
