"""The local archive collection as it lies in folders.

Archives lie under ordered roots as ``<ecosystem>/<name>/<version>/<file>``.  A
version folder may hold a ``metadata.json`` that names the package as its
registry does, which differs from the folder for scoped npm packages.  The
task that lists a folder reads this file too, so files and names need no join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgtrace.functions.keys import with_key
from pkgtrace.operators.archives import archive_candidates, read_declared
from pkgtrace.sources.folders import Entry, open_filesystem, read_files, walk

SIDECAR = "metadata.json"
_LISTED = "relative_path string, length long, is_symlink boolean, sidecar_name string, version_name string"


def sidecar_names(content: bytes, version: str) -> tuple[str | None, str | None]:
    """The package's name by its metadata file, and its name in the entry of ``version``."""
    def text(value) -> str | None:
        return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None

    def entry(of, key: str):
        return of.get(key) if isinstance(of, dict) else None

    try:
        data = json.loads(content)
    except (ValueError, RecursionError):
        return None, None
    return text(entry(data, "name")), text(entry(entry(entry(data, "versions"), version), "name"))


def _list_archives(root: str, folder: str, entries: list[Entry]) -> Iterator[tuple]:
    names: tuple[str | None, str | None] = None, None
    if any(e.name == SIDECAR and not e.is_folder and not e.is_symlink for e in entries):
        files, path = open_filesystem(f"{root}/{folder}/{SIDECAR}")
        with files.open_input_stream(path, compression=None) as stream:
            names = sidecar_names(stream.read(), f"{root.rstrip('/')}/{folder}".rstrip("/").rpartition("/")[2])
    for entry in entries:
        if not entry.is_folder and entry.name != SIDECAR:
            yield f"{folder}/{entry.name}".lstrip("/"), entry.length, entry.is_symlink, *names


def list_archive_folders(spark: SparkSession, roots: dict[int, str]) -> DataFrame:
    """One row per file or link under the roots, at any depth: ``root_rank``,
    ``relative_path``, ``length`` (null for links), ``is_symlink``,
    ``sidecar_name`` and ``version_name``.

    ``roots`` maps each root's rank to its folder; a missing one has no files.
    The two names come from the ``metadata.json`` in the same folder, which is
    not listed itself: the package's name, and its name in the ``versions``
    entry called like the folder.  They are null if that file is missing, a
    link or damaged, or has no such text.
    """
    return walk(spark, roots, _list_archives, _LISTED).withColumnRenamed("root", "root_rank")


def as_collection(listed: DataFrame, roots: dict[int, str]) -> tuple[DataFrame, DataFrame]:
    """What ``list_archive_folders`` found, as the listing and the sidecars that planning and recovery take."""
    root = F.element_at(F.create_map(*[F.lit(x) for rank, path in roots.items() for x in (rank, path.rstrip("/"))]), F.col("root_rank"))
    files = listed.withColumn("path", F.concat(root, F.lit("/"), "relative_path"))
    files = files.withColumn("file_id", F.xxhash64("root_rank", "relative_path"))
    folder = F.regexp_replace("path", "/[^/]*$", "")
    version = F.struct(F.col("version_name").alias("name"))
    sidecars = files.filter("sidecar_name IS NOT NULL OR version_name IS NOT NULL").select(
        F.concat(folder, F.lit(f"/{SIDECAR}")).alias("sidecar_path"), F.col("sidecar_name").alias("name"),
        F.create_map(F.element_at(F.split(folder, "/"), -1), version).alias("versions"))
    one_each = sidecars.groupBy("sidecar_path").agg(F.first("name").alias("name"), F.first("versions").alias("versions"))
    return files.select("file_id", "root_rank", "path", "relative_path", "length", "is_symlink"), one_each


def declared_in_folders(listing: DataFrame) -> DataFrame:
    """``path``, ``manifest_kind``, the declared ``ecosystem, name, version``, its key and ``error`` of each archive.

    Archives are opened where they lie.  Of a zip file only its directory and
    one member are read; a tar file is read from the front in small pieces.  So
    an archive of any size takes little memory.
    """
    def declared(path: str) -> Iterator[tuple]:
        files, inner = open_filesystem(path)
        with files.open_input_file(inner) as stream:
            yield path, *read_declared(path, stream)

    found = read_files(archive_candidates(listing), declared,
                       "path string, manifest_kind string, ecosystem string, name string, version string, error string", "path")
    keyed = with_key(found, "ecosystem", "name", "version")
    known = F.col("name").isNotNull()
    return keyed.select("path", "manifest_kind", "ecosystem", "name", "version",
                        *[F.when(known, F.col(k)).alias(k) for k in ("k_ecosystem", "k_name", "k_version")], "error")
