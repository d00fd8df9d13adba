"""The files inside package archives, by content.

Malware campaigns put the same file into many packages.  The task that holds
an archive hashes its files, so only digests leave it, each once per archive
whatever the number of copies in it.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import stat
import tarfile
import zipfile
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import with_key
from pkgtrace.operators.archives import archive_candidates, file_name_col, is_archive_name, read_declared
from pkgtrace.session import cut_lineage
from pkgtrace.sources.folders import map_rows

DAMAGED = (tarfile.TarError, zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, ValueError, RuntimeError,
           NotImplementedError)
_FOUND = "ecosystem string, name string, version string, error string, files array<struct<sha256:string,bytes:long>>"


def _digest(stream) -> tuple[str, int]:
    digest, size = hashlib.sha256(), 0
    while part := stream.read(1 << 20):
        digest.update(part)
        size += len(part)
    return digest.hexdigest(), size


def file_digests(file_name: str, content: bytes) -> set[tuple[str, int]]:
    """SHA-256 and size of the regular files directly inside an archive; an error if any cannot be read."""
    if file_name.lower().endswith((".whl", ".zip")):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            files = [m for m in archive.infolist() if not m.is_dir() and not stat.S_ISLNK(m.external_attr >> 16)]
            return {_digest(archive.open(member)) for member in files}
    with tarfile.open(fileobj=io.BytesIO(content), mode="r:" if file_name.lower().endswith(".gem") else "r:*") as archive:
        found = {_digest(archive.extractfile(member)) for member in archive if member.isfile()}
        archive.fileobj.seek(archive.offset)
        if archive.fileobj.read(512).strip(b"\0"):  # a broken header otherwise looks like the end
            raise tarfile.ReadError("a header is damaged")
        return found


def read_payloads(listing: DataFrame, artifacts: DataFrame) -> DataFrame:
    """``archive``, its declared package's key, ``error`` and distinct ``files`` of every listed or fetched archive; stored."""
    def read(archive: str, file_name: str, content: bytes | None) -> Iterator[tuple]:
        _, *package, _ = read_declared(file_name, content)
        try:
            error = None if content else "empty"
            files = sorted(file_digests(file_name, content)) if content else []
        except DAMAGED as damage:
            error, files = f"damaged: {damage}", []
        yield archive, *package, error, [{"sha256": digest, "bytes": size} for digest, size in files]

    listed = archive_candidates(listing).select("path", file_name_col().alias("file_name"), "content")
    url_file = F.element_at(F.split(F.regexp_replace("url", "[?#].*$", ""), "/"), -1)
    fetched = artifacts.filter(F.col("content").isNotNull() & is_archive_name(url_file)).select(
        F.col("url").alias("path"), url_file.alias("file_name"), "content")
    return cut_lineage(with_key(map_rows(listed.unionByName(fetched), read, f"archive string, {_FOUND}"),
                                "ecosystem", "name", "version"))


def archive_payloads(archives: DataFrame) -> DataFrame:
    """Per file content in what ``read_payloads`` gave: ``sha256``, ``bytes``, and the ``archives`` and ``packages`` that hold it.

    Archives that declare no package count for none.
    """
    named = F.when(F.col("name").isNotNull(), F.struct("k_ecosystem", "k_name"))
    return archives.select(named.alias("package"), F.inline("files")).groupBy("sha256", "bytes").agg(
        F.count(F.lit(1)).alias("archives"), F.count_distinct("package").alias("packages"))


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Archives whose files could not all be read, with the reason."""
    return archives.filter(F.col("error").isNotNull()).select("archive", "error")
