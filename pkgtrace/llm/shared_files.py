"""Files that tasks write to and read from storage all executors share.

Paths are those Spark uses (``file:``, ``hdfs:``, ``s3:`` and so on).  A file
appears under its name only when it is complete, so a task that is run again
after a lost executor replaces the file with the same content.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from pkgtrace.session import shared_dir


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path within it."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else path).lstrip("/")
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str) -> Iterator:
    """A stream to write ``path``; the name appears when the block ends well."""
    files, name = open_filesystem(path)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    partial = f"{name}.{uuid.uuid4().hex}.partial"
    with files.open_output_stream(partial, compression=None) as out:
        yield out
    files.move(partial, name)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder, and read from there."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
