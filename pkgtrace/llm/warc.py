"""Web archives: pages written as compressed WARC records and read back.

An archive is a ``.warc.zst`` file.  It starts with a skippable frame that
holds a compression dictionary, followed by one Zstandard frame per record, so
any record can be decoded on its own.  Each task writes its own archives and
trains each dictionary on the first pages of the archive.

Of pages with the same payload only one is stored; the others are ``revisit``
records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.llm.shared_files import new_file, open_filesystem
from pkgtrace.session import cut_lineage

DICTIONARY_MAGIC = 0x184D2A5D.to_bytes(4, "little")
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 2_000_000
ARCHIVE_BYTES = 256_000_000
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def _record(page_id, url: str | None, html: str | None, digest: str, refers_to, written: str) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    address = "".join((url or "").split()) or "urn:page:unknown"
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", RECORD_ID.format("" if page_id is None else page_id)),
              ("WARC-Date", written), ("WARC-Target-URI", address),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
              ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", RECORD_ID.format(refers_to))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archive(out, records: Iterator[bytes], archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write records until the archive is full; returns how many were written."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:  # too little text to learn from: an archive without a dictionary
        compressor = zstandard.ZstdCompressor()
    else:
        raw = dictionary.as_bytes()
        out.write(DICTIONARY_MAGIC + len(raw).to_bytes(4, "little") + raw)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    count = 0
    for record in first:
        out.write(compressor.compress(record))
        count += 1
    while size < archive_bytes and (record := next(records, None)) is not None:
        out.write(compressor.compress(record))
        count, size = count + 1, size + len(record)
    return count


def frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive, one frame at a time."""
    head = stream.read(8)
    dictionary = None
    if head[:4] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(stream.read(int.from_bytes(head[4:], "little")))
        head = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = head + stream.read(READ_BYTES)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(data))
            data = frame.unused_data or stream.read(READ_BYTES)
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and block of a record, both checked."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or version != "WARC/1.1":
        raise ValueError(f"not a WARC/1.1 record: {version[:40]!r}")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"record lacks {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not {length} bytes long")
    block = rest[:length]
    expected = fields.get("warc-block-digest", "")
    if expected and expected != "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode():
        raise ValueError(f"{fields['warc-record-id']}: the block does not match its digest")
    return fields, block


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page of ``pages`` (``page_id, url, html``) to archives in ``folder``.

    Among pages whose payloads are equal and have at least ``min_bytes``
    bytes, the one with the largest id is stored and the others refer to it.
    Repeated rows of that id are all stored; pages without an id refer to it
    too, and are stored if no page of the payload has one.  A null html is an
    empty payload.  A task starts a new archive when one holds ``archive_bytes``
    of records, before compression, and at least ``SAMPLE_BYTES``.  Returns
    ``path`` and ``records`` of every archive.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    repeated = (known.filter(F.octet_length("html") >= min_bytes).groupBy(F.col("digest").alias("_digest"))
                .agg(F.max("page_id").alias("_stored"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("_stored")), F.col("_stored"))
    rows = known.join(repeated, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*row.values(), written) for batch in batches for part in _slices(batch)
                   for row in part.to_pylist())
        task, number = TaskContext.get().partitionId(), 0
        while (first := next(records, None)) is not None:
            path = f"{folder}/pages-{task:05d}-{number:05d}.warc.zst"
            with new_file(path) as out:
                # Not a generator with "yield from": dropped at a full archive, it would close ``records`` too.
                count = write_archive(out, chain([first], records), archive_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
            number += 1

    return cut_lineage(rows.mapInArrow(write, "path string, records long"))


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """The pages in the archives named by ``paths.path``, one row per record.

    ``page_id, url, record_type, payload_bytes, payload_digest, refers_to`` and
    ``html`` (null for revisits).  A damaged archive raises an error.
    """
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long" + (", html string" if with_payload else ""))
    names = [f.split()[0] for f in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = open_filesystem(path)
                with store.open_input_stream(name, compression=None) as stream:
                    yield from _batches(map(_page, frames(stream)))

    def _page(record: bytes) -> tuple:
        fields, block = parse_record(record)
        http, _, body = block.partition(b"\r\n\r\n")
        length = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        revisit = fields["warc-type"] == "revisit"
        if not revisit and (len(body) != length or hashlib.sha1(body).hexdigest() != digest):
            raise ValueError(f"{fields['warc-record-id']}: the payload does not match its length or digest")
        row = (_page_of(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], length, digest,
               _page_of(fields.get("warc-refers-to")))
        return (*row, None if revisit else body.decode()) if with_payload else row

    def _batches(rows: Iterator[tuple], size: int = 1000) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in rows:
            held.append(row)
            if len(held) == size:
                yield to_batch(held)
                held = []
        if held:
            yield to_batch(held)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = dict(page_id=pa.int64(), payload_bytes=pa.int64(), refers_to=pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows))],
                                          names=names)

    # A fixed number of tasks: the few bytes of names would otherwise all go to one.
    tasks = 4 * paths.sparkSession.sparkContext.defaultParallelism
    return paths.select("path").repartition(tasks, "path").mapInArrow(read, schema)
