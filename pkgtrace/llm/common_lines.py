"""Drop lines that stand in many documents, such as menus, notices and signatures.

Lines are compared without blanks at their ends and without the case of A-Z.
The lines found in enough documents are indexed by a minimal perfect hash in
shards of about a million: bit arrays give every line of a shard its own slot
in an array of fingerprints and one of document counts, some 13 bytes a line
whatever its length.  Documents look their lines up in these arrays; no line
is joined.  Lines below the wanted number of documents have no slot: they
always stay, and the fingerprints tell them apart.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.llm.columns import ROWS_AT_ONCE
from pkgtrace.llm.shared_files import new_file, open_filesystem, store
from pkgtrace.session import shared_dir

MIN_DOCUMENTS = 10
MIN_CHARS = 1
LINES_PER_SHARD = 1_000_000
# Shards that a task keeps, 13 MB each; of a larger index it reads the others anew for every batch of documents.
SHARDS_HELD = 16
LINES_SENT_TOGETHER = 1_000_000
BLANKS = b" \t\n\r\x0b\x0c"


def line_hashes(text: str, min_chars: int) -> np.ndarray:
    """Hash of each line; 0 for lines of fewer than ``min_chars`` characters, which count nowhere."""
    keys = [line.strip(BLANKS) for line in text.encode().lower().split(b"\n")]
    return np.array([(xxhash.xxh3_64_intdigest(k) or 1) if len(k) >= min_chars and len(k.decode()) >= min_chars else 0
                     for k in keys], np.uint64)


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)


class LineTable:
    """Document counts of distinct line hashes, found by a minimal perfect hash.

    Each level has two bits for every hash that is left.  A hash alone on its
    bit sets it; the others go on to the next level.  The slot of a hash is the
    number of bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, prints: np.ndarray, counts: np.ndarray):
        self.sizes, self.bits, self.prints, self.counts = sizes, bits, prints, counts
        self.before = np.cumsum(np.bitwise_count(bits), dtype=np.uint32) - np.bitwise_count(bits)

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> LineTable:
        left, levels = keys, []
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = _positions(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        flags = np.concatenate(levels) if levels else np.zeros(0, bool)
        table = cls(np.array([len(level) for level in levels]), np.packbits(flags, bitorder="little").view(np.uint64),
                    np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32))
        slots = table._slots(keys)
        table.prints[slots], table.counts[slots] = keys, np.minimum(counts, 2 ** 32 - 1)
        return table

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each hash; any slot or -1 for hashes that the table was not built from."""
        slots, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = _positions(keys[left], level, size) + np.uint64(start)
            word, bit = at >> np.uint64(6), at & np.uint64(63)
            found = (self.bits[word] >> bit) & np.uint64(1) == 1
            lower = self.bits[word[found]] & ((np.uint64(1) << bit[found]) - np.uint64(1))
            slots[left[found]] = self.before[word[found]] + np.bitwise_count(lower)
            left, start = left[~found], start + size
        return slots

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each hash was counted; 0 for hashes that the table lacks."""
        if not len(self.prints):
            return np.zeros(len(keys), np.uint32)
        slots = self._slots(keys)
        return np.where((slots >= 0) & (self.prints[slots] == keys), self.counts[slots], 0)

    def write(self, path: str) -> None:
        with new_file(path) as out:
            data = io.BytesIO()
            np.savez(data, sizes=self.sizes, bits=self.bits, prints=self.prints, counts=self.counts)
            out.write(data.getvalue())

    @classmethod
    def read(cls, path: str) -> LineTable:
        files, name = open_filesystem(path)
        with files.open_input_stream(name) as source:
            return cls(**np.load(io.BytesIO(source.read())))


@dataclass
class LineIndex:
    """The tables of all shards, in files of a shared folder."""
    folder: str
    shards: int
    min_chars: int
    held: dict[int, LineTable] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"held": {}}

    def table(self, shard: int) -> LineTable:
        if shard in self.held:
            return self.held[shard]
        table = LineTable.read(f"{self.folder}/{shard}")
        if len(self.held) < SHARDS_HELD:
            self.held[shard] = table
        return table

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each line stands; 0 for lines outside the index."""
        counts, shard_of = np.zeros(len(keys), np.uint32), keys.view(np.int64) % max(1, self.shards)
        for shard in range(self.shards):
            mine = np.flatnonzero(shard_of == shard)
            if len(mine):
                counts[mine] = self.table(shard).documents(keys[mine])
        return counts


def index_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                       text_col: str = "text", lines_per_shard: int = LINES_PER_SHARD) -> LineIndex:
    """Index of the lines that stand in at least ``min_documents`` rows of ``docs``.

    Lines of fewer than ``min_chars`` characters are left out.  Each row counts
    as a document, repeated ones too; a line counts once in each.
    """
    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], names=["line", "n"])

        found, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                found.append(np.unique(line_hashes(text.as_py() or "", min_chars)))
                size += len(found[-1])
                if size >= LINES_SENT_TOGETHER:
                    yield counted()
                    found, size = [], 0
        if found:
            yield counted()

    counts = docs.select(text_col).mapInArrow(count_lines, "line long, n long").filter("line <> 0").groupBy("line")
    common = store(counts.agg(F.sum("n").alias("n")).filter(F.col("n") >= min_documents), "common-lines")
    shards = -(-common.count() // lines_per_shard)
    index = LineIndex(shared_dir(docs.sparkSession, "line-index"), shards, min_chars)

    def build(lines: pa.Table) -> pa.Table:
        keys, times = lines.column("line").to_numpy().view(np.uint64), lines.column("n").to_numpy()
        LineTable.build(keys, times).write(f"{index.folder}/{lines.column('shard')[0]}")
        return pa.table({"lines": [len(keys)]})

    if shards:
        sharded = common.withColumn("shard", F.pmod("line", F.lit(shards).cast("long")))
        sharded.groupBy("shard").applyInArrow(build, "lines long").agg(F.sum("lines")).first()
    return index


def drop_common_lines(docs: DataFrame, index: LineIndex, carry=("doc_id",), text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``carry`` columns, ``n_lines``, ``n_dropped`` and ``kept`` of every document.

    ``kept`` is the text without the lines that stand in at least
    ``min_documents`` documents by ``index``; the other lines stay as they are.
    A null or empty text is one empty line.  Carried columns with the names of
    new ones are replaced.
    """
    schema = "n_lines long, n_dropped long, kept string"

    @F.arrow_udf(f"struct<{schema.replace(' ', ':').replace(',:', ',')}>")
    def left(texts: pa.Array) -> pa.Array:
        hashes = [line_hashes(text.as_py() or "", index.min_chars) for text in texts]
        sizes = np.array([len(h) for h in hashes], np.int64)
        common = index.documents(np.concatenate([*hashes, np.zeros(0, np.uint64)])) >= min_documents
        ends = np.cumsum(sizes)
        dropped = np.array([common[end - size:end].sum() for end, size in zip(ends, sizes)], np.int64)
        kept = []
        for start in range(0, max(1, len(texts)), ROWS_AT_ONCE):
            part = texts.slice(start, ROWS_AT_ONCE).to_pylist()
            for i, text in enumerate(part, start):
                if dropped[i]:
                    lines = zip(text.split("\n"), common[ends[i] - sizes[i]:ends[i]])
                    part[i - start] = "\n".join(line for line, gone in lines if not gone)
            kept.append(pa.array([text or "" for text in part], pa.string()))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(dropped), pa.concat_arrays(kept)],
                                          names=["n_lines", "n_dropped", "kept"])

    carried = [F.col(f"`{c}`") for c in carry if c not in ("n_lines", "n_dropped", "kept")]
    return docs.select(*carried, left(F.col(text_col)).alias("__left")).select(*carried, "__left.*")
