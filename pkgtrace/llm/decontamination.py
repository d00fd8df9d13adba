"""Find and remove benchmark text in training documents.

Benchmark items are cut into windows of consecutive words; the windows form a
hash set that every task holds.  Each document's words slide over the set, and
every hit is verified word by word.  A benchmark too large for one hash set is
scanned in blocks, one pass over the documents per block.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pkgtrace.llm.columns import _arrow_type
from pkgtrace.session import cut_lineage

WINDOW = 10
# About 400 MB as a hash set.
BLOCK_BYTES = 32_000_000
# Lower-cases A-Z and blanks everything below 0x80 but letters and digits.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_MIX = [np.uint64((0x9E3779B97F4A7C15 * (2 * k + 1) ** 3) & (2 ** 64 - 1) | 1) for k in range(WINDOW)]


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class WindowSet:
    """Hash set of the word windows of benchmark items, and who has each.

    The items' words stand as numbers in one array.  The hashes of all windows
    lie sorted in another, each with the place of its window, so the set takes
    about 16 bytes a word besides the distinct words.
    """

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.ids: dict[bytes, int] = defaultdict(count(1).__next__)
        self.names = [item_id for item_id, _ in items]
        numbers = [np.fromiter(map(self.ids.__getitem__, words_of(text or "")), np.int32) for _, text in items]
        self.ids = dict(self.ids)
        self.words = np.concatenate([*numbers, np.zeros(0, np.int32)])
        sizes = np.array([len(n) for n in numbers], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.windows = {}
        for size in np.unique(np.minimum(sizes, WINDOW)).tolist():
            if size:
                item = np.flatnonzero(np.minimum(sizes, WINDOW) == size)
                times = sizes[item] - size + 1
                at = np.repeat(self.starts[item] - np.cumsum(times) + times, times) + np.arange(times.sum())
                hashes = self._hashes(self.words, size)[at]
                order = np.argsort(hashes)
                self.windows[size] = hashes[order], at[order].astype(np.int32)

    @staticmethod
    def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(len(ids) - size + 1, np.uint64)
        for k in range(size):
            total += ids[k:k + len(total)].astype(np.uint64) * _MIX[k]
        return total ^ (total >> np.uint64(31))

    def scan(self, words: list[bytes]) -> tuple[list[int], set]:
        """Start and end of every verified hit, flattened, and the items hit."""
        ids = np.fromiter((self.ids.get(w, 0) for w in words), np.int32, len(words))
        spans: list[int] = []
        items: set = set()
        for size, (keys, places) in self.windows.items():
            if len(words) < size:
                continue
            hashes = self._hashes(ids, size)
            first = np.searchsorted(keys, hashes)
            hit = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == hashes)
            if not len(hit):
                continue
            times = np.searchsorted(keys, hashes[hit], side="right") - first[hit]
            own = np.repeat(hit, times)
            place = places[np.repeat(first[hit] - np.cumsum(times) + times, times) + np.arange(len(own))]
            same = np.ones(len(own), bool)
            for k in range(size):
                same &= self.words[place + k] == ids[own + k]
            for start in np.unique(own[same]).tolist():
                spans += (start, start + size)
            holders = np.unique(np.searchsorted(self.starts, place[same], side="right") - 1)
            items.update(self.names[i] for i in holders.tolist())
        return spans, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, carry=("doc_id",), text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``carry`` columns, ``n_words``, ``hit_words`` and ``items`` of every document.

    ``hit_words`` lists the positions (from 0) of words inside any occurrence
    of a benchmark window: ten consecutive words of an item, or all words of a
    shorter one.  ``items`` lists the ids of the items hit, as sorted strings.
    Null texts have no words; items without an id mark words but are not
    listed.  Carried columns with the names of new ones are replaced.
    """
    fields = StructType.fromDDL("n_words long, hit_words array<int>, items array<string>")
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = 1 + size // block_bytes
    kept = [c for c in carry if c not in fields.names]
    part = F.pmod(F.xxhash64(item_text_col), F.lit(blocks))
    empty = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
                     F.array().cast("array<string>").alias("items"))
    found = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).alias("__text"), empty.alias("__found"))
    for block in range(blocks):
        rows = benchmark.filter(part == block).select(F.col(item_col).cast("string"), item_text_col).collect()
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in rows]))
        found = found.withColumn("__found", _scanner(windows, fields)("__text", "__found"))
        if block < blocks - 1:
            found = cut_lineage(found)
    return found.select(*[F.col(f"`{c}`") for c in kept], "__found.*")


def _scanner(windows, fields: StructType):
    @F.arrow_udf(fields)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        counts, hits, items = [], [], []
        for text, before in zip(texts.to_pylist(), earlier.to_pylist()):
            words = words_of(text or "")
            spans, who = windows.value.scan(words)
            hit = set(before["hit_words"])
            for a, b in zip(spans[::2], spans[1::2]):
                hit.update(range(a, b))
            counts.append(len(words))
            hits.append(sorted(hit))
            items.append(sorted({*before["items"], *(i for i in who if i is not None)}))
        return pa.StructArray.from_arrays(
            [pa.array(x, _arrow_type(f.dataType)) for x, f in zip((counts, hits, items), fields)], names=fields.names)
    return scan


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain benchmark text, other rows unchanged."""
    found = find_contamination(docs.select(F.struct("*").alias("__row"), F.col(text_col).alias("__body")), benchmark,
                               carry=("__row",), text_col="__body")
    return found.filter(F.size("hit_words") == 0).select("__row.*")
