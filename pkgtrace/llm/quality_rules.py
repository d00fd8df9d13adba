"""Keep or drop documents by simple text rules and a corpus comparison.

The rules count repetition and symbols within a text.  The comparison counts
words and word pairs over the whole corpus and over its trusted part, and
scores a document by the mean log ratio of the two shares over its words and
pairs: text made of things that trusted documents never contain scores low,
whatever its length and however large the corpus is.  The trusted share leaves
out the document itself, so equal texts score alike whether trusted or not.

Every word and pair has its own count.  The counts stay distributed: tasks
send sorted hashes with the documents they occur in to one task per range of
hashes, which sends back what the range adds to the score of each document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.llm.columns import with_text_columns
from pkgtrace.llm.shared_files import store

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Below a text in common use, above one whose words occur nowhere else: log(PRIOR / (PRIOR + 1)) = -0.405.
MIN_SCORE = -0.38
# Each word or pair counts as if seen so often more, with the corpus's overall share of trusted text.
PRIOR = 2

# Each range of hashes gets the words of about so many characters of text; a receiver works on 16 ranges, one by one.
CHARS_PER_RANGE = 1 << 26
RANGES_PER_RECEIVER = 16
# A hash has its range's bits and 32 more.  What is left of 64 bits holds a document's place in its block.
MIN_RANGE_BITS, MAX_RANGE_BITS = 10, 20
BLOCK_NGRAMS = 6_000_000
BLOCK_DOCS = 60_000
# A receiver adds up the sums of so many documents over its ranges; those of others it sends range by range.
DOCS_HELD = 8_000_000
# Up to so many ids of trusted documents, some 80 MB, are sent to every executor.
IDS_SENT = 2_000_000
UNIT = 1 << 16  # log ratios are summed as whole numbers, so that their order does not matter
_SENT = "range int, block long, n_all long, n_trusted long, n_trusted_docs int, parts array<binary>"


class _WordHashes(dict):
    """Hash of each word, remembered within bounds."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def ngram_hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of the words and the pairs of adjacent words of a text."""
    one = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words)) + np.uint64(1)
    mixed = np.concatenate([one, one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]])
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def packed(numbers: np.ndarray) -> list[bytes]:
    """Whole numbers as one compressed string for each of their bytes, lowest first."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]


def unpacked(planes: list[bytes], size: int, kind: type) -> np.ndarray:
    out = np.empty((size, len(planes)), np.uint8)
    for i, plane in enumerate(planes):
        out[:, i] = np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8)
    return out.reshape(-1).view(kind)


def text_counts(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated three-word windows."""
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated = 0
    if len(set(zip(words, words[1:], words[2:]))) < len(words) - 2:
        windows = list(zip(words, words[1:], words[2:]))
        found = Counter(windows)
        covered_to = 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, covered_to)
                covered_to = i + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def _document_key(docs: DataFrame, id_col: str, text_col: str):
    return F.xxhash64(docs[id_col], docs[text_col])


def _range_bits(docs: DataFrame, text_col: str, chars_per_range: int) -> int:
    """Bits that number the ranges of hashes: twice the text gives twice as many ranges."""
    chars = docs.agg(F.sum(F.length(text_col).cast("long"))).first()[0] or 0
    return min(MAX_RANGE_BITS, max(MIN_RANGE_BITS, (chars // chars_per_range).bit_length()))


def _block_rows(block: int, keys: list[int], hashes: list[np.ndarray], trusted: np.ndarray, range_bits: int) -> Iterator[tuple]:
    """What a block of documents sends: its totals to each receiver, its documents to one, its hashes by range."""
    ranges, place_bits = 1 << range_bits, 32 - range_bits
    receivers = ranges // RANGES_PER_RECEIVER
    sizes = np.array([len(found) for found in hashes], np.int64)
    # Trusted documents come first.  Among equals long ones do: they hold most words, and low places compress better.
    order = np.lexsort((-sizes, ~trusted))
    sizes = sizes[order]
    n_trusted_docs = int(trusted.sum())
    totals = int(sizes.sum()), int(sizes[:n_trusted_docs].sum())
    for receiver in range(receivers):
        mine = receiver == block % receivers
        parts = [*packed(np.array(keys, np.int64)[order]), *packed(sizes)] if mine else []
        yield receiver - receivers, block, *totals, len(keys), parts
    found = np.concatenate([hashes[i] for i in order]) >> np.uint64(place_bits) << np.uint64(place_bits)
    found |= np.repeat(np.arange(len(order), dtype=np.uint64), sizes)
    found.sort()
    places = (found & np.uint64((1 << place_bits) - 1)).astype(np.uint16)
    found >>= np.uint64(place_bits)
    starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.zeros(0, np.int64)
    # Places are kept as steps from the place before, which are small for common words.
    steps_on = np.diff(places, prepend=np.uint16(0))
    steps_on[starts] = places[starts]
    distinct, starts = found[starts], np.r_[starts, len(found)]
    cuts = np.searchsorted(distinct, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32)).tolist()
    distinct = distinct.astype(np.uint32)
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            steps, times = np.diff(distinct[a:b], prepend=np.uint32(0)), np.diff(starts[a:b + 1]).astype(np.uint32)
            at = steps_on[starts[a]:starts[b]]
            yield i, block, b - a, len(at), n_trusted_docs, [*packed(steps), *packed(times), *packed(at)]


def _places(parts: list[bytes], size: int, times: np.ndarray) -> np.ndarray:
    """Places in their block of the documents that hold each hash, ``times`` of them for each."""
    steps = unpacked(parts, size, np.uint16)
    starts = np.cumsum(times) - times
    places = np.cumsum(steps, dtype=np.uint16)
    return places - np.repeat(places[starts] - steps[starts], times)


def _range_sums(rows: list[tuple], share: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each block in the rows of one range: the sum of log ratios that the range adds to each document."""
    keys, times, trusted = [], [], []
    for _, _, n_keys, n, n_trusted_docs, parts in rows:
        keys.append(np.cumsum(unpacked(parts[:4], n_keys, np.uint32), dtype=np.uint32))
        times.append(unpacked(parts[4:8], n_keys, np.uint32).astype(np.int64))
        is_trusted = _places(parts[8:], n, times[-1]) < n_trusted_docs
        trusted.append(np.add.reduceat(is_trusted, np.cumsum(times[-1]) - times[-1], dtype=np.int64))
    _, index = np.unique(np.concatenate(keys), return_inverse=True)
    n_all = np.bincount(index, np.concatenate(times))
    n_trusted = np.bincount(index, np.concatenate(trusted))
    def ratios(trusted_times: np.ndarray, all_times: np.ndarray) -> np.ndarray:
        return np.rint(UNIT * np.log((trusted_times / share + PRIOR) / (all_times + PRIOR))) if share else 0 * all_times

    n_all, n_trusted, end = n_all[index], n_trusted[index], 0
    for (_, block, n_keys, n, n_trusted_docs, parts), each in zip(rows, times):
        start, end = end, end + n_keys
        places, key = _places(parts[8:], n, each), np.repeat(np.arange(start, end), each)
        added = ratios(n_trusted[start:end], n_all[start:end])[key - start]
        # A trusted document does not vouch for itself: what others of its kind contain decides.
        own = np.flatnonzero(places < n_trusted_docs)
        if len(own):
            first = np.r_[True, (np.diff(key[own]) != 0) | (np.diff(places[own]) != 0)]
            run = np.cumsum(first) - 1
            added[own] = ratios(n_trusted[key[own]] - np.bincount(run)[run], n_all[key[own]])
        yield block, np.bincount(places, added).astype(np.int64)


def _receive(batches: Iterator[pa.RecordBatch], docs_held: int) -> Iterator[pa.RecordBatch]:
    """Sums of log ratios per document of each block, over the ranges of one receiver."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    n_all = n_trusted = held = 0
    sums: dict[int, np.ndarray] = {}
    for number, group in groupby(rows(), key=itemgetter(0)):
        if number < 0:
            for _, block, block_all, block_trusted, n_docs, parts in group:
                n_all, n_trusted = n_all + block_all, n_trusted + block_trusted
                if held + n_docs <= docs_held:
                    sums[block] = np.zeros(n_docs, np.int64)
                    held += n_docs
                if parts:
                    yield _sum_row(block, n_docs, "documents", parts)
            continue
        for block, added in _range_sums(list(group), n_trusted / n_all):
            if block in sums:
                sums[block][:len(added)] += added
            elif len(places := np.flatnonzero(added)):
                yield _sum_row(block, len(places), "some", [*packed(places.astype(np.uint16)), *packed(added[places])])
    for block, total in sums.items():
        yield _sum_row(block, len(total), "all", packed(total))


def _sum_row(block: int, n: int, kind: str, parts: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([n], pa.int32()), pa.array([kind]), pa.array([parts], pa.list_(pa.binary()))],
        names=["block", "n", "kind", "parts"])


def _block_scores(table: pa.Table) -> pa.Table:
    """Key and mean log ratio of each document of a block."""
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("kind", "n", "parts"))), key=lambda row: row[0] != "documents")
    _, n_docs, parts = rows[0]
    keys, sizes = unpacked(parts[:8], n_docs, np.int64), unpacked(parts[8:], n_docs, np.int64)
    total = np.zeros(n_docs, np.int64)
    for kind, n, parts in rows[1:]:
        if kind == "all":
            total += unpacked(parts, n, np.int64)
        else:
            total[unpacked(parts[:2], n, np.uint16)] += unpacked(parts[2:], n, np.int64)
    return pa.table({"document_key": keys, "log_ratio": total / UNIT / np.maximum(sizes, 1)})


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               chars_per_range: int = CHARS_PER_RANGE, docs_held: int = DOCS_HELD) -> DataFrame:
    """``document_key`` and ``log_ratio`` of each document: how much more its words occur in trusted text than in all.

    ``trusted_ids`` has ``id_col``; repeated and null ids count once or not at
    all.  Few are sent to every task, many are joined by a shuffle.  Without
    trusted text all ratios are 0.  ``chars_per_range`` and ``docs_held`` bound
    the memory of a task and do not change the result.
    """
    same_type = F.col(id_col).cast(docs.schema[id_col].dataType)
    # Stored first, to count them: few ids are sent to all tasks, for many the texts are shuffled.
    chosen = store(trusted_ids.select(same_type.alias(id_col)).dropna().select(F.xxhash64(id_col).alias("id")).distinct()
                   .withColumn("trusted", F.lit(True)), "trusted-documents")
    if chosen.count() <= IDS_SENT:
        chosen = F.broadcast(chosen)
    range_bits = _range_bits(docs, text_col, chars_per_range)
    block_docs, receivers = min(BLOCK_DOCS, 1 << (32 - range_bits)), (1 << range_bits) // RANGES_PER_RECEIVER

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = 0, 0
        keys, trusted, hashes = [], [], []

        def block() -> Iterator[pa.RecordBatch]:
            rows = _block_rows((TaskContext.get().partitionId() << 24) + made, keys, hashes, np.array(trusted), range_bits)
            while some := list(islice(rows, 256)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names=names)

        for batch in batches:
            for key, is_trusted, text in zip(*(column.to_pylist() for column in batch.columns)):
                keys.append(key)
                trusted.append(is_trusted)
                hashes.append(ngram_hashes((text or "").encode().split()))
                size += len(hashes[-1])
                if size >= BLOCK_NGRAMS or len(keys) == block_docs:
                    yield from block()
                    made, size = made + 1, 0
                    keys, trusted, hashes = [], [], []
        if keys:
            yield from block()

    names = [field.split()[0] for field in _SENT.split(", ")]
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.binary()))
    texts = docs.select(_document_key(docs, id_col, text_col).alias("key"), F.xxhash64(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = texts.join(chosen, "id", "left").select(
        "key", F.coalesce("trusted", F.lit(False)), "text")
    sums = (marked.mapInArrow(send, _SENT)
            .repartitionById(receivers, F.pmod("range", F.lit(receivers)).cast("int")).sortWithinPartitions("range")
            .mapInArrow(lambda batches: _receive(batches, docs_held), "block long, n int, kind string, parts array<binary>"))
    return (sums.groupBy("block").applyInArrow(_block_scores, "document_key long, log_ratio double")
            .groupBy("document_key").agg(F.max("log_ratio").alias("log_ratio")))


def apply_rules(docs: DataFrame, ratios: DataFrame, carry=("doc_id",), text_col: str = "text",
                min_score: float = MIN_SCORE, id_col: str = "doc_id") -> DataFrame:
    """``carry`` columns, the rule counts, ``log_ratio``, ``base_failed`` and ``kept``.

    ``ratios`` is what ``log_ratios`` gives for the same documents.
    ``base_failed``: under 50 words, or over half the words in repeated
    three-word windows.  ``kept``: not failed and a mean log ratio of at least
    ``min_score``.  Null and empty texts have no words and fail.
    """
    def compute(texts: list[str]) -> dict[str, object]:
        counts = [text_counts(text, text.encode().split()) for text in texts]
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return {n: [c[i] for c in counts] for i, n in enumerate(names)}

    counted = with_text_columns(
        docs.withColumn("document_key", _document_key(docs, id_col, text_col)), compute,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
        [*(c for c in carry if c != "log_ratio"), "document_key"], text_col)
    scored = counted.join(ratios, "document_key", "left").drop("document_key")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_score))
