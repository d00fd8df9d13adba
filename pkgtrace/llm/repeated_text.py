"""Remove passages that occur more than once in a corpus.

Every byte inside a string of ``min_bytes`` bytes that also starts anywhere
else, in the same document or another one, is removed.

Such strings meet by content.  Each window of ``min_bytes`` bytes picks the
``ANCHOR``-byte string in it with the smallest hash; equal windows pick equal
anchors at equal places.  Neighbouring windows that pick the same anchor form
one context, the text around the anchor, and only contexts whose anchor occurs
more than once matter.  A context that occurs twice repeats all its windows.
Contexts that share an anchor but differ are compared in full: a suffix array
orders them by the text from the anchor on, and going left from the anchor
byte by byte, contexts that still agree are split from the others.  In a group
that agrees on the left, a window repeats if the neighbour in suffix order
agrees far enough on the right.

An anchor may lie in a large part of all documents, as in a licence line.
Anchors with more than ``crowd`` different contexts are not gathered: their
windows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.llm.shared_files import store
from pkgtrace.llm.suffix_order import suffix_order

MIN_BYTES = 200
ANCHOR = 64
CROWD = 50_000
# The text after an anchor is cut into symbols of this many bytes for the suffix array.
SYMBOL_BYTES = 40


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of every string of ``size`` (a power of two) bytes."""
    h = data.astype(np.uint32) * np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(15)
    width = 1
    while width < size:
        joined = h[:-width] * np.uint32((0xD6E8FEB9 + 2 * width * width) & 0xFFFFFFFF)
        joined += h[width:]
        joined ^= joined >> np.uint32(16)
        h, width = joined, 2 * width
    return h


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def contexts(raw: bytes, min_bytes: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor position of each context of a text."""
    if len(raw) < min_bytes:
        none = np.zeros(0, np.int64)
        return none, none, none
    hashes = gram_hashes(np.frombuffer(raw, np.uint8), anchor).astype(np.uint64)
    hashes = (hashes << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    owner = (window_minimum(hashes, min_bytes - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    return first, np.diff(np.r_[first, len(owner)]), owner[first]


def _context_rows(batches: Iterator[pa.RecordBatch], min_bytes: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """``doc, body, first, windows, anchor_at, anchor, context`` of all texts."""
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        at, size = 0, 0
        parts: list[tuple] = []
        for row, text in enumerate(batch.column(2).to_pylist()):
            raw = (text or "").encode()
            first, windows, owner = contexts(raw, min_bytes, anchor)
            if len(first):
                ends = (first + windows - 1 + min_bytes).tolist()
                parts.append((np.full(len(first), row), first, windows, owner - first,
                              np.array([digest(raw[a:a + anchor]) for a in owner.tolist()], np.uint64),
                              np.array([digest(raw[a:b]) for a, b in zip(first.tolist(), ends)], np.uint64)))
                size += len(first)
            if parts and (size > 100_000 or row == batch.num_rows - 1):
                rows, first, windows, before, anchors, whole = map(np.concatenate, zip(*parts))
                taken = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(first.astype(np.int32)),
                     pa.array(windows.astype(np.int16)), pa.array(before.astype(np.int16)),
                     pa.array(anchors.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["doc", "body", "first", "windows", "before", "anchor", "context"])
                parts, size = [], 0


def repeated_windows(texts: list[bytes], groups: np.ndarray, before: np.ndarray, windows: np.ndarray,
                     copies: np.ndarray, min_bytes: int) -> np.ndarray:
    """Which windows of which context repeat, as a table of contexts by bytes before the anchor.

    ``texts`` are the contexts, ``groups`` their anchors as numbers, ``before``
    the bytes before the anchor, ``windows`` the number of windows.
    """
    n, reach = len(texts), int(before.max()) + 1
    right = np.array([t[b:] for t, b in zip(texts, before.tolist())], dtype=f"S{min_bytes}")
    right = right.view(np.uint8).reshape(n, min_bytes)
    left = np.zeros((reach, n), np.uint8)  # row d: the byte d places before the anchor
    for i, (t, b) in enumerate(zip(texts, before.tolist())):
        left[1:b + 1, i] = np.frombuffer(t, np.uint8, b)[::-1]

    # One string of symbols per context, led by its group and ended by the lowest symbol.
    columns = -(-min_bytes // SYMBOL_BYTES)
    padded = np.zeros((n, columns * SYMBOL_BYTES), np.uint8)
    padded[:, :min_bytes] = right
    blocks = padded.reshape(n * columns, SYMBOL_BYTES).view(f"V{SYMBOL_BYTES}").ravel()
    symbols = np.zeros((n, columns + 2), np.int64)
    symbols[:, 0] = groups + 1
    symbols[:, 1:-1] = np.unique(blocks, return_inverse=True)[1].reshape(n, columns) + int(groups.max()) + 2
    order = np.array(suffix_order(symbols.ravel().tolist()))
    order = order[order % (columns + 2) == 0] // (columns + 2)

    # Bytes that neighbours in suffix order share, and their minima over longer stretches.
    differ = right[order[1:]] != right[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), min_bytes)
    minima = [shared]
    while 2 ** len(minima) <= len(shared):
        half = 2 ** (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    longest = max(len(m) for m in minima) if len(shared) else 0
    table = np.zeros((len(minima), longest), np.int64)
    for level, m in enumerate(minima):
        table[level, :len(m)] = m

    repeated = np.zeros((n, reach), bool)
    nearest = before - windows + 1  # bytes before the anchor of the last window
    place = np.arange(n)  # positions in suffix order, those that agree on the left together
    agree = groups[order]
    for d in range(reach):
        if d:
            inside = before[order[place]] >= d
            place, agree = place[inside], agree[inside]
            key = agree * 256 + left[d, order[place]]
            sort = np.argsort(key, kind="stable")
            place, key = place[sort], key[sort]
            new = np.r_[True, key[1:] != key[:-1]][:len(key)]
            agree = np.cumsum(new)
            alone = new & np.r_[new[1:], True][:len(new)]
            place, agree = place[~alone], agree[~alone]
        if len(place) < 2:
            if d:
                break
            continue
        valid = nearest[order[place]] <= d
        here, same = place[valid], agree[valid]
        a, b = here[:-1], here[1:]
        pair = same[:-1] == same[1:]
        a, b = a[pair], b[pair]
        level = np.frexp(b - a)[1] - 1
        far = np.minimum(table[level, a], table[level, b - (1 << level)]) >= min_bytes - d
        repeated[order[a[far]], d] = True
        repeated[order[b[far]], d] = True
    repeated[copies > 1] = True
    return repeated


def _compare(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows of contexts that arrive sorted by anchor."""
    def runs(table: pa.Table) -> pa.RecordBatch:
        before, windows, copies = (table.column(c).to_numpy().astype(np.int64) for c in ("before", "windows", "copies"))
        anchors = table.column("anchor").to_numpy()
        groups = np.cumsum(np.r_[False, anchors[1:] != anchors[:-1]])
        found = repeated_windows(table.column("bytes").to_pylist(), groups, before, windows, copies, min_bytes)
        # Column d is the window d bytes before the anchor; put windows in text order.
        offset = np.arange(int(windows.max()))
        column = before[:, None] - offset
        hit = np.take_along_axis(found, np.maximum(column, 0), axis=1) & (offset < windows[:, None])
        edge = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1]
        taken = table.take(pa.array(row)).combine_chunks()
        columns = [taken.column(c).combine_chunks() for c in ("anchor", "context")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                                          names=["anchor", "context", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
        if cut or (held and held[-1].column("anchor")[-1].as_py() != anchors[0]):
            held.append(batch.slice(0, cut))
            yield runs(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield runs(pa.Table.from_batches(held))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                  anchor: int = ANCHOR, crowd: int = CROWD) -> DataFrame:
    """``doc, body`` (id and text hash) and ``runs``: first and end of each run of repeated windows."""
    id_type = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("body"), F.col(text_col).alias("text"))
    found = store(keyed.mapInArrow(
        lambda batches: _context_rows(batches, min_bytes, anchor),
        f"doc {id_type}, body long, first int, windows short, before short, anchor long, context long"), "contexts")

    # Most anchors occur once; all that follows works on the others alone.  They
    # are stored so that the join reads both sides from shuffles of their own,
    # which lets Spark split a very common anchor over several tasks.
    again = store(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"),
                  "shared-anchors")
    found = store(found.join(again, "anchor", "left_semi"), "shared-contexts")
    one_of = F.min(F.struct("body", "doc", "first", "windows", "before")).alias("one")
    distinct = found.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("copies"), one_of)
    kinds = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    shared = store(distinct.join(kinds, "anchor").select("anchor", "context", "copies", "kinds", "one.*"),
                   "distinct-contexts")

    plain = shared.filter("copies > 1").select("anchor", "context", F.lit(0).alias("start"),
                                               F.col("windows").cast("int").alias("end"))
    mixed = shared.filter("kinds > 1").alias("c").join(
        keyed.alias("d"), (F.col("c.body") == F.col("d.body")) & F.col("c.doc").eqNullSafe(F.col("d.doc")))
    mixed = mixed.select("anchor", "context", "copies", "kinds", "before", "windows",
                         F.substring(F.col("text").cast("binary"), F.col("first") + 1,
                                     F.col("windows") + F.lit(min_bytes - 1)).alias("bytes"))
    runs_schema = "anchor long, context long, start int, end int"
    compared = (mixed.filter(F.col("kinds") <= crowd).drop("kinds").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(lambda batches: _compare(batches, min_bytes), runs_schema))
    verdicts = plain.unionByName(compared).unionByName(_crowded(mixed.filter(F.col("kinds") > crowd), min_bytes))
    return (found.join(verdicts, ["anchor", "context"])
            .select("doc", "body", F.struct((F.col("first") + F.col("start")).alias("start"),
                                            (F.col("first") + F.col("end")).alias("end")).alias("run"))
            .groupBy("doc", "body").agg(F.collect_set("run").alias("runs")))


def _crowded(mixed: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated windows of contexts of very common anchors, each window counted by its hash."""
    windows = mixed.select("anchor", "context", "copies", "bytes",
                           F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("start"))
    text = F.substring("bytes", F.col("start") + 1, F.lit(min_bytes))
    windows = windows.select("anchor", "context", "copies", "start",
                             F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    repeated = windows.groupBy("h1", "h2").agg(F.sum("copies").alias("n")).filter("n > 1").drop("n")
    return windows.join(repeated, ["h1", "h2"]).select("anchor", "context", "start", (F.col("start") + 1).alias("end"))


def cut(raw: bytes, runs: list[tuple[int, int]], min_bytes: int) -> tuple[bytes, list[int]]:
    """What is left of a text, and start and end of each removed span, flattened."""
    spans: list[int] = []
    for start, end in sorted(runs):
        end += min_bytes - 1
        if spans and start <= spans[-1]:
            spans[-1] = max(spans[-1], end)
        else:
            spans += (start, end)
    edges = [0, *spans, len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                    anchor: int = ANCHOR, crowd: int = CROWD) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``removed`` (start and end of each cut, flattened).

    All copies of a repeated passage go, the first one too.  A null text has
    no bytes.  Every row of ``docs`` gives one row; columns named ``kept`` and
    ``removed`` are replaced.
    """
    runs = repeated_runs(docs, id_col, text_col, min_bytes, anchor, crowd)

    @F.arrow_udf("kept binary, removed array<int>")
    def remaining(texts: pa.Array, found: pa.Array) -> pa.Array:
        left = [cut((text or "").encode(), [(r["start"], r["end"]) for r in rows or ()], min_bytes)
                for text, rows in zip(texts.to_pylist(), found.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in left], pa.binary()),
                                           pa.array([x[1] for x in left], pa.list_(pa.int32()))], names=["kept", "removed"])

    own = [c for c in docs.columns if c not in ("kept", "removed")]
    rows = docs.select(F.struct("*").alias("__row"), F.xxhash64(text_col).alias("__body"))
    joined = rows.join(runs, (F.col("__body") == F.col("body")) & F.col(f"__row.{id_col}").eqNullSafe(F.col("doc")), "left")
    return (joined.select("__row", remaining(F.col(f"__row.{text_col}"), F.col("runs")).alias("__left"))
            .select(*[F.col(f"__row.`{c}`") for c in own], "__left.*"))


def without_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text; null texts stay null.

    Characters of which a cut leaves only some bytes go too.
    """
    @F.arrow_udf("string")
    def readable(kept: pa.Array) -> pa.Array:
        return pa.array([None if k is None else k.decode(errors="ignore") for k in kept.to_pylist()], pa.string())

    left = remove_repeated(docs.select(F.struct("*").alias("__doc"), F.col(id_col).alias("__id"),
                                       F.col(text_col).alias("__text")), "__id", "__text")
    text = F.when(F.col("__text").isNotNull(), readable("kept"))
    return left.select(*[text.alias(c) if c == text_col else F.col(f"__doc.`{c}`") for c in docs.columns])
