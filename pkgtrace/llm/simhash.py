"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; each bit is the majority vote of that bit over the
hashes of the document's word shingles.  Documents whose fingerprints differ
in at most ``max_distance`` bits are linked, and linked documents form groups.

Links are found in an embedding of the fingerprints: the 64 bits are cut into
32 segments of two bits, and a fingerprint becomes its 32 bit counts.  The
Manhattan distance between two count vectors never exceeds the number of
differing bits, so it is a lower bound.  The vector is cut into
``2 * max_distance`` blocks; vectors within distance ``max_distance`` agree
exactly on at least half of them.  Every choice of half the blocks is a grid,
its cells the values of those blocks, and fingerprints are compared only
within a cell: first by Manhattan distance, then bit by bit.

Equal fingerprints are merged before the search, so copies cost one row, and
a cell yields a spanning forest of its links rather than all linked pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.llm.columns import with_text_columns
from pkgtrace.operators.graph import connected_components
from pkgtrace.session import cut_lineage

SEED = 42
LOW = 0x5555555555555555  # the low bit of every two-bit segment
SMALL_CELL = 8


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's lower-cased (A-Z) word shingles; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[:len(words) - shingle_words + 1].tolist()
    ends = ends[shingle_words - 1:].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i:i + 4096], axis=1).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, carry=("doc_id",), text_col: str = "text") -> DataFrame:
    """``carry`` columns and ``simhash`` (the 64 bits as a signed long)."""
    def compute(texts: list[str]) -> dict[str, object]:
        bits = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return {"simhash": bits.view(np.int64)}

    return with_text_columns(docs, compute, "simhash long", carry, text_col)


def bit_counts(bits: np.ndarray) -> np.ndarray:
    """Count of set bits of every two-bit segment, in unary (0: 00, 1: 01, 2: 11).

    In this form the Manhattan distance of two vectors of counts is the number
    of differing bits of their codes.
    """
    low = np.uint64(LOW)
    a, b = bits & low, (bits >> np.uint64(1)) & low
    return (a | b) | ((a & b) << np.uint64(1))


def grid_masks(max_distance: int) -> list[int]:
    """Bits of the count vector that form the cell key of each grid."""
    blocks = np.array_split(np.arange(32), 2 * max_distance) if max_distance else [np.arange(32)]
    masks = [sum(3 << (2 * int(s)) for s in block) for block in blocks]
    return [sum(chosen) for chosen in combinations(masks, max(1, max_distance))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close(one, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of ``others`` are within ``max_distance`` bits of ``one``."""
    near = np.bitwise_count(bit_counts(np.atleast_1d(one)) ^ bit_counts(others)) <= max_distance
    at = np.flatnonzero(near)
    one = np.broadcast_to(one, others.shape)
    near[at] = np.bitwise_count(one[at] ^ others[at]) <= max_distance
    return near


def cell_forest(members: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among the members of a cell."""
    rest = members
    while len(rest) > 1:
        frontier, rest = [rest[:1]], rest[1:]
        while frontier and len(rest):
            batch = frontier.pop()
            for i, one in enumerate(batch):
                near = close(one, rest, max_distance)
                found = rest[near]
                if len(found):
                    yield np.full(len(found), one), found
                    frontier.append(found)
                    rest = rest[~near]
                if not len(rest):
                    break


def _cell_links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal ``(grid, cell)``; runs may span batches."""
    def links(grid: np.ndarray, cell: np.ndarray, bits: np.ndarray):
        first = np.flatnonzero(np.r_[True, (grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])])
        size = np.diff(np.r_[first, len(bits)])
        run = np.repeat(np.arange(len(first)), size)
        small = size[run] <= SMALL_CELL
        for shift in range(1, SMALL_CELL):
            i = np.flatnonzero((run[shift:] == run[:-shift]) & small[shift:])
            near = close(bits[i], bits[i + shift], max_distance) if len(i) else np.zeros(0, bool)
            yield bits[i[near]], bits[i[near] + shift]
        for k in np.flatnonzero(size > SMALL_CELL):
            yield from cell_forest(bits[first[k]:first[k] + size[k]], max_distance)

    def output(pairs):
        pairs = [p for p in pairs if len(p[0])]
        if pairs:
            src, dst = (np.concatenate(side).view(np.int64) for side in zip(*pairs))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        grid, cell, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        if not len(grid):
            continue
        bits = bits.view(np.uint64)
        if held and (grid[-1], cell[-1]) == (held[0][0][0], held[0][1][0]):
            held.append((grid, cell, bits))  # the whole batch belongs to the open run
            continue
        grid, cell, bits = (np.concatenate(x) for x in zip(*held, (grid, cell, bits)))
        open_run = int(np.flatnonzero((grid != grid[-1]) | (cell != cell[-1]))[-1]) + 1 if \
            (grid[0], cell[0]) != (grid[-1], cell[-1]) else 0
        if open_run:
            yield from output(links(grid[:open_run], cell[:open_run], bits[:open_run]))
        held = [(grid[open_run:], cell[open_run:], bits[open_run:])]
    if held:
        yield from output(links(*(np.concatenate(x) for x in zip(*held))))


def similar_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(src, dst)`` links among the distinct values of ``simhash``.

    Chains of links connect exactly the fingerprints that chains of pairs
    within ``max_distance`` bits connect.  A task holds eight bytes per
    distinct fingerprint of the cell it works on.
    """
    b = F.col("simhash")
    low, high = b.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(b, 1).bitwiseAND(F.lit(LOW))
    counts = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    cells = F.array(*[F.col("_counts").bitwiseAND(F.lit(_signed(m))) for m in grid_masks(max_distance)])
    placed = (distinct.select("simhash", counts.alias("_counts"))
              .select("simhash", F.posexplode(cells).alias("grid", "cell"))
              .select("grid", "cell", "simhash"))
    return (placed.repartition("grid", "cell").sortWithinPartitions("grid", "cell", "simhash")
            .mapInArrow(lambda batches: _cell_links(batches, max_distance), "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``simhash`` and ``component_id``, the smallest id of the group.

    Every row of ``docs`` gives one row.  Texts without words (null, empty,
    blank) have fingerprint 0 and are linked like any other; rows without an
    id belong to their group but never name it.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, (id_col,), text_col))
    firsts = cut_lineage(prints.groupBy("simhash").agg(F.min(id_col).alias("_first")))
    groups = connected_components(similar_fingerprints(firsts.select("simhash"), max_distance))
    linked = groups.join(firsts, groups["node"] == firsts["simhash"]).select("simhash", "component", "_first")
    smallest = linked.groupBy("component").agg(F.min("_first").alias("_smallest"))
    named = linked.join(smallest, "component").select(F.col("simhash").alias("_linked"), "_smallest")
    component = firsts.join(named, F.col("simhash") == F.col("_linked"), "left").select(
        "simhash", F.coalesce("_smallest", "_first").alias("component_id"))
    return prints.join(component, "simhash").select(id_col, "simhash", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id.

    Rows with the same id and text count as one row, and one of them stays.
    """
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body")).alias("__id"),
                       F.struct("*").alias("__doc"), F.col(text_col).alias("__text"))
    groups = near_duplicate_groups(rows.select("__id", "__text"), shingle_words, max_distance, "__id", "__text")
    kept = groups.filter(F.col("__id") == F.col("component_id")).select("__id")
    return rows.join(kept, "__id", "left_semi").dropDuplicates(["__id"]).select("__doc.*")
