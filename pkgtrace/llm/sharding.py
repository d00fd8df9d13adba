"""Shards of near-equal size by a distributed histogram sort.

Rows are ordered by a hash of their key.  To cut that order into shards of
equal bytes, every round sums the row sizes between candidate boundaries over
all partitions, which gives the exact bytes below each candidate, and then
probes more finely around the boundary each shard needs, until every boundary
is within tolerance.  Only then do the rows move, once, straight to their
place.  All steps are DataFrame expressions; the driver sees at most
``2 ** PROBE_BITS`` sums per open boundary and round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pkgtrace.session import cut_lineage

PROBE_BITS = 8
FIRST_BITS = 12
ROWS_PER_BIN = 10_000


def splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> tuple[list[int], int]:
    """Lower boundaries of shards 1, 2, ... in key order, and the row count.

    ``sizes`` has ``position`` (long, non-negative) and ``size``.  A boundary
    is final when the bytes below it are within ``tolerance`` of a shard's
    size from its target, or when only rows of one position lie around it.
    """
    width = 63 - FIRST_BITS
    found = _sums(sizes, width)
    total, rows = sum(s for _, s, _ in found), sum(n for _, _, n in found)
    allowed = tolerance * total / shards
    final: dict[int, int] = {}
    targets = {k: total * k / shards for k in range(1, shards)}
    below = {k: 0 for k in targets}  # exact bytes below the interval searched for each boundary
    inside = {k: found for k in targets}
    while targets:
        chosen: dict[int, int] = {}
        for k, target in list(targets.items()):
            at = below[k]
            for slot, size, n in inside[k]:
                if at + size >= target or (slot, size, n) == inside[k][-1]:
                    break
                at += size
            else:
                slot, size, n = 0, 0, 0
            nearer = slot if target - at <= at + size - target else slot + 1
            miss = min(abs(target - at), abs(at + size - target))
            if miss <= allowed or n <= 1 or width == 0:
                final[k] = nearer << width
                del targets[k]
            else:
                chosen[k], below[k] = slot, at
        if targets:
            finer = max(0, width - PROBE_BITS)
            around = sizes.filter(F.shiftright("position", width).isin(sorted(set(chosen.values()))))
            found = _sums(around, finer)
            inside = {k: [x for x in found if x[0] >> (width - finer) == slot] for k, slot in chosen.items()}
            width = finer
    return [final[k] for k in range(1, shards)], rows


def _sums(sizes: DataFrame, width: int) -> list[tuple[int, int, int]]:
    """Bytes and rows of each interval of ``2 ** width`` positions, in order."""
    sums = sizes.groupBy(F.shiftright("position", width).alias("slot")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return sorted((r["slot"], r["size"], r["n"]) for r in sums.collect())


def shard_evenly(docs: DataFrame, size: Column, shards: int, key_cols=("doc_id",), tolerance: float = 0.001,
                 seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0).

    Shards hold near-equal sums of ``size``.  The order is pseudo-random but
    fixed by ``key_cols`` and ``seed``; rows with equal keys stay together.
    A null ``size`` counts as 0 and null keys are ordered like any other.
    Existing columns named ``shard`` and ``slot`` are replaced.
    """
    position = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), 1)
    measured = cut_lineage(docs.select(position.alias("position"), F.coalesce(size, F.lit(0)).cast("long").alias("size")))
    bounds, rows = splitters(measured, shards, tolerance)

    # Positions are cut into bins of bounded size, so no task sorts a whole shard.
    shift = 63 - max(4, (rows // ROWS_PER_BIN).bit_length())
    shard = sum((F.col("position") >= F.lit(b)).cast("int") for b in bounds) if bounds else F.lit(0)
    place = [shard.alias("shard"), F.shiftright("position", shift).alias("bin")]
    counts = measured.select(*place).groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("shard").alias("_shard"), F.col("bin").alias("_bin"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))

    # The columns of docs travel as one struct, so that none can clash with those added here.
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    placed = docs.select(kept.alias("_row"), F.struct(*key_cols).alias("_key"), position.alias("_position"))
    placed = placed.withColumns({
        "_in_shard": sum((F.col("_position") >= F.lit(b)).cast("int") for b in bounds) if bounds else F.lit(0),
        "_in_bin": F.shiftright("_position", shift)})
    within = Window.partitionBy("_in_shard", "_in_bin").orderBy("_position", "_key")
    return (placed.withColumn("_n", F.row_number().over(within))
            .join(offsets, (F.col("_in_shard") == F.col("_shard")) & (F.col("_in_bin") == F.col("_bin")))
            .select("_row.*", F.col("_in_shard").cast("int").alias("shard"),
                    (F.col("_before") + F.col("_n") - 1).alias("slot")))
