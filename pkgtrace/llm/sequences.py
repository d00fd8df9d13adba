"""Training sequences written to disk in training order.

Documents are tokenized, joined with an end token between them and cut into
sequences of fixed length.  A keyed permutation gives every sequence its slot
in the training order: a Feistel network over the next power of four, walked
until it lands inside the number of sequences, which needs no table and no
sort.  Shards are ranges of slots; all sequences have the same size on disk,
so a reader can start, or resume, at any slot with one seek.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pkgtrace.llm.shared_files import new_file, open_filesystem
from pkgtrace.session import cut_lineage

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``index`` (0 to ``size - 1``) in a pseudo-random order fixed by ``key``."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    out = network(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


class Encoder:
    """Token ids by a file of byte-pair ranks."""

    def __init__(self, ranks_path: str):
        import tiktoken
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = self.encoding.max_token_value + 1
        self.kind = token_type(self.end)

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text and the end token."""
        return np.array([*self.encoding.encode_ordinary(text), self.end], self.kind)


@lru_cache(maxsize=1)
def encoder(ranks_path: str) -> Encoder:
    return Encoder(ranks_path)


def tokens_per_task(docs: DataFrame, ranks_path: str) -> dict[int, int]:
    """Tokens, with one end token per document, that each task of a scan of ``docs`` gets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(encoder(ranks_path).count(t or "") + 1 for t in batch.column(1).to_pylist())
        yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "n": [total]})

    return {r["task"]: r["n"] for r in docs.mapInArrow(count, "task long, n long").collect()}


def pack_sequences(docs: DataFrame, ranks_path: str, length: int, tokens: dict[int, int], key: int) -> DataFrame:
    """Sequences of ``length`` tokens with their slots: ``slot, n_tokens, doc_ids, tokens``.

    ``docs`` has an id and a text column, ``tokens`` what ``tokens_per_task``
    gives for it.  Every document is followed by the end token, whose id is
    the first that the vocabulary does not use.  The last sequence of a task
    is filled up with end tokens; ``n_tokens`` counts those before the filling.
    """
    sequences = {task: -(-n // length) for task, n in sorted(tokens.items())}
    before, total = {}, 0
    for task, n in sequences.items():
        before[task], total = total, total + n
    id_type = docs.schema[0].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        made, held, size = 0, [], 0
        rows: list[tuple] = []

        def close_sequence() -> None:
            ids = np.full(length, encoder(ranks_path).end, encoder(ranks_path).kind)
            ids[:size] = np.concatenate([t for _, t in held])
            rows.append((size, [d for d, _ in held], ids.tobytes()))

        def flush() -> pa.RecordBatch:
            slots = permute(np.arange(before[task] + made, before[task] + made + len(rows)), total, key)
            return pa.RecordBatch.from_arrays(
                [pa.array(slots), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                names=["slot", "n_tokens", "doc_ids", "tokens"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder(ranks_path).encode(text or "")
                while len(ids):
                    taken, ids = ids[:length - size], ids[length - size:]
                    held.append((doc, taken))
                    size += len(taken)
                    if size == length:
                        close_sequence()
                        held, size = [], 0
                if len(rows) >= 1000:
                    yield flush()
                    made, rows[:] = made + len(rows), []
        if held:
            close_sequence()
        if made + len(rows) != sequences.get(task, 0):
            raise RuntimeError("the documents changed between two scans")
        if rows:
            yield flush()

    kinds = (pa.int32(), pa.list_(to_arrow_type(id_type)), pa.binary())
    return docs.mapInArrow(pack, f"slot long, n_tokens int, doc_ids array<{id_type.simpleString()}>, tokens binary")


def token_type(largest: int) -> np.dtype:
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def write_training_order(docs: DataFrame, ranks_path: str, folder: str, length: int = 2048, key: int = 0,
                         per_shard: int = 8192, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents as shuffled sequences; one row per sequence.

    ``slot`` is the place in the training order, ``shard`` the file that holds
    it (``shard-<number>.bin`` in ``folder``, ``per_shard`` sequences each),
    ``doc_ids`` the documents it has tokens of.  Null and empty texts give an
    end token alone.  An empty table writes nothing.  The documents are
    tokenized twice, first to count: that is cheaper than storing the tokens
    until their number, and with it the order, is known.
    """
    texts = docs.select(id_col, text_col)
    tokens = tokens_per_task(texts, ranks_path)
    total = sum(-(-n // length) for n in tokens.values())
    placed = pack_sequences(texts, ranks_path, length, tokens, key).withColumn(
        "shard", F.floor(F.col("slot") / per_shard).cast("int"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = []
        with new_file(f"{folder}/shard-{first.column('shard')[0].as_py():06d}.bin") as out:
            while first is not None:
                for tokens in first.column("tokens"):
                    out.write(tokens.as_buffer())
                rows.append(first.select(["slot", "shard", "n_tokens", "doc_ids"]))
                first = next(batches, None)
        yield from rows

    id_type = docs.schema[id_col].dataType.simpleString()
    shards = max(1, -(-total // per_shard))
    return cut_lineage(placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot").mapInArrow(
        write, f"slot long, shard int, n_tokens int, doc_ids array<{id_type}>"))


def read_sequences(folder: str, start: int, count: int, length: int = 2048, per_shard: int = 8192,
                   kind: np.dtype = np.dtype("<u2")) -> Iterator[np.ndarray]:
    """Token ids of ``count`` sequences from slot ``start`` on, or up to the last one."""
    stride = length * kind.itemsize
    files, name = open_filesystem(folder)
    for slot in range(start, start + count):
        if slot == start or slot % per_shard == 0:
            path = f"{name}/shard-{slot // per_shard:06d}.bin"
            if not files.get_file_info(path).is_file:
                return
            file = files.open_input_file(path)
            file.seek(slot % per_shard * stride)
        data = file.read(stride)
        if not data:
            return
        yield np.frombuffer(data, kind)
