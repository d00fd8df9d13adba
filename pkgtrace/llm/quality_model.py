"""Document quality scores from a kernel model over document statistics.

Each text becomes a short vector of statistics (lengths, kinds of characters,
repetition).  Random Fourier features turn a linear model over them into an
approximation of one with a Gaussian kernel.  Every partition sums its share
of the normal equations, so the fit is one pass over the labelled rows and the
driver solves a system of fixed size.  An isotonic step over a histogram of
the raw scores turns them into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.llm.columns import with_text_columns
from pkgtrace.session import cut_lineage

FEATURES = 300
RIDGE = 1.0
BANDWIDTH = 4.0
SCORE_BINS = 1000
SCORE_RANGE = (-0.5, 1.5)

_BYTES = np.arange(256)
_KINDS = np.stack([np.isin(_BYTES, np.frombuffer(chars, np.uint8)) for chars in (
    bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:?", b"!", b"#$%&*|<>", b"\"'()[]{}/\\=_+-@~^`",
    b" ", b"\n", b"\t\r\x0b\x0c", bytes(range(0x80, 0x100)))]).astype(np.float64)


def statistics(text: str) -> list[float]:
    """The vector that describes a text; all zeros but for the first for an empty one."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    if not n:
        return [1.0] + [0.0] * (len(_KINDS) + 11)
    kinds = _KINDS @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = Counter(words)
    return [0.0, *np.sqrt(kinds / len(raw)), np.log1p(n), np.log(lengths.mean()), lengths.std() / lengths.mean(),
            np.log(lengths.max()), len(counts) / n, counts.most_common(1)[0][1] / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, np.log1p(n / len(lines)),
            1 - len(set(lines)) / len(lines), sum(w.isupper() for w in words) / n,
            sum(not w.isalpha() and w.isascii() for w in words) / n]


@dataclass
class QualityModel:
    """Fitted parameters; ``raw`` scores are linear in the Fourier features."""

    mean: np.ndarray
    scale: np.ndarray
    seed: int
    weights: np.ndarray
    raw_points: np.ndarray
    probabilities: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier((stats - self.mean) / self.scale, self.seed) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(stats), self.probabilities[0])
        return np.clip(np.interp(self.raw(stats), self.raw_points, self.probabilities), 0.0, 1.0)


def fourier(x: np.ndarray, seed: int) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(0.0, 1.0 / BANDWIDTH, (x.shape[1], FEATURES))
    phases = rng.uniform(0.0, 2 * np.pi, FEATURES)
    return np.hstack([np.cos(x @ frequencies + phases) * np.sqrt(2.0 / FEATURES), np.ones((len(x), 1))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", seed: int = 0) -> QualityModel:
    """Fit on all documents that ``labels`` marks 0 or 1.

    Null labels are ignored and the lowest of several labels of a document
    counts.  Without labelled documents every score is 1; with one kind of
    label every score is that label.
    """
    known = (labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_id"))
             .agg(F.min(label_col).cast("double").alias("label")))
    stats = with_text_columns(docs, lambda texts: {"stats": [statistics(t) for t in texts]},
                              "stats array<double>", (id_col,), text_col)
    rows = cut_lineage(stats.join(known, F.col(id_col) == F.col("_id")).select("stats", "label"))

    width = len(statistics(""))
    moments = rows.select("label", *[F.col("stats")[i].alias(f"s{i}") for i in range(width)]).agg(
        F.count(F.lit(1)), F.sum("label"), *[f(f"s{i}") for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    n, ones = moments[0], moments[1] or 0.0
    none = np.zeros(0)
    if n == 0 or ones in (0.0, n):
        return QualityModel(none, none, seed, none, none, np.array([ones / n if n else 1.0]))
    mean, scale = np.array(moments[2:2 + width], float), np.array(moments[2 + width:], float)
    scale[scale < 1e-9] = 1.0

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = fourier((_matrix(batch.column(0), width) - mean) / scale, seed)
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int32()), pa.array(list(total))],
                                         names=["row", "sums"])

    def add(group: pa.Table) -> pa.Table:
        sums = np.sum(np.stack(group.column("sums").to_numpy()), axis=0)
        return pa.table({"row": group.column("row").slice(0, 1), "sums": pa.array([sums])})

    schema = "row int, sums array<double>"
    summed = rows.select("stats", "label").mapInArrow(equations, schema).groupBy("row").applyInArrow(add, schema)
    system = np.array([r["sums"] for r in sorted(summed.collect())])
    weights = np.linalg.solve(system[:, :-1] + RIDGE * np.eye(FEATURES + 1), system[:, -1])
    model = QualityModel(mean, scale, seed, weights, none, none)

    low, high = SCORE_RANGE

    @F.arrow_udf("int")
    def score_bin(stats: pa.Array) -> pa.Array:
        raw = model.raw(_matrix(stats, width))
        return pa.array(np.clip((raw - low) / (high - low) * SCORE_BINS, 0, SCORE_BINS - 1).astype(np.int32))

    bins = sorted(tuple(r) for r in rows.groupBy(score_bin("stats").alias("bin")).agg(
        F.avg("label"), F.count(F.lit(1))).collect())
    at, share, count = (np.array(x, float) for x in zip(*bins))
    model.raw_points = low + (at + 0.5) * (high - low) / SCORE_BINS
    model.probabilities = isotonic(share, count)
    return model


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def score(docs: DataFrame, model: QualityModel, carry=("doc_id",), text_col: str = "text") -> DataFrame:
    """``carry`` columns and ``score``, the probability of label 1 (0 to 1).

    Null and empty texts are scored like any other text.
    """
    def compute(texts: list[str]) -> dict[str, object]:
        return {"score": model.score(np.array([statistics(t) for t in texts], float).reshape(len(texts), -1))}

    return with_text_columns(docs, compute, "score double", carry, text_col)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    rows = docs.select(F.struct("*").alias("__doc"), F.col(text_col).alias("__text"))
    return score(rows, model, ("__doc",), "__text").filter(F.col("score") >= threshold).select("__doc.*")
