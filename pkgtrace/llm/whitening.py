"""Whiten embeddings: centre them, turn them to their main directions and scale each to variance one.

The covariance is gathered by Spark; only its ``dimensions x dimensions``
numbers reach the driver.  Its largest eigenvalues are enclosed in intervals
by counting: the signs of the pivots of a shifted covariance tell how many
eigenvalues lie above the shift.  For each interval, a contour integral around
it (a weighted sum of solves with complex shifts) filters a random basis down
to the eigenvectors inside, which a small Rayleigh-Ritz problem separates.  An
interval is done when it gave as many components as were counted in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgtrace.llm.shared_files import store

CONTOUR_POINTS = 12
COMPONENTS_PER_INTERVAL = 8
MAX_ROUNDS = 60
# Eigenvalues below this share of the largest are rounding errors of zero.
ZERO_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned.

    ``n`` distinct vectors with the sums ``totals``; ``centre + shift`` is
    their mean; column ``i`` of ``directions`` belongs to ``eigenvalues[i]``,
    which falls with ``i``; ``variance`` is the sum over all dimensions.
    """
    n: int
    totals: list
    centre: np.ndarray
    shift: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre) - self.shift) @ (self.directions / np.sqrt(self.eigenvalues))


def usable(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``rows`` without those whose vector is null, empty or holds null or non-finite entries."""
    odd = F.exists(vector_col, lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf")))
    return rows.filter((F.size(vector_col) > 0) & ~odd)


def distinct_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Every usable vector once, as ``vector``, stored."""
    return store(usable(rows, vector_col).select(F.col(vector_col).alias("vector")).distinct(), "whitening")


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of ``distinct_vectors``, or None without any.

    All must have one length.  There are fewer components than asked for if
    the vectors span fewer dimensions.
    """
    lengths = distinct.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] is None:
        return None
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have between {lengths[0]} and {lengths[1]} dimensions")
    n, *totals = distinct.agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(lengths[0])]).first()
    centre = np.array([total / n for total in totals])
    shift, covariance = centred_covariance(distinct, n, lambda vectors: vectors - centre, len(centre))
    eigenvalues, directions = largest_components(covariance, components)
    return Whitening(n, totals, centre, shift, directions, eigenvalues, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``distinct_vectors`` and the identity."""
    size = len(model.eigenvalues)
    _, covariance = centred_covariance(distinct, model.n, model.apply, size)
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "embedding", carry=("vec_id",)) -> DataFrame:
    """``carry`` columns and ``whitened`` of every usable row, repeated ones included."""
    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        values = model.apply(_matrix(vectors))
        return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64())) \
            if values.size else pa.array([[]] * len(vectors), pa.list_(pa.float64()))

    kept = [F.col(f"`{c}`") for c in carry if c != "whitened"]
    return usable(rows, vector_col).select(*kept, whitened(F.col(vector_col)).alias("whitened"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def centred_covariance(distinct: DataFrame, n: int, centred, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of what ``centred`` makes of the vectors, and their covariance.

    ``centred`` returns ``size`` numbers a vector, with a mean near zero.  Each
    task adds up its own products and sends one triangle of them.
    """
    above, right = np.triu_indices(size + 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                values = np.pad(centred(_matrix(batch.column(0))), ((0, 0), (1, 0)), constant_values=1.0)
                total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(above))), pa.array(total[above, right])],
                                         names=["cell", "amount"])

    cells = distinct.select("vector").mapInArrow(products, "cell long, amount double")
    summed = cells.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    moments = np.zeros((size + 1, size + 1))
    cell = summed.column("cell").to_numpy()
    moments[above[cell], right[cell]] = moments[right[cell], above[cell]] = summed.column("amount").to_numpy() / n
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    rest, beside = matrix.copy(), np.zeros(len(matrix))
    for i in range(len(matrix) - 1):
        column = rest[i + 1:, i].copy()
        beside[i + 1] = column @ column
        column[0] += np.copysign(np.sqrt(beside[i + 1]), column[0])
        if length := column @ column:  # mirror the remaining rows and columns so that all but one entry vanish
            below = rest[i + 1:, i + 1:]
            pull = below @ column * (2 / length)
            pull -= column * (pull @ column / length)
            below -= np.outer(pull, column) + np.outer(column, pull)
    return np.diag(rest).copy(), beside


def eigenvalues_above(reduced: tuple[np.ndarray, np.ndarray], bound: float) -> int:
    """How many eigenvalues exceed ``bound``: as many as there are positive pivots after a shift by it."""
    pivot, above = 1.0, 0
    for along, beside in zip(*(part.tolist() for part in reduced)):
        pivot = along - bound - beside / pivot or -1e-300
        above += pivot > 0
    return above


def enclosing_intervals(matrix: np.ndarray, components: int) -> list[tuple[float, float, int]]:
    """Intervals that hold the largest eigenvalues, with the number in each.

    Together they hold ``components`` eigenvalues or all that are not zero;
    more where several are equal.
    """
    reduced = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * 1.01
    floor = top * ZERO_SHARE
    wanted = min(components, eigenvalues_above(reduced, floor)) if top else 0
    if not wanted:
        return []
    low, high = floor, top
    while high - low > floor and eigenvalues_above(reduced, low) > wanted:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(reduced, middle) >= wanted else (low, middle)
    done, open_ones = [], [(low, top, eigenvalues_above(reduced, low))]
    while open_ones:
        low, high, count = open_ones.pop()
        if count <= COMPONENTS_PER_INTERVAL or high - low <= floor:
            done += [(low, high, count)] if count else []
            continue
        middle = (low + high) / 2
        upper = eigenvalues_above(reduced, middle) - eigenvalues_above(reduced, high)
        open_ones += [(low, middle, count - upper), (middle, high, upper)]
    return done


def components_within(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Eigenvectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    radius = (high - low) / 2
    arms = radius * np.exp(0.5j * np.pi * (nodes + 1))  # from the interval's middle to the upper half circle around it
    basis = np.random.default_rng(count).standard_normal((size, min(size, 2 * count + 8)))
    scale, before = np.abs(matrix).max(), np.inf
    for _ in range(MAX_ROUNDS):
        filtered = sum(weight / 2 * (arm * np.linalg.solve((low + radius + arm) * np.eye(size) - matrix, basis)).real
                       for weight, arm in zip(weights, arms))
        frame = np.linalg.qr(filtered)[0]
        values, turn = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ turn
        inside = (values > low) & (values <= high)
        found = basis[:, inside]
        error = np.abs(matrix @ found - found * values[inside]).max(initial=0) / scale
        if inside.sum() == count and error < 1e-10 and error >= before / 2:
            return found
        before = error if inside.sum() == count else np.inf
    raise ArithmeticError(f"{inside.sum()} of {count} components found between {low} and {high}")


def largest_components(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues that are not zero, falling, and their unit eigenvectors as columns."""
    found = [components_within(matrix, *interval) for interval in enclosing_intervals(matrix, components)]
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    frame = np.linalg.qr(np.hstack(found))[0]
    values, turn = np.linalg.eigh(frame.T @ matrix @ frame)
    order = np.argsort(-values)[:components]
    return values[order], (frame @ turn)[:, order]
