"""Whitening of embeddings: principal components from contour integrals (FEAST), with spectrum counts as proof that none is missing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import load

COMPONENTS = 32
#: Grid on which embeddings are whole numbers, so that their sums are exact in any order.
STEPS, ORIGIN, FARTHEST = 64, 1_000_000, 1 << 40

#: Eigenvalues in one interval, at most, unless they lie too close together to part them.
IN_INTERVAL = 12
#: Points of the quadrature on the upper half of the circle around an interval.
POINTS = 8
#: Error of an eigenvector that is still rounding, in parts of the norm of the matrix.
ROUNDING = 2e-15


def on_grid(vector: Column) -> Column:
    """Entries as whole 1/64 steps from an origin; null for a vector that is null or has null or non-finite entries."""
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))) + ORIGIN
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, step))


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``a`` (Householder reflections)."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        size = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= size
        square = v @ v
        if square:
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v * (2 / square)
            w = p - v * (v @ p / square)
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1, k] = size
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots of the shifted matrix, by Sylvester's law of inertia."""
    tiny = np.finfo(float).tiny ** 0.5
    positive, pivot = 0, 1.0
    for d, b in zip((diagonal - shift).tolist(), [0.0, *beside.tolist()], strict=True):
        pivot = d - b * b / pivot or -tiny
        positive += pivot > 0
    return positive


def intervals(above: Callable[[float], int], low: float, high: float, wanted: int) -> Iterator[tuple[float, float, int]]:
    """Intervals ``(low, high]`` that hold at least the ``wanted`` greatest eigenvalues, from the top down, each with its number of them."""
    todo, width = [(low, high)], high - low
    while wanted > 0:
        a, b = todo.pop()
        inside = above(a) - above(b)
        if inside > IN_INTERVAL and b - a > 1e-9 * width:
            todo += [(a, (a + b) / 2), ((a + b) / 2, b)]
        elif inside:
            yield a, b, inside
            wanted -= inside


def filtered(a: np.ndarray, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """``block`` projected onto the eigenvectors of ``a`` in an interval: the resolvent, integrated along a circle around it."""
    middle, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(block)
    for place, weight in zip(*np.polynomial.legendre.leggauss(POINTS), strict=True):
        step = radius * np.exp(0.5j * np.pi * (1 + place))
        out += weight / 2 * np.real(step * np.linalg.solve((middle + step) * np.eye(len(a)) - a, block))
    return out


def rayleigh_ritz(a: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of ``a`` within the span of ``block``."""
    basis = np.linalg.qr(block)[0]
    inner = basis.T @ a @ basis
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    return values, basis @ turn


def in_interval(a: np.ndarray, low: float, high: float, inside: int, scale: float) -> np.ndarray:
    """The ``inside`` eigenvectors of ``a`` in an interval.  The subspace grows until as many have converged as the count demands."""
    size = min(len(a), 2 * inside + 4)
    while True:
        block = np.random.default_rng(size).normal(size=(len(a), size))
        for _ in range(8):
            values, block = rayleigh_ritz(a, filtered(a, block, low, high) if size < len(a) else block)
            error = np.linalg.norm(a @ block - block * values, axis=0)
            found = (values > low) & (values <= high) & (error <= ROUNDING * scale)
            if found.sum() == inside:
                return block[:, found]
        if size == len(a):  # the whole space: only rounding can part count and values at the edge of an interval
            return block[:, np.argsort(np.abs(values - (low + high) / 2))[:inside]]
        size = min(len(a), 2 * size)


def greatest_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns; fewer where the variance ends."""
    total = float(np.trace(a))
    low = total * len(a) * np.finfo(float).eps
    if total <= 0:
        return np.zeros(0), np.zeros((len(a), 0))
    shape = tridiagonal(a)
    above = lambda shift: count_above(*shape, shift)
    wanted = min(wanted, above(low))
    parts = [in_interval(a, *part, float(np.linalg.norm(a))) for part in intervals(above, low, total * 1.001, wanted)]
    values, vectors = rayleigh_ritz(a, np.concatenate(parts, axis=1))
    return values[::-1][:wanted], vectors[:, ::-1][:, :wanted]


@dataclass
class Whitening:
    """What a set of vectors has in common: their number and sums, and its principal components."""

    count: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    vectors: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Vectors, one a row, centred and projected on each component in units of its deviation."""
        return (self.count * x - self.sums) / self.count @ (self.vectors / np.sqrt(self.values))


def matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that have rows, each with its vectors ``x`` as one matrix."""
    for batch in batches:
        if len(batch):
            yield batch, batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def sum_of_products(vectors: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all vectors with themselves, after ``centred``.

    Every task adds up its own rows; the lines of these matrices are then
    added in tasks dealt by line, so that only one matrix reaches the driver.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in matrices(batches):
            z = centred(x)
            total += z.T @ z
        yield pa.RecordBatch.from_pydict({"line": np.arange(size, dtype=np.int32), "v": list(total)})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, v in zip(batch.column("line").to_pylist(), batch.column("v"), strict=True):
                total[line] = total.get(line, 0) + v.values.to_numpy()
        if total:
            yield pa.RecordBatch.from_pydict({"line": pa.array(total, pa.int32()), "v": list(total.values())})

    kind = "line int, v array<double>"
    lines = vectors.select("x").mapInArrow(own, kind).repartition("line").mapInArrow(together, kind).collect()
    return np.array([r["v"] for r in sorted(lines)], float).reshape(size, size)


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all ``vectors``, whose column ``x`` has whole numbers and one length; None without rows or entries."""
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("s")).orderBy("pos").collect()
    if not sums:
        return None
    n, s = sums[0]["n"], np.array([r["s"] for r in sums], np.int64)
    middle = np.rint(s / n).astype(np.int64)
    products = sum_of_products(vectors, len(s), lambda x: (x - middle).astype(float))
    off = (s - n * middle) / n  # at most half a step
    covariance = products / n - np.outer(off, off)
    return Whitening(n, s, float(np.trace(covariance)), *greatest_components(covariance, components))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Decorrelate vectors: coordinates on the principal components, each with variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Left out are rows whose vector is null or empty, has a null or non-finite
    entry, or another length than most (of equally common lengths the greatest
    counts).  The fit covers all other rows, repeats included.  Returns for
    each of them, repeats and null ids too: ``vec_id``, ``deviation`` (exact
    sum of squares of ``n * x - sum``, null beyond 64 bits), ``whitened``
    (array by component), and the same in every row: ``n``, ``explained``
    (each component's share of the variance) and ``identity_error`` (greatest
    difference between the covariance of ``whitened``, measured over all rows,
    and the identity).  Components without variance are left out, so vectors
    that are all equal have none.
    """
    kept = vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")).where("size(x) > 0")
    kind = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation bigint, whitened array<double>"
    usual = kept.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kept = kept.where(F.size("x") == (usual["size"] if usual else 0))
    model = learn_whitening(kept, components)
    if model is None:
        empty = vectors.sparkSession.createDataFrame([], kind)
        return empty.select("*", F.lit(0).cast("bigint").alias("n"), F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error"))
    spread = sum_of_products(kept, len(model.values), model.apply) / model.count
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches):
            far = model.count * x - model.sums
            fits = (far.astype(float) ** 2).sum(1) < 2.0**62
            deviation = pa.array((far * far).sum(1), pa.int64(), mask=~fits)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, pa.array(list(model.apply(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    explained = F.lit((model.values / model.variance).tolist() if len(model.values) else []).cast("array<double>")
    return kept.mapInArrow(transform, kind).select("*", F.lit(model.count).cast("bigint").alias("n"), explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on each of the 32 greatest components, one row for each pair."""
    rows = whiten(load(spark, folder, "embeddings"))
    each = rows.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"), "identity_error")
