"""Whitening of embeddings: uncorrelated coordinates of variance 1 along the leading components.

The covariance matrix is never built. Its leading eigenvectors come from a
Chebyshev-filtered subspace iteration: each step applies a polynomial of the
covariance to a block of vectors, which damps all directions whose variance is
below the block's smallest. Every application is one pass over the centred
vectors X that sums XᵀXQ over the partitions. QR and a Rayleigh-Ritz step follow,
until the residuals certify the wanted eigenpairs.

Entries are read as whole numbers (see ``quantised``), so that counts, sums and means
are exact. The components are fitted on distinct vectors; repeated ones don't add weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.runtime import cut_lineage, keep

STEPS_PER_UNIT = 64
ORIGIN = 1_000_000
COMPONENTS = 16
DEGREE = 8
# Largest accepted residual of an eigenpair, relative to the largest eigenvalue.
RESIDUAL = 1e-14
MAX_ITERATIONS = 200
# Directions with less variance than this share of the largest count as constant.
CONSTANT = 1e-12
BLOCK_BYTES = 1 << 22
TASK_BYTES = 1 << 23


@dataclass
class Whitening:
    """A fitted whitening; ``weights`` has a column for each component with variance."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    weights: np.ndarray
    total_variance: float
    identity_error: float


def quantised(vectors: DataFrame, vector: str) -> DataFrame:
    """Add ``x``, the entries as whole steps, to the rows that have a usable vector.

    A vector is usable if it has no NULL, NaN or infinite entry and as many entries
    as most vectors have; among equally frequent lengths, the longest counts.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(math.inf), F.lit(False)) & ~F.isnan(c))
    good = vectors.filter(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
    lengths = good.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    steps = F.transform(vector, lambda c: (F.floor(c.cast("double") * STEPS_PER_UNIT) + ORIGIN).cast("bigint"))
    return good.filter(F.size(vector) == (lengths["d"] if lengths else 0)).withColumn("x", steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, partial, shape: tuple[int, ...], dtype=np.float64) -> np.ndarray:
    """Sum of ``partial`` over the Arrow columns of a one-column frame, added up in a tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if len(batch):
                total += partial(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = rows.mapInArrow(run, "total binary").rdd.map(lambda r: np.frombuffer(r[0], dtype))
    return parts.treeReduce(np.add).reshape(shape)


def _centred_blocks(distinct: DataFrame, base: np.ndarray, rest: np.ndarray, n: int) -> DataFrame:
    """The vectors minus ``base`` and ``rest`` in blocks of doubles, so that each pass reads few, large rows.

    Small tables take few tasks; large ones keep their partitions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, BLOCK_BYTES // (8 * len(base)))
            for start in range(0, len(batch), step):
                centred = (_matrix(batch.column(0).slice(start, step)) - base) - rest
                yield pa.RecordBatch.from_arrays([pa.array([centred.tobytes()])], ["block"])

    tasks = -(-n * len(base) * 8 // TASK_BYTES)
    return keep(distinct.coalesce(tasks).mapInArrow(run, "block binary"))


def _filtered(apply, q: np.ndarray, low: float, ritz_top: float) -> np.ndarray:
    """Chebyshev polynomial of the covariance times ``q``: small on [0, low], growing fast above."""
    half = low / 2
    sigma = first = half / (ritz_top - half)
    before, now = q, (apply(q) - half * q) * (sigma / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, (apply(now) - half * now) * (2 * following / half) - sigma * following * before
        sigma = following
    return now


def leading_eigenpairs(apply, d: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their vectors of a covariance that ``apply`` multiplies by a block."""
    width = min(d, 2 * k)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((d, width)))[0]
    best = math.inf
    for _ in range(MAX_ITERATIONS):
        image = apply(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * values, axis=0)[:k].max()
        # Rounding sets a floor that depends on the data: below 10^-11, stop when nothing is gained.
        if residual <= RESIDUAL * values[0] or width == d or (residual > best / 2 and residual <= 1e-11 * values[0]):
            return values[:k], q[:, :k]
        best = min(best, residual)
        if values[-1] <= CONSTANT * values[0]:
            # The block holds all variance there is; one more product cleans it.
            q = np.linalg.qr(image + CONSTANT * values[0] * q)[0]
            continue
        q = np.linalg.qr(_filtered(apply, q, values[-1], values[0]))[0]
    raise RuntimeError("the components did not converge")


def fit(rows: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct vectors ``x`` of ``rows``; None if there is no row."""
    distinct = cut_lineage(rows.select("x").distinct())
    one = distinct.first()
    if one is None:
        return None
    d = len(one["x"])
    # Sums of what exceeds one vector stay small, whatever the origin is.
    base = np.array(one["x"])
    sums = _total(distinct, lambda c: np.append((_matrix(c) - base).sum(axis=0), len(c)), (d + 1,), np.int64)
    n, sums = int(sums[-1]), sums[:-1]
    data = _centred_blocks(distinct, base, sums / n, n)

    def summed(partial, shape: tuple[int, ...]) -> np.ndarray:
        return _total(data, lambda c: sum(partial(np.frombuffer(b.as_buffer()).reshape(-1, d)) for b in c), shape)

    def apply(q: np.ndarray) -> np.ndarray:
        return summed(lambda x: x.T @ (x @ q), q.shape) / n

    variance = float(summed(lambda x: (x ** 2).sum(axis=0), (d,)).sum()) / n
    if variance == 0:
        values, vectors = np.zeros(0), np.zeros((d, 0))
    else:
        values, vectors = leading_eigenpairs(apply, d, min(k, d))
        varied = values > CONSTANT * values[0]
        values, vectors = values[varied], vectors[:, varied]
    weights = vectors / np.sqrt(values)
    error = np.abs(weights.T @ apply(weights) - np.eye(len(values))).max() if len(values) else 0.0
    data.unpersist()
    return Whitening(n, [int(s) + n * int(b) for s, b in zip(sums, base)], values, weights, variance, float(error))


def whiten(vectors: DataFrame, k: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> tuple[Whitening | None, DataFrame]:
    """Fit on all usable vectors and return the model with (key, x, whitened) for every one of them.

    ``whitened`` has an entry for each of the first ``k`` components that has variance.
    Repeated rows each get their own result; an empty table gives no model and no row.
    """
    rows = cut_lineage(quantised(vectors.select(key, vector), vector).select(key, "x"))
    model = fit(rows, k)

    def project(x: Column) -> Column:
        if model is None or not len(model.eigenvalues):
            return F.array().cast("array<double>")
        whole = [s // model.n for s in model.sums]
        part = [(s - w * model.n) / model.n for s, w in zip(model.sums, whole)]
        centre = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(p).alias("p")) for w, p in zip(whole, part)])
        centred = F.zip_with(x, centre, lambda a, c: (a - c["w"]).cast("double") - c["p"])
        dot = [F.aggregate(F.zip_with(centred, F.lit(list(map(float, w))), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
               for w in model.weights.T]
        return F.array(*dot)

    return model, rows.withColumn("whitened", project(F.col("x")))


def component_table(vectors: DataFrame) -> DataFrame:
    """A row for every usable vector and component, with the quality of the fit.

    ``deviation`` is the vector's exact squared distance from the mean times n²; it is
    NULL where that doesn't fit a bigint.
    """
    model, rows = whiten(vectors)
    if model is None:
        model = Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    sums = F.lit(model.sums) if model.sums else F.array().cast("array<bigint>")
    apart = F.zip_with("x", sums.cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("bigint")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    shares = [float(v / model.total_variance) for v in model.eigenvalues]
    explained = F.get(F.lit(shares), F.col("place")) if shares else F.lit(None).cast("double")
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
