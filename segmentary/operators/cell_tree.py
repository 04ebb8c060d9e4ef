"""Counting the neighbours of every point without comparing every pair.

The points are cut into a few slabs along their first axis, and every two slabs within reach
of each other are one task. A task halves its points along their widest axis, again and again,
until a part holds at most ``SMALL`` of them. Parts out of reach are dropped and parts wholly
within reach count at once, judged by their bounding boxes; only where these leave it open
are points compared one by one. Repeated points have a box without extent, which leaves nothing open.

A point travels once per slab, whatever number of neighbours it has.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentary.functions.columns import euclidean
from segmentary.runtime import cut_lineage

# Points of a slab that one task holds at most, and of a part.
CROWDED, SMALL = 250_000, 32
# Slabs of a point set, and the points from which on there is more than one.
SLABS, FEW = 16, 2048
# Points that a part is compared with at once, so that the distances stay in the processor's cache.
COLUMNS = 2048


def halved(x: np.ndarray, small: int) -> tuple[np.ndarray, np.ndarray]:
    """The points ``x`` in parts of at most ``small`` near ones, filled up with NaN, and their row numbers."""
    depth = max(0, math.ceil(math.log2(len(x) / small)))
    size = math.ceil(len(x) / 2 ** depth) << depth
    parts, rows = np.full((1, size, x.shape[1]), np.nan), np.full((1, size), -1)
    parts[0, :len(x)], rows[0, :len(x)] = x, np.arange(len(x))
    for _ in range(depth):
        extent = np.fmax.reduce(parts, axis=1) - np.fmin.reduce(parts, axis=1)
        axis, half = np.nan_to_num(extent, nan=-1.0).argmax(1), parts.shape[1] // 2
        order = np.argpartition(parts[np.arange(len(parts)), :, axis], half, axis=1)
        parts = np.take_along_axis(parts, order[:, :, None], 1).reshape(-1, half, x.shape[1])
        rows = np.take_along_axis(rows, order, 1).reshape(-1, half)
    return parts, rows


def hits(points: np.ndarray, others: np.ndarray, eps: float, small: int) -> np.ndarray:
    """How many of ``others`` lie within ``eps`` of each of ``points``."""
    (mine, rows), (theirs, _) = halved(points, small), halved(others, small)
    axes = range(points.shape[1])
    low, high = np.fmin.reduce(mine, axis=1), np.fmax.reduce(mine, axis=1)
    lows, highs = np.fmin.reduce(theirs, axis=1).T.copy(), np.fmax.reduce(theirs, axis=1).T.copy()
    size = (~np.isnan(theirs[:, :, 0])).sum(1)
    # The largest number whose root is at most eps.
    limit = eps * eps
    while math.sqrt(limit) > eps:
        limit = math.nextafter(limit, 0.0)
    while math.sqrt(math.nextafter(limit, math.inf)) <= eps:
        limit = math.nextafter(limit, math.inf)
    found = np.zeros(rows.shape, "int64")
    # Reused for all distances: new memory for each would take longer than the distances.
    room = np.empty((2, COLUMNS * mine.shape[1]))
    for part, p in enumerate(mine):
        lo, hi = low[part], high[part]
        gap = sum(np.maximum(np.maximum(lows[i] - hi[i], lo[i] - highs[i]), 0.0) ** 2 for i in axes)
        far = sum(np.maximum(highs[i] - lo[i], hi[i] - lows[i]) ** 2 for i in axes)
        full = far <= limit
        found[part] = size[full].sum()
        border = theirs[(gap <= limit) & ~full].reshape(-1, len(axes)).T.copy()
        for at in range(0, border.shape[1], COLUMNS):
            some = border[:, at:at + COLUMNS]
            square, away = room[:, :len(p) * some.shape[1]].reshape(2, len(p), -1)
            for i in axes:
                to = away if i else square
                np.subtract(p[:, i, None], some[i], out=to)
                np.multiply(to, to, out=to)
                if i:
                    np.add(square, away, out=square)
            found[part] += np.count_nonzero(square <= limit, axis=1)
    out = np.zeros(len(points), "int64")
    out[rows[rows >= 0]] = found[rows >= 0]
    return out


def count_neighbours(points: DataFrame, dims: Sequence[str]) -> DataFrame:
    """(space, id, cnt): points of the same space within its eps of each point, itself included.

    ``points``: (space, id, eps, *dims), where eps is one value per space.
    """
    # One row per space, then one per slab and one per pair of slabs.
    spaces = points.groupBy("space").agg(
        F.least(F.lit(SLABS), F.ceil(F.count(F.lit(1)) / F.lit(FEW))).alias("_slabs"),
        F.percentile_approx(dims[0], [i / SLABS for i in range(1, SLABS)], 1000).alias("_ends"))
    below = F.size(F.filter("_ends", lambda end: end < F.col(dims[0])))
    placed = points.join(F.broadcast(spaces), "space").select(
        "space", "id", "eps", *dims, F.floor(below * F.col("_slabs") / F.lit(SLABS)).cast("int").alias("slab"))
    box = [f(d).alias(f"{name}{i}") for i, d in enumerate(dims) for name, f in (("lo", F.min), ("hi", F.max))]
    slabs = cut_lineage(placed.groupBy("space", "eps", "slab").agg(
        F.count(F.lit(1)).alias("n"), F.ceil(F.count(F.lit(1)) / F.lit(CROWDED)).cast("int").alias("parts"), *box))
    others = slabs.select("space", *[F.col(c).alias(f"n{c}") for c in slabs.columns if c not in ("space", "eps")])
    gaps = [F.greatest(F.col(f"nlo{i}") - F.col(f"hi{i}"), F.col(f"lo{i}") - F.col(f"nhi{i}"), F.lit(0.0)) for i in range(len(dims))]
    near = F.broadcast(slabs.join(F.broadcast(others), "space").filter(
        euclidean(gaps, [F.lit(0.0)] * len(dims)) <= F.col("eps")).select("space", "slab", "parts", "nslab", "nparts"))

    def part(n: str) -> F.Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    key = ["space", "slab", "part", "nslab", "npart"]
    asking = placed.join(near, ["space", "slab"]).select(
        "space", "slab", part("parts").alias("part"), "nslab", every("nparts").alias("npart"), "id", "eps", *dims)
    members = placed.withColumnRenamed("slab", "nslab").join(near, ["space", "nslab"]).select(
        F.col("space").alias("r_space"), F.col("slab").alias("r_slab"), every("parts").alias("r_part"),
        F.col("nslab").alias("r_nslab"), part("nparts").alias("r_npart"), *[F.col(d).alias(f"r_{d}") for d in dims])
    r_key = [f"r_{c}" for c in key]
    tasks = min(SLABS * SLABS, 7 + (slabs.agg(F.sum("n")).first()[0] or 0) // FEW)
    small, axes, r_axes = SMALL, list(dims), [f"r_{d}" for d in dims]

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"space": [], "id": [], "hits": []})
        found = hits(left[axes].to_numpy(), right[r_axes].to_numpy(), float(left["eps"].iloc[0]), small)
        return left[["space", "id"]].assign(hits=found)[found > 0]

    pairs = asking.repartition(tasks, *key).groupBy(*key).cogroup(members.repartition(tasks, *r_key).groupBy(*r_key))
    return pairs.applyInPandas(count, "space int, id long, hits long").groupBy("space", "id").agg(F.sum("hits").alias("cnt"))
