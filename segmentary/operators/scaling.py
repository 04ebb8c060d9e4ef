"""Standardization and principal components, fitted per group of rows.

Points are rows ``(g, psid, position, x)`` where ``x`` is the feature array
and ``g`` names a fit group: one group for a plain fit, one per fold for the
parameter search. Statistics are one aggregation per group; the covariance
matrix (d x d, d = number of features) is the only thing that reaches the
driver, where it is decomposed. The fitted basis goes back to the executors
in a broadcast join whose size is groups x components x d.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scaling_stats(points: DataFrame) -> DataFrame:
    """Per group: mean, std_pop and scale arrays (scale = std_pop, 0 -> 1).

    Two passes, as the definition reads: the means first, then the mean
    squared deviation from them; this avoids the rounding drift of one-pass
    variance updates. The means joined back are one row per group and feature.
    """
    def listed(name: str) -> F.Column:
        # One entry per feature: an array as long as ``x``.
        return F.transform(F.array_sort(F.collect_list(F.struct("i", name))), lambda e: e[name]).alias(name)

    values = points.select("g", F.posexplode("x").alias("i", "v"))
    means = values.groupBy("g", "i").agg(F.avg("v").alias("mean"))
    deviation = F.col("v") - F.col("mean")
    spread = values.join(F.broadcast(means), ["g", "i"]).groupBy("g", "i").agg(
        F.first("mean").alias("mean"), F.sqrt(F.avg(deviation * deviation)).alias("std_pop"))
    return spread.groupBy("g").agg(listed("mean"), listed("std_pop")).withColumn(
        "scale", F.transform("std_pop", lambda s: F.when(s == 0, F.lit(1.0)).otherwise(s)))


def standardize(points: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``z`` = (x - mean) / scale, using the stats of the row's group."""
    joined = points.join(F.broadcast(stats.select("g", "mean", "scale")), "g")
    z = F.zip_with(F.zip_with("x", "mean", lambda a, b: a - b), "scale", lambda a, b: a / b)
    return joined.withColumn("z", z).drop("mean", "scale")


def restore(scores: DataFrame, stats: DataFrame) -> DataFrame:
    """Undo the scaling: (psid, feature, value) from (psid, feature, z) and (feature, mean, scale).

    Values are rounded to 6 decimals, which takes the rounding error of the way
    there and back out of zeros.
    """
    value = F.round(F.col("z") * F.col("scale") + F.col("mean"), 6) + F.lit(0.0)
    return scores.join(F.broadcast(stats.select("feature", "mean", "scale")), "feature").select(
        "psid", "feature", value.alias("value"))


def covariance_entries(scaled: DataFrame, d: int) -> dict:
    """Sample covariance (divisor n - 1) of ``z`` per group, as d x d arrays.

    Every task sums the products of its own rows as one matrix per group; rows
    of these matrices are then added up, so the cost per feature pair is one
    multiplication, also for a thousand features.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            groups = batch.column("g").to_numpy(zero_copy_only=False)
            z = batch.column("z").flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            # The added column of ones sums the values themselves and counts the rows.
            z = np.column_stack([z, np.ones(len(z))])
            for g in np.unique(groups):
                own = z[groups == g]
                sums[int(g)] = sums.get(int(g), 0.0) + own.T @ own
        for g, matrix in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([g] * (d + 1), pa.int32()), pa.array(range(d + 1), pa.int32()),
                 pa.array(list(matrix), pa.list_(pa.float64()))], ["g", "i", "products"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(d + 1)
        for batch in batches:
            key = batch.slice(0, 1)
            total += batch.column("products").flatten().to_numpy(zero_copy_only=False).reshape(-1, d + 1).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [key.column("g"), key.column("i"), pa.array([total], pa.list_(pa.float64()))], ["g", "i", "products"])

    schema = "g int, i int, products array<double>"
    partial = scaled.select(F.col("g").cast("int").alias("g"), "z").mapInArrow(products, schema)
    matrices: dict[int, np.ndarray] = {}
    for row in partial.groupBy("g", "i").applyInArrow(added, schema).collect():
        matrices.setdefault(row["g"], np.zeros((d + 1, d + 1)))[row["i"]] = row["products"]
    out = {}
    for g, m in matrices.items():
        n, total = m[d, d], m[d, :d]
        out[g] = ((m[:d, :d] - np.outer(total, total) / n) / (n - 1) if n > 1 else np.zeros((d, d)), int(n))
    return out


def principal_directions(cov: np.ndarray, k: int):
    """Top ``k`` eigenpairs, each vector signed so its largest |loading| is positive."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    total = float(values.sum())
    basis = []
    for j in range(min(k, len(values))):
        v = vectors[:, j].copy()
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        basis.append((v, float(values[j]), float(values[j]) / total if total > 0 else None))
    return basis


@dataclass
class Projection:
    """Fitted scaling statistics and component basis for every group."""

    stats: DataFrame
    basis: DataFrame  # g, component, loadings, eigenvalue, explained_ratio
    k: int

    def project(self, scaled: DataFrame) -> DataFrame:
        """Add PC1..PCk to rows that already carry ``z``."""
        wide = self.basis.groupBy("g").agg(
            *[F.max(F.when(F.col("component") == j + 1, F.col("loadings"))).alias(f"_v{j}")
              for j in range(self.k)]
        )
        joined = scaled.join(F.broadcast(wide), "g")
        for j in range(self.k):
            dot = F.aggregate(F.zip_with("z", f"_v{j}", lambda a, b: a * b), F.lit(0.0),
                              lambda acc, v: acc + v)
            joined = joined.withColumn(f"PC{j + 1}", dot)
        return joined.drop(*[f"_v{j}" for j in range(self.k)])


def fit_projection(spark: SparkSession, points: DataFrame, d: int, k: int = 3):
    """Fit scaling and PCA per group; return (projection, scaled points).

    The scaled points are not cached here; callers persist what they reuse.
    """
    stats = scaling_stats(points)
    stats = spark.createDataFrame(stats.collect(), stats.schema)
    scaled = standardize(points, stats)
    rows = []
    for g, (cov, _n) in covariance_entries(scaled, d).items():
        for j, (v, value, ratio) in enumerate(principal_directions(cov, k)):
            rows.append((g, j + 1, [float(a) for a in v], value, ratio))
    basis = spark.createDataFrame(
        rows, "g int, component int, loadings array<double>, eigenvalue double, explained_ratio double"
    )
    return Projection(stats, basis, k), scaled
