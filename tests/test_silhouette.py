"""Exact silhouettes of single clusterings."""

from __future__ import annotations

import numpy as np
import pytest

from segmentary.operators.silhouette import shared_silhouettes, silhouette_sums, silhouette_values


@pytest.mark.parametrize("block_size", [2048, 100])
def test_many_small_labels_share_rows(spark, block_size):
    rng = np.random.default_rng(3)
    n = 900
    v = rng.normal(size=(n, 4))
    label = np.concatenate([np.zeros(400, int), np.ones(300, int), rng.integers(-1, 60, n - 700)])
    v[5], label[0] = v[6], 99
    points = spark.createDataFrame(
        [(0, i, int(label[i]), v[i].tolist()) for i in range(n)], "run long, id long, label int, v array<double>")
    distance = np.sqrt(((v[:, None] - v[None]) ** 2).sum(2))
    sums = silhouette_sums(points, block_size=block_size)
    # For each point and block: one row for each of the two large labels, and one for the other 60.
    assert sums.count() <= 3 * n * -(-n // block_size)
    for r in silhouette_values(sums).collect():
        own = label == label[r.id]
        a = distance[r.id, own].sum() / max(own.sum() - 1, 1)
        b = min(distance[r.id, label == other].mean() for other in set(label) - {label[r.id]})
        assert r.s == pytest.approx((b - a) / max(a, b) if own.sum() > 1 else 0.0, abs=1e-12)


def test_blocks_of_many_clusterings_are_dealt_to_many_tasks(spark):
    """The rows are few, but each pair of blocks is much work."""
    rng = np.random.default_rng(4)
    v, label = rng.normal(size=(5000, 2)), rng.integers(0, 2, 5000)
    v[label == 1] += 3
    points = spark.createDataFrame([(0, i, p.tolist()) for i, p in enumerate(v)], "g int, id long, v array<double>")
    labels = spark.createDataFrame([(0, 7, i, int(k)) for i, k in enumerate(label)], "g int, run int, id long, label int")
    spark.sparkContext.setJobGroup("scores", "scores of one clustering")
    try:
        score = shared_silhouettes(points, labels, 2).first().score
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    distance = np.sqrt(((v[:, None] - v[None]) ** 2).sum(2))
    a, b = (np.where(label == k, distance[:, label == k].sum(1) / ((label == k).sum() - 1), 0) for k in (0, 1))
    other = np.where(label == 0, distance[:, label == 1].mean(1), distance[:, label == 0].mean(1))
    assert score == pytest.approx(((other - a - b) / np.maximum(other, a + b)).mean(), abs=1e-9)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("scores") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) >= 100
