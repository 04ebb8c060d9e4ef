"""Bounded silhouettes against all pairwise distances."""

import numpy as np
import pytest
from segmentary.plans import model_jobs


def exact_silhouettes(x, labels):
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    out = []
    for i, own in enumerate(labels):
        n = (labels == own).sum()
        a = distance[i, labels == own].sum() / max(n - 1, 1)
        b = min(distance[i, labels == k].mean() for k in set(labels) - {own})
        out.append(0.0 if n == 1 or max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_customers_keep_within_the_error(spark, small_dir):
    want = {r.psid: r.s for r in model_jobs.silhouette_per_point(spark, small_dir).collect()}
    got = {r.psid: r.s for r in model_jobs.silhouette_within_bounds(spark, small_dir).collect()}
    assert got == pytest.approx(want, abs=0.02)
