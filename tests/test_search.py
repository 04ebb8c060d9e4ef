"""The five-fold parameter search against a brute-force version of its definition."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from segmentary.operators import reports, silhouette
from segmentary.operators.features import FeatureTable
from segmentary.operators.silhouette import shared_silhouettes
from segmentary.plans import segmentation as seg
from test_density import brute_dbscan


def brute_fit(x, k=3):
    mu, sd = x.mean(0), x.std(0)
    z = (x - mu) / np.where(sd == 0, 1.0, sd)
    w, v = np.linalg.eigh(np.cov(z, rowvar=False))
    v = v[:, np.argsort(w)[::-1]][:, :k]
    for j in range(k):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] *= -1
    return z, z @ v


def brute_silhouette(y, lab):
    d = np.sqrt(((y[:, None] - y[None]) ** 2).sum(-1))
    groups = np.unique(lab)
    s = []
    for i in range(len(y)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == g].mean() for g in groups if g != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def brute_search(x, space, eps_grid=seg.EPS_GRID, ms_grid=seg.MIN_SAMPLES_GRID, k_grid=(3,)):
    n = len(x)
    q, r = divmod(n, 5)
    bounds = np.cumsum([0] + [q + 1 if f < r else q for f in range(5)])
    out = {}
    for f in range(5):
        keep = np.ones(n, bool)
        keep[bounds[f]:bounds[f + 1]] = False
        for c, (eps, ms, k) in enumerate(product(eps_grid, ms_grid, k_grid)):
            z, p = brute_fit(x[keep], k)
            lab, _ = brute_dbscan(p, eps, ms)
            nc = len(set(lab.tolist()) - {-1})
            score = 0.0
            if 4 <= nc <= 7:
                y = np.hstack([z, p, lab[:, None]]) if space == "augmented" else p
                score = brute_silhouette(y, lab)
            out[(f, c)] = (nc, int((lab == -1).sum()), score)
    return out


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(21)
    centres = rng.normal(0, 4, (6, 4))
    x = np.vstack([c + rng.normal(0, 0.35, (28, 4)) for c in centres] + [rng.normal(0, 6, (8, 4))])
    x = x[rng.permutation(len(x))]
    names = ["a", "b", "c", "d"]
    rows = [(f"u_{i + 1}", i + 1, *map(float, v)) for i, v in enumerate(x)]
    wide = spark.createDataFrame(rows, "psid string, position long, " + ", ".join(f"{c} double" for c in names))
    return FeatureTable(wide, names[:2], names), x


@pytest.mark.parametrize("space", ["augmented", "components"])
def test_search_matches_brute_force(spark, blobs, space):
    table, x = blobs
    res = seg.grid_search(spark, table, space)
    want = brute_search(x, space)
    got = res.fold_scores.collect()
    assert len(got) == 250
    passed = 0
    for r in got:
        nc, nn, score = want[(r["fold"], r["candidate_id"])]
        assert (r["n_clusters"], r["n_noise"]) == (nc, nn)
        assert r["score"] == pytest.approx(score, abs=1e-9)
        passed += score != 0
    assert passed > 0
    best = res.best().collect()[0]
    means = {c: np.mean([want[(f, c)][2] for f in range(5)]) for c in range(50)}
    top = max(means.values())
    assert best["candidate_id"] == min(c for c, m in means.items() if abs(m - top) < 1e-12)


def test_search_over_the_number_of_components(spark, blobs):
    table, x = blobs
    grid = {"eps_grid": (0.3, 0.5), "ms_grid": (6, 9), "k_grid": (3, 1, 2)}
    want = brute_search(x, "augmented", **grid)
    got = {(r.fold, r.candidate_id): (r.n_clusters, r.n_noise, r.score)
           for r in seg.grid_search(spark, table, **grid).fold_scores.collect()}
    assert set(got) == set(want) and any(score for _, _, score in want.values())
    for key, (clusters, noise, score) in want.items():
        assert got[key] == (clusters, noise, pytest.approx(score, abs=1e-9)), key
    with pytest.raises(ValueError):
        seg.grid_search(spark, table, k_grid=(4,))


def test_sampled_silhouettes_are_near_the_exact_ones(spark):
    rng = np.random.default_rng(3)
    v = np.vstack([rng.normal(c, 1.0, (1000, 3)) for c in (0, 4, 9)])
    labels = np.repeat([0, 1, -1], 1000)
    points = spark.createDataFrame([(0, i, x.tolist()) for i, x in enumerate(v)], "g int, id long, v array<double>")
    runs = spark.createDataFrame([(0, r, i, int(x)) for i, x in enumerate(labels) for r in (1, 2)],
                                 "g int, run int, id long, label int")
    exact = {r.run: r.score for r in shared_silhouettes(points, runs, 2, block_size=700).collect()}
    near = {r.run: r.score for r in shared_silhouettes(points, runs, 2, sample=800, block_size=700).collect()}
    want = brute_silhouette(v, labels)
    assert exact == {1: pytest.approx(want, abs=1e-9), 2: pytest.approx(want, abs=1e-9)}
    assert near[1] != exact[1] and near[1] == pytest.approx(want, abs=0.03)


def test_two_components(spark, blobs):
    table, x = blobs
    model = seg.fit_segments(spark, table, 0.5, 6, k=2)
    _, flat = brute_fit(x, 2)
    want, _ = brute_dbscan(flat, 0.5, 6)
    rows = model.assignments.orderBy("position").collect()
    assert [r.label for r in rows] == want.tolist()
    assert {r.kind for r in reports.scatter_points(model.assignments).collect()} == {"point", "centroid"}
    with pytest.raises(ValueError):
        seg.fit_segments(spark, table, k=4)


def test_noise_customers_know_their_nearest_centroid(spark):
    rows = [("a", 0.0, 0.0, 0), ("b", 2.0, 0.0, 0), ("c", 9.0, 0.0, 1), ("d", 1.0, 3.0, -1)]
    frame = spark.createDataFrame(rows, "psid string, PC1 double, PC2 double, label int")
    assert [tuple(r) for r in reports.noise_customers(frame).collect()] == [("d", 1.0, 3.0, 3.0)]
    alone = reports.noise_customers(frame.filter("label = -1")).first()
    assert alone.nearest_centroid_distance is None


def test_clusterings_with_equal_labels_share_their_distances(monkeypatch):
    rng = np.random.default_rng(9)
    v, labels = rng.normal(0, 1, (60, 5)), np.repeat([0, 1, -1], 20)
    points = pd.DataFrame({"g": 0, "id": range(60), "v": list(v), "runs": [list(range(12))] * 60,
                           "labels": [np.full(12, k) for k in labels]})
    roots, sqrt = [], np.sqrt
    monkeypatch.setattr(np, "sqrt", lambda x, *args, **kwargs: roots.append(np.size(x)) or sqrt(x, *args, **kwargs))
    found = silhouette._shared_block_sums(3, True)(points, points.add_prefix("r_"))
    monkeypatch.undo()
    assert sum(roots) == 60 * 60
    full = np.column_stack([v, labels])
    distances = np.sqrt(((full[:, None] - full[None]) ** 2).sum(-1))
    for run in range(12):
        sums = found[found.run == run].sort_values("id")
        for k in range(3):
            assert np.allclose(sums[f"d{k}"], distances[:, labels == k - 1].sum(1), atol=1e-9)
