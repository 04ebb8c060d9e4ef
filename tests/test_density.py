"""Density clustering against a brute-force implementation of its definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentary.operators import cell_tree, components, density
from segmentary.operators.components import connected_components
from segmentary.operators.density import dbscan_runs, k_distances, neighbour_counts, radius_pairs


def brute_dbscan(p, eps, ms):
    d = np.sqrt(((p[:, None, :] - p[None, :, :]) ** 2).sum(-1))
    nb = d <= eps
    cnt = nb.sum(1)
    core = cnt >= ms
    lab = -np.ones(len(p), int)
    c = 0
    for i in range(len(p)):
        if core[i] and lab[i] == -1:
            stack, lab[i] = [i], c
            while stack:
                j = stack.pop()
                for q in np.nonzero(nb[j] & core)[0]:
                    if lab[q] == -1:
                        lab[q] = c
                        stack.append(q)
            c += 1
    out = lab.copy()
    for i in range(len(p)):
        if not core[i]:
            ls = lab[nb[i] & core]
            out[i] = ls.min() if len(ls) else -1
    return out, cnt


def run(spark, pts, eps, ms_list):
    rows = [(0, i, i + 1, float(a), float(b), float(c)) for i, (a, b, c) in enumerate(pts)]
    df = spark.createDataFrame(rows, "space int, id long, position long, PC1 double, PC2 double, PC3 double")
    spaces = spark.createDataFrame([(0, float(eps))], "space int, eps double")
    return dbscan_runs(df, spaces, ms_list).toPandas()


def test_one_dimensional_case(spark):
    xs = [2, 2.5, 2.75, 3, 1, 0, -0.5, -0.75, -1, 10]
    res = run(spark, [(x, 0, 0) for x in xs], 1.0, [4]).sort_values("id")
    assert res["label"].tolist() == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_against_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    dense = rng.normal(0, 0.3, (120, 3))
    spread = rng.normal(0, 2.0, (60, 3))
    copies = dense[:10]  # repeated points
    pts = np.vstack([dense, spread, copies, [[40.0, -40.0, 3.0]]])
    for eps in (0.3, 0.7):
        res = run(spark, pts, eps, [4, 8])
        for ms in (4, 8):
            got = res[res.min_samples == ms].sort_values("id")
            lab, cnt = brute_dbscan(pts, eps, ms)
            assert got["cnt"].tolist() == cnt.tolist()
            assert got["label"].tolist() == lab.tolist()


@pytest.mark.parametrize("seed", [3, 4])
def test_capped_counts_keep_labels(spark, seed):
    rng = np.random.default_rng(seed)
    dense = rng.normal(0, 0.25, (150, 3))
    ring = rng.normal(0, 1.5, (80, 3))
    copies = dense[:12]  # repeated points
    pts = np.vstack([dense, ring, copies, [[25.0, 0.0, -25.0]]])
    rows = [(0, i, i + 1, *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "space int, id long, position long, PC1 double, PC2 double, PC3 double")
    spaces = spark.createDataFrame([(0, 0.35), (1, 0.8)], "space int, eps double")
    two = df.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("space"), "id", "position",
                    "PC1", "PC2", "PC3")
    res = dbscan_runs(two, spaces, [5, 9], cap_counts=True).toPandas()
    for space, eps in ((0, 0.35), (1, 0.8)):
        for ms in (5, 9):
            got = res[(res.space == space) & (res.min_samples == ms)].sort_values("id")
            lab, cnt = brute_dbscan(pts, eps, ms)
            assert got["cnt"].tolist() == np.minimum(cnt, 9).tolist()
            assert got["is_core"].tolist() == (cnt >= ms).tolist()
            assert got["label"].tolist() == lab.tolist()


@pytest.mark.parametrize("cap", [True, False])
def test_crowded_cells_are_searched_by_parts(spark, monkeypatch, cap):
    monkeypatch.setattr(cell_tree, "CROWDED", 20)
    monkeypatch.setattr(cell_tree, "SMALL", 5)
    rng = np.random.default_rng(6)
    # Half of all points lie in one cell (a third of them in one place), the others around it.
    crowd = rng.uniform(0.02, 0.4, (100, 3))
    around = np.vstack([rng.uniform(-0.5, 1.0, (70, 3)), rng.uniform((0.75, 0, 0), (1.1, 0.5, 0.5), (80, 3))])
    pts = np.vstack([crowd, np.repeat(crowd[:1], 50, axis=0), around])
    pts = pts[rng.permutation(len(pts))]
    rows = [(0, i, i + 1, *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "space int, id long, position long, PC1 double, PC2 double, PC3 double")
    spaces = spark.createDataFrame([(0, 0.8)], "space int, eps double")
    small = spark.createDataFrame([(0, 0.25)], "space int, eps double")
    for frame, eps in ((spaces, 0.8), (small, 0.25)):
        res = dbscan_runs(df, frame, [4, 12], cap_counts=cap).toPandas()
        for ms in (4, 12):
            got = res[res.min_samples == ms].sort_values("id")
            lab, cnt = brute_dbscan(pts, eps, ms)
            assert got["label"].tolist() == lab.tolist()
            assert got["cnt"].tolist() == (np.minimum(cnt, 12) if cap else cnt).tolist()
    counts = {r.id: r.cnt for r in neighbour_counts(df, spaces).collect()}
    assert [counts[i] for i in range(len(pts))] == brute_dbscan(pts, 0.8, 4)[1].tolist()


@pytest.mark.parametrize("dims", [["PC1", "PC2", "PC3"], ["PC1", "PC2"]])
def test_neighbour_counts_hold_no_row_per_point_and_cell(spark, monkeypatch, dims):
    def related(*_):
        raise AssertionError("a point was paired with every cell around it")

    monkeypatch.setattr(density, "neighbour_relation", related)
    monkeypatch.setattr(cell_tree, "FEW", 40, raising=False)
    monkeypatch.setattr(cell_tree, "CROWDED", 30)
    rng = np.random.default_rng(11)
    # Many points with the same first component, repeated points, and one far away.
    clouds = [np.vstack([rng.normal(0, 1, (200, 3)), [[0.5, 0, 0]] * 60, rng.normal(0, 1, (80, 3)) * [0, 1, 1], [[90, 0, 0]]]),
              rng.uniform(0, 2, (35, 3))]
    rows = [(space, i, *map(float, p)) for space, cloud in enumerate(clouds) for i, p in enumerate(cloud)]
    points = spark.createDataFrame(rows, "space int, id long, PC1 double, PC2 double, PC3 double")
    reach = [0.7, 0.4]
    found = neighbour_counts(points, spark.createDataFrame(list(enumerate(reach)), "space int, eps double"), dims).collect()
    assert len(found) == len(rows)
    got = {(r.space, r.id): r.cnt for r in found}
    for space, cloud in enumerate(clouds):
        want = brute_dbscan(cloud[:, :len(dims)], reach[space], 1)[1].tolist()
        assert [got[space, i] for i in range(len(cloud))] == want


def test_only_points_of_thin_cells_are_related_to_cells(spark, monkeypatch):
    """Two dense clouds, a gap of nearly eps between them and a few points around."""
    related = []
    relate = density.neighbour_relation

    def counted(points, *args):
        related.append(points.count())
        return relate(points, *args)

    monkeypatch.setattr(density, "neighbour_relation", counted)
    rng = np.random.default_rng(8)
    for gap, clusters in ((0.49, 1), (0.51, 2)):
        left, right = rng.uniform(0, 1, (900, 3)), rng.uniform(0, 1, (900, 3))
        left[0], right[0] = (1.0, 0.5, 0.5), (0.0, 0.5, 0.5)
        pts = np.vstack([left, right + [1.0 + gap, 0, 0], rng.normal(0, 4, (40, 3))])
        res = run_capped(spark, pts, 0.5, [4, 8])
        for ms in (4, 8):
            lab, cnt = brute_dbscan(pts, 0.5, ms)
            got = res[res.min_samples == ms].sort_values("id")
            assert got["label"].tolist() == lab.tolist()
            assert len({lab[0], lab[900]}) == clusters
    assert max(related) < 600


def run_capped(spark, pts, eps, ms_list):
    rows = [(0, i, i + 1, *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "space int, id long, position long, PC1 double, PC2 double, PC3 double")
    spaces = spark.createDataFrame([(0, float(eps))], "space int, eps double")
    return dbscan_runs(df, spaces, ms_list, cap_counts=True).toPandas()


def test_clustering_takes_few_jobs(spark):
    """Each job costs a fixed time, which for most tables is more than the work itself."""
    rng = np.random.default_rng(9)
    pts = np.vstack([rng.normal(0, 0.3, (400, 3)), rng.normal(0, 3, (200, 3))])
    spark.sparkContext.setJobGroup("clustering", "one clustering")
    try:
        res = run_capped(spark, pts, 0.5, [10]).sort_values("id")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert res["label"].tolist() == brute_dbscan(pts, 0.5, 10)[0].tolist()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("clustering")) < 115


def test_clusters_reach_across_blocks(spark, monkeypatch):
    from segmentary.operators import cell_blocks

    monkeypatch.setattr(cell_blocks, "BLOCK", 5)
    monkeypatch.setattr(cell_blocks, "PART", 15)
    rng = np.random.default_rng(10)
    line = np.column_stack([np.linspace(-4, 4, 300), rng.normal(0, 0.1, (300, 2))])
    pts = np.vstack([line, rng.normal(0, 1.5, (200, 3)), rng.normal((0, 2, 2), 0.1, (120, 3))])
    res = run_capped(spark, pts, 0.4, [4, 9])
    for ms in (4, 9):
        lab, cnt = brute_dbscan(pts, 0.4, ms)
        got = res[res.min_samples == ms].sort_values("id")
        assert got["label"].tolist() == lab.tolist()
        assert got["cnt"].tolist() == np.minimum(cnt, 9).tolist()


def test_noise_never_grows_with_eps(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(0, 1, (150, 3))
    noise = []
    for eps in (0.3, 0.5, 0.8):
        res = run(spark, pts, eps, [6])
        noise.append(int((res["label"] == -1).sum()))
    assert noise == sorted(noise, reverse=True)


def test_radius_pairs_symmetric_and_exact(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(0, 1, (80, 3))
    df = spark.createDataFrame([(0, i, *map(float, p)) for i, p in enumerate(pts)],
                               "space int, id long, PC1 double, PC2 double, PC3 double")
    got = {(r["id_a"], r["id_b"]) for r in radius_pairs(df, 0.6).collect()}
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    want = {(i, j) for i in range(80) for j in range(80) if d[i, j] <= 0.6}
    assert got == want


def test_k_distances(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(0, 1, (70, 3))
    df = spark.createDataFrame([(0, i, *map(float, p)) for i, p in enumerate(pts)],
                               "space int, id long, PC1 double, PC2 double, PC3 double")
    got = {r["id"]: r["kdist"] for r in k_distances(df, 5).collect()}
    d = np.sort(np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1)), axis=1)
    for i in range(70):
        assert got[i] == pytest.approx(d[i, 4], abs=1e-12)


def test_k_distances_with_repeated_points(spark):
    # A pile of identical points larger than k, a small pile below k, and a
    # second space with fewer than k points (its distances are NULL).
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(0, 1, (40, 3)), np.repeat([[0.3, -0.2, 0.1]], 12, axis=0),
                     np.repeat([[2.0, 2.0, 2.0]], 3, axis=0)])
    rows = [(0, i, *map(float, p)) for i, p in enumerate(pts)]
    rows += [(1, 100 + i, float(i), 0.0, 0.0) for i in range(3)]
    df = spark.createDataFrame(rows, "space int, id long, PC1 double, PC2 double, PC3 double")
    got = {(r["space"], r["id"]): r["kdist"] for r in k_distances(df, 5).collect()}
    assert len(got) == len(rows)
    d = np.sort(np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1)), axis=1)
    for i in range(len(pts)):
        assert got[(0, i)] == pytest.approx(d[i, 4], abs=1e-12)
    assert all(got[(1, 100 + i)] is None for i in range(3))


def test_long_chains_need_one_round(spark):
    edges = spark.range(3000).select(F.lit(1).cast("long").alias("run"), F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    nodes = edges.select("run", F.col("u").alias("node"))
    got = connected_components(nodes, edges, max_rounds=1).groupBy("component").count().collect()
    assert [tuple(r) for r in got] == [(0, 3000)]


@pytest.mark.parametrize("task_edges", [components.TASK_EDGES, 20])
def test_connected_components(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = np.random.default_rng(7)
    n = 60
    edges = {(int(a), int(b)) for a, b in rng.integers(0, n, (45, 2))}
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    nodes = spark.createDataFrame([(1, i) for i in range(n)], "run long, node long")
    e = spark.createDataFrame([(1, a, b) for a, b in edges], "run long, u long, v long")
    got = {r["node"]: r["component"] for r in connected_components(nodes, e).collect()}
    for i in range(n):
        members = [j for j in range(n) if find(j) == find(i)]
        assert got[i] == min(members)
    assert F is not None


def test_many_small_graphs_need_no_round(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 50)
    monkeypatch.setattr(components, "SHARE", 60)
    edges = spark.range(200).select(
        (F.col("id") % 10).alias("run"), F.floor(F.col("id") / 10).alias("u"), F.floor(F.col("id") / 10 + 1).alias("v"))
    nodes = edges.select("run", F.col("u").alias("node"))
    got = connected_components(nodes, edges, max_rounds=0).groupBy("run", "component").count().collect()
    assert sorted(tuple(r) for r in got) == [(run, 0, 20) for run in range(10)]
