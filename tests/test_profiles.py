"""Banding, rounding, silhouette, scaling and folds on small hand-built inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentary.functions.columns import round_half_even
from segmentary.operators import quality, reports
from segmentary.operators.scaling import fit_projection
from segmentary.operators.silhouette import silhouette, silhouette_estimate
from segmentary.plans.segmentation import fold_of

# A published numeric segment profile (label, then the features in the order
# below) and the band words it must turn into.
FEATURES = ["Dining & Beverage", "Healthcare", "Home", "Income", "Investment Income", "Leisure",
            "Others", "Shopping", "Transportation", "bal_sum", "saved_amount_sum"]
VOCABULARY = FEATURES[:9]
PROFILE = [
    (-1, 267.061, -20859.283, -76.667, 24220.643, -4499.472, -268.974, -5854.364, -843.232, -32.713, 303778.407, 3150.088),
    (0, 0.0, -0.0, 0.0, 814.704, -440.163, 0.0, -4290.987, -0.639, -0.0, 18294.078, 923.101),
    (1, 1122.0, 0.0, -0.0, 175.591, -563.907, -0.0, -993.2, -0.142, -0.0, 10982.704, 216.798),
    (2, -512.0, -50000.0, -0.0, 176.984, -219.562, -0.0, -12365.25, -0.143, -0.0, 624918.161, 208.106),
    (3, -211.827, -103.8, -230.0, 5926.374, 14986.872, -832.956, -1149.208, -2222.475, -99.003, -12688.356, 8.646),
    (4, -0.0, 0.0, -0.0, 39084.833, -13776.313, -0.0, -4135.604, -0.143, -0.0, 9775.819, 3302.107),
    (5, -219.444, -103.8, -230.0, 5911.747, 14105.402, -782.738, -1092.759, -2810.055, -97.333, -11290.543, 6295.993),
]
WORDS = [
    (-1, "negatively small", "small", "small", "big", "loss", "small", "small", "small", "small", "small", "small"),
    (0, "negatively small", "negatively small", "negatively small", "small", "loss", "negatively small", "small", "small", "negatively small", "small", "small"),
    (1, "negatively big", "negatively small", "negatively small", "small", "loss", "negatively small", "small", "small", "negatively small", "small", "small"),
    (2, "big", "big", "negatively small", "small", "loss", "negatively small", "big", "small", "negatively small", "big", "small"),
    (3, "small", "small", "big", "small", "big profit", "big", "small", "big", "big", "negatively big", "small"),
    (4, "negatively small", "negatively small", "negatively small", "big", "big loss", "negatively small", "small", "small", "negatively small", "small", "big"),
    (5, "small", "small", "big", "small", "big profit", "big", "small", "big", "big", "negatively big", "big"),
]


def profile_long(spark):
    rows = [(r[0], f, float(v)) for r in PROFILE for f, v in zip(FEATURES, r[1:])]
    return spark.createDataFrame(rows, "label int, feature string, value double")


def test_golden_banding(spark):
    words = reports.segment_interpretation(profile_long(spark), VOCABULARY).collect()
    got = {(r["label"], r["feature"]): r["word"] for r in words}
    for row in WORDS:
        for f, w in zip(FEATURES, row[1:]):
            assert got[(row[0], f)] == w, (row[0], f)


def test_band_edges_example(spark):
    signed = reports.signed_profile(profile_long(spark), VOCABULARY)
    edges = {r["feature"]: r for r in reports.band_edges(signed).collect()}
    e = edges["Dining & Beverage"]
    assert (e["min"], e["max"]) == (-1122.0, 512.0)
    assert e["lo"] == pytest.approx(-1138.34) and e["hi"] == pytest.approx(528.34)
    assert e["n_bands"] == 4


def test_zero_is_negatively_small(spark):
    prof = spark.createDataFrame([(0, "bal_sum", 0.0), (1, "bal_sum", 0.0)], "label int, feature string, value double")
    assert {r["word"] for r in reports.segment_interpretation(prof, []).collect()} == {"negatively small"}


def test_round_half_even_and_negative_zero(spark):
    df = spark.createDataFrame([(0.0005,), (0.0015,), (-0.0001,), (2.5e-4,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 3)).collect()]
    assert got == [float(np.round(v, 3)) + 0.0 for v in (0.0005, 0.0015, -0.0001, 2.5e-4)]
    assert all(math.copysign(1.0, v) > 0 for v in got if v == 0)


def test_silhouette_hand_case(spark):
    pts = spark.createDataFrame(
        [(0, i, lab, [float(x)]) for i, (x, lab) in enumerate([(0, 0), (1, 0), (4, 1), (5, 1), (20, -1)])],
        "run long, id long, label int, v array<double>",
    )
    score = silhouette(pts, block_size=2).collect()[0]["score"]
    assert score == pytest.approx((2 * 7 / 9 + 2 * 5 / 7 + 0) / 5, abs=1e-12)
    est = silhouette_estimate(pts).collect()[0]
    assert est["n_sampled"] == 5 and est["estimate"] == pytest.approx(score, abs=1e-12)


def test_silhouette_random_against_brute_force(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(0, 1, (90, 4))
    lab = rng.integers(-1, 3, 90)
    rows = [(7, i, int(lab[i]), [float(v) for v in x[i]]) for i in range(90)]
    pts = spark.createDataFrame(rows, "run long, id long, label int, v array<double>")
    got = silhouette(pts, block_size=25).collect()[0]["score"]
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(90):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == g].mean() for g in set(lab) if g != lab[i])
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(np.mean(s), abs=1e-12)


def test_scaling_uses_population_deviation(spark):
    xs = [2, 4, 4, 4, 5, 5, 7, 9]
    pts = spark.createDataFrame([(0, f"u_{i}", i, [float(v), 3.0]) for i, v in enumerate(xs)],
                                "g int, psid string, position long, x array<double>")
    proj, scaled = fit_projection(spark, pts, 2, k=1)
    st = proj.stats.collect()[0]
    assert st["mean"] == [5.0, 3.0] and st["scale"] == [2.0, 1.0]
    z = {r["position"]: r["z"] for r in scaled.collect()}
    assert z[0] == [-1.5, 0.0]


def test_pca_one_component(spark):
    pts = spark.createDataFrame([(0, f"u_{i}", i, [float(a), float(a)]) for i, a in enumerate([-1, 0, 1])],
                                "g int, psid string, position long, x array<double>")
    proj, scaled = fit_projection(spark, pts, 2, k=1)
    got = sorted(r["PC1"] for r in proj.project(scaled).collect())
    assert got == pytest.approx([-2 * math.sqrt(1.5) / math.sqrt(2) * 1, 0.0, 2 * math.sqrt(1.5) / math.sqrt(2)])


def test_fold_sizes(spark):
    df = spark.range(1, 13).select(fold_of(F.col("id"), 12).alias("f"))
    sizes = sorted((r["f"], r["count"]) for r in df.groupBy("f").count().collect())
    assert [c for _, c in sizes] == [3, 3, 2, 2, 2]


def test_box_statistics(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    long = spark.createDataFrame([(f"u_{i}", "f", float(v)) for i, v in enumerate(vals)],
                                 "psid string, feature string, value double")
    st = quality.box_statistics(long).collect()[0]
    assert (st["q1"], st["median"], st["q3"]) == (3.0, 5.0, 7.0)
    assert (st["whislo"], st["whishi"], st["n_out"]) == (1.0, 8.0, 1)
    out = quality.box_outliers(long, quality.box_statistics(long)).collect()
    assert [(r["value"], r["side"]) for r in out] == [(100.0, "high")]
