"""The registered model jobs on real tables against a brute-force version of the whole segmentation."""

import json
from collections import Counter

import numpy as np
import pytest
from test_density import brute_dbscan
from test_search import brute_fit, brute_search, brute_silhouette

from segmentary.functions.columns import TOTAL_FEATURES
from segmentary.plans import feature_jobs, model_jobs, pipeline_jobs, quality_jobs, state_jobs
from segmentary.plans import segmentation as seg


class Brute:
    """Search, refit and profile of the customers of a table folder, in NumPy."""

    def __init__(self, spark, source_dir):
        rows = feature_jobs.customer_features(spark, source_dir).collect()
        place = {r.psid: r.position - 1 for r in rows}
        self.psids = sorted(place, key=place.get)
        categories = sorted({r.feature for r in rows} - set(TOTAL_FEATURES))
        self.features = categories + list(TOTAL_FEATURES)
        self.x = np.zeros((len(place), len(self.features)))
        for r in rows:
            self.x[r.position - 1, self.features.index(r.feature)] = r.value
        self.runs = brute_search(self.x, "augmented")
        self.means = {c: float(np.mean([self.runs[f, c][2] for f in range(5)])) for c in range(50)}
        top = max(self.means.values())
        self.best = min(c for c, m in self.means.items() if abs(m - top) < 1e-11)
        self.eps, self.min_samples = seg.EPS_GRID[self.best // 5], seg.MIN_SAMPLES_GRID[self.best % 5]
        self.z, self.pcs = brute_fit(self.x)
        self.tuned, _ = brute_dbscan(self.pcs, self.eps, self.min_samples)
        self.fixed, _ = brute_dbscan(self.pcs, 0.5, 10)

    def by_customer(self, labels):
        return dict(zip(self.psids, labels.tolist()))


@pytest.fixture(scope="module")
def brute(spark, medium_dir):
    return Brute(spark, medium_dir)


def labels_of(df):
    return {r.psid: r.label for r in df.collect()}


def test_search_scores_and_winner(spark, medium_dir, brute, tmp_path):
    rows = model_jobs.grid_search(spark, medium_dir, f"{tmp_path}/search").collect()
    assert {r.candidate_id: r.mean_score for r in rows} == pytest.approx(brute.means, abs=1e-9)
    assert {r.candidate_id: r.folds_passed for r in rows} == {
        c: sum(4 <= brute.runs[f, c][0] <= 7 for f in range(5)) for c in range(50)}
    assert max(brute.means.values()) > 0
    best = model_jobs.best_parameters(spark, medium_dir).first()
    assert (best.candidate_id, best.eps, best.min_samples) == (brute.best, brute.eps, brute.min_samples)
    assert spark.read.parquet(f"{tmp_path}/search/fold_scores").count() == 250
    near = model_jobs.search_with_sampled_silhouette(spark, medium_dir, f"{tmp_path}/sampled").collect()
    assert {r.candidate_id: r.mean_score for r in near} == pytest.approx(brute.means, abs=0.02)
    assert spark.read.parquet(f"{tmp_path}/sampled/best").count() == 1


def test_labels_of_fixed_and_tuned_fits(spark, medium_dir, brute, tmp_path):
    assert labels_of(model_jobs.fit_segments(spark, medium_dir, out_dir=f"{tmp_path}/fit")) == brute.by_customer(brute.fixed)
    assert labels_of(model_jobs.tuned_segments(spark, medium_dir, f"{tmp_path}/tuned")) == brute.by_customer(brute.tuned)
    assert labels_of(spark.read.parquet(f"{tmp_path}/tuned/assignments")) == brute.by_customer(brute.tuned)
    holders = pipeline_jobs.segment_transform(spark, medium_dir).collect()
    assert all(r.label == brute.by_customer(brute.tuned).get(r.psid) for r in holders) and len(holders) > 100


def test_reports_of_the_fixed_fit(spark, medium_dir, brute):
    labels = brute.fixed
    assert {r.label: r.n for r in model_jobs.segment_sizes(spark, medium_dir).collect()} == Counter(labels.tolist())
    for r in model_jobs.segment_centroids(spark, medium_dir).collect():
        assert [r.PC1, r.PC2, r.PC3] == pytest.approx(brute.pcs[labels == r.label].mean(0).tolist(), abs=1e-9)
    for r in model_jobs.segment_scaled_profile(spark, medium_dir).collect():
        want = brute.z[labels == r.label, brute.features.index(r.feature)].mean()
        assert r.mean_z == pytest.approx(want, abs=1e-9)
    assert model_jobs.silhouette_components(spark, medium_dir).first().score == pytest.approx(
        brute_silhouette(brute.pcs, labels), abs=1e-9)
    per_segment = model_jobs.silhouette_per_segment(spark, medium_dir).collect()
    assert sum(r.n * r.mean_s for r in per_segment) / len(labels) == pytest.approx(brute_silhouette(brute.pcs, labels), abs=1e-9)
    wide = np.hstack([brute.z, brute.pcs, labels[:, None]])
    assert model_jobs.silhouette_augmented(spark, medium_dir).first().score == pytest.approx(brute_silhouette(wide, labels), abs=1e-9)


def test_noise_sweep(spark, medium_dir, brute):
    for r in model_jobs.eps_noise_sweep(spark, medium_dir).collect():
        labels, _ = brute_dbscan(brute.pcs, r.eps, r.min_samples)
        n = len(set(labels.tolist()) - {-1})
        assert (r.n_clusters, r.n_noise, r.passes) == (n, int((labels == -1).sum()), 4 <= n <= 7)


def test_both_pipelines_write_what_they_return(spark, medium_dir, brute, tmp_path):
    words = pipeline_jobs.end_to_end_segmentation(spark, medium_dir, f"{tmp_path}/all")
    again = pipeline_jobs.tune_fit_report(spark, medium_dir, f"{tmp_path}/again")
    word = {(r.label, r.feature): r.word for r in words.collect()}
    assert word == {(r.label, r.feature): r.word for r in again.collect()}
    assert word == {(r.label, r.feature): r.word for r in model_jobs.segment_interpretation(spark, medium_dir).collect()}
    for out in ("all", "again"):
        read = lambda name: spark.read.csv(f"{tmp_path}/{out}/{name}", header=True).collect()
        assert {(int(r["label"]), f): r[f] for r in read("words") for f in brute.features} == word
        for r in read("profile"):
            want = brute.x[brute.tuned == int(r["label"])].mean(0)
            assert [float(r[f]) for f in brute.features] == pytest.approx(want.tolist(), abs=6e-4)
        assert labels_of(spark.read.parquet(f"{tmp_path}/{out}/assignments")) == brute.by_customer(brute.tuned)
        assert json.loads(spark.read.text(f"{tmp_path}/{out}/vocabulary").first()[0]) == brute.features[:-2]
        table = quality_jobs.read_written_features(spark, f"{tmp_path}/{out}") if out == "all" else None
        assert table is None or table.features == brute.features


def test_a_stopped_search_goes_on_and_writes_scores_last(spark, tmp_path, small_dir):
    table = model_jobs.features_of(spark, small_dir)
    store = f"{tmp_path}/runs"
    # All runs but a few of one fold are recorded, with a score that no run can have.
    full = model_jobs.fold_candidate_scores(spark, small_dir)
    recorded = full.filter("fold != 3 or candidate_id > 4").selectExpr(
        "fold", "candidate_id", "eps", "min_samples", "n_clusters", "n_noise", "2.0D as score")
    recorded.unionByName(recorded.limit(9)).write.parquet(store)
    assert state_jobs.resume_search(spark, table, store, budget_folds=0) is None
    got = {r.candidate_id: r.mean_score for r in state_jobs.resume_search(spark, table, store).collect()}
    new = {r.candidate_id: r.score for r in full.filter("fold = 3 and candidate_id <= 4").collect()}
    assert got == pytest.approx({c: (8 + new[c]) / 5 if c in new else 2.0 for c in range(50)})
