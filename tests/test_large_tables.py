"""Jobs for very many customers: plot data of bounded size and the search with sampled silhouettes."""

import math

from segmentary.operators import reports
from segmentary.plans import model_jobs, pipeline_jobs


def test_density_grid(spark):
    rows = [(0, 0.0, 5.0), (0, 0.9, 5.0), (0, 1.0, 5.0), (-1, 4.0, 5.0), (1, 3.99, 5.0)]
    grid = reports.density_grid(spark.createDataFrame(rows, "label int, PC1 double, PC2 double"), 4)
    assert {tuple(r) for r in grid.collect()} == {
        (0, 0, 0, 0.5, 5.0, 2), (0, 1, 0, 1.5, 5.0, 1), (-1, 3, 0, 3.5, 5.0, 1), (1, 3, 0, 3.5, 5.0, 1)}


def test_large_table_segmentation(spark, small_dir, tmp_path):
    rows = pipeline_jobs.large_table_segmentation(spark, small_dir, f"{tmp_path}/out").collect()
    eps, min_samples = rows[0].eps, rows[0].min_samples
    fitted = {r.psid: r for r in model_jobs.model_of(spark, small_dir, eps, min_samples).assignments.collect()}
    assert len(rows) == len(fitted)
    for r in rows:
        own = fitted[r.psid]
        assert r.label == own.label and math.isclose(r.PC1, own.PC1, abs_tol=1e-9) and (r.eps, r.min_samples) == (eps, min_samples)
    grid = spark.read.parquet(f"{tmp_path}/out/grid")
    per_label = {r.label: r.n for r in grid.groupBy("label").agg({"n_customers": "sum"}).toDF("label", "n").collect()}
    assert per_label == {label: sum(r.label == label for r in rows) for label in {r.label for r in rows}}
    best = spark.read.parquet(f"{tmp_path}/out/best").first()
    assert (best.eps, best.min_samples) == (eps, min_samples)
    assert spark.read.parquet(f"{tmp_path}/out/centroids").count() == len({r.label for r in rows} - {-1})
